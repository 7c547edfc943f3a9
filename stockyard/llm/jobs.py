"""Corpus queries over a folder of tables: ``documents``, ``labels``, ``embeddings``, ``pages``
and ``benchmark``.

Tokenizer files are looked up in ``tokenizers``, by default the folder that the
environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockyard.llm.centroids import cluster_vectors
from stockyard.llm.language import fit_languages, identify_languages
from stockyard.llm.main_text import extract_main_text
from stockyard.llm.mixing import mix_sources
from stockyard.llm.near_duplicates import near_duplicate_groups
from stockyard.llm.neighbours import build_index, search_index
from stockyard.llm.passages import cut_repeated_passages
from stockyard.llm.quality import quality_report
from stockyard.llm.ranking import rank_documents
from stockyard.llm.sampled_pieces import decode_pieces, sample_pieces
from stockyard.llm.token_counts import count_tokens
from stockyard.llm.token_store import read_token_shards, write_token_shards
from stockyard.llm.toxicity import fit_toxicity, score_toxicity
from stockyard.session import scratch_path


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def tokenizer_file(name: str, tokenizers: str | None = None) -> str:
    return os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], name)


def _fold(n: int) -> Column:
    """A fixed share of documents for tests of learned models, by a checksum of their id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n


def language_job(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document; a third of them is held out from learning."""
    docs = _table(spark, root, "documents").select("doc_id", "text", "lang")
    model = fit_languages(docs.where(_fold(3) != 1))
    return identify_languages(docs, model).select(
        "doc_id", (_fold(3) == 1).alias("held_out"), "lang_pred", "score", "spans")


def nearest_vectors_job(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector, to spot-check an embedding."""
    vectors = _table(spark, root, "embeddings").select("vec_id", "embedding")
    return search_index(build_index(vectors), vectors.where("vec_id % 50 = 0"), k=5)


def near_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share at least 80% of their 4-word shingles."""
    return near_duplicate_groups(_table(spark, root, "documents"), size=4)


def sampled_pieces_job(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """A sampled segmentation of every document, and whether it decodes to the same text."""
    model = tokenizer_file("piece_bpe_32k.model", tokenizers)
    docs = _table(spark, root, "documents").select("doc_id", "text")
    decoded = decode_pieces(sample_pieces(docs, model), model)
    return decoded.select(
        "row.row.doc_id", F.coalesce(F.size("row.pieces"), F.lit(0)).alias("n_pieces"),
        "row.pieces", F.col("text").eqNullSafe(F.col("row.row.text")).alias("lossless"))


def quality_job(spark: SparkSession, root: str) -> DataFrame:
    """Quality counts and verdict of every document; good labels are the trusted text."""
    trusted = _table(spark, root, "labels").where("quality = 1")
    return quality_report(_table(spark, root, "documents"), trusted)


def token_store_job(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Write all documents' ids to shard files and list what the files hold."""
    folder = scratch_path(spark, "tokens")
    shards = write_token_shards(_table(spark, root, "documents"),
                                tokenizer_file("word_bpe_49k.json", tokenizers), folder)
    return read_token_shards(shards, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def mixing_job(spark: SparkSession, root: str) -> DataFrame:
    """The documents of a mixture in which no source is repeated more than twice."""
    mixed = mix_sources(_table(spark, root, "documents").select("doc_id", "source", "text"),
                        max_passes=2.0)
    return mixed.select("row.doc_id", "row.source", "pass", "place")


def repeated_passages_job(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without passages of 35 words that occur twice."""
    cut = cut_repeated_passages(_table(spark, root, "documents").select("doc_id", "text"))
    kept = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return cut.select("row.doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))


def toxicity_job(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document; a fifth of them is held out from learning."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    model = fit_toxicity(docs, _table(spark, root, "labels").where(_fold(5) != 0))
    scored = score_toxicity(docs, model).select("row.doc_id", "score")
    return scored.select("doc_id", (_fold(5) == 0).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def token_counts_job(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Tokens of every document, and which exceed a context of 2048."""
    counted = count_tokens(_table(spark, root, "documents"),
                           tokenizer_file("word_bpe_49k.json", tokenizers))
    return counted.withColumn("over_limit", F.col("n_tokens") > 2048)


def vector_clusters_job(spark: SparkSession, root: str) -> DataFrame:
    """The cluster of every vector, with how tight clusters are and a digest of each centroid."""
    members, clusters = cluster_vectors(_table(spark, root, "embeddings"))
    described = clusters.select(
        "cluster", F.col("inertia").alias("cluster_inertia"),
        F.lit(clusters.agg(F.sum("inertia")).first()[0]).cast("long").alias("inertia"),
        F.sha2(F.concat_ws(",", F.col("centroid").cast("array<string>")), 256)
        .alias("centroid_sha256"))
    # One row a cluster.
    return members.join(F.broadcast(described), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def benchmark_matches_job(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that match each benchmark item best, to find leaked test questions."""
    return rank_documents(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def main_text_job(spark: SparkSession, root: str) -> DataFrame:
    """The article of every web page."""
    found = extract_main_text(_table(spark, root, "pages"))
    return found.select("row.page_id", "row.url", "text", F.length("text").cast("long").alias("n_chars"))
