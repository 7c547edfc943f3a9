"""A training corpus from raw documents, stage by stage.

    python corpus_pipeline.py FOLDER

runs all stages over the tables ``documents`` and ``labels`` in FOLDER. Each stage takes
what the one before it kept, written as Parquet under the session's shared folder.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockyard.llm.jobs import tokenizer_file
from stockyard.llm.mixing import mix_sources
from stockyard.llm.near_duplicates import near_duplicate_groups
from stockyard.llm.passages import cut_repeated_passages
from stockyard.llm.sampled_pieces import sample_pieces
from stockyard.llm.toxicity import fit_toxicity, score_toxicity
from stockyard.session import get_session, materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier does not call toxic; it learns from ``labels``."""
    model = fit_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return score_toxicity(docs, model).where("score < 0.5").select("row.*")


def with_place(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Every row of ``docs``, read from Parquet files, as ``row`` with its own number ``place``.

    The number is made of the file and the row's position there, so it is the same
    each time the files are read.
    """
    at = docs.metadataColumn("_metadata")
    paths = sorted(r[0] for r in docs.select(at["file_path"]).distinct().collect())
    files = spark.createDataFrame(list(enumerate(paths)), "file long, path string")
    return (docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                        at["file_path"].alias("path"), at["row_index"].alias("index"))
            .join(F.broadcast(files), "path")
            .select("row", (F.shiftleft("file", 40) + F.col("index")).alias("place")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each near-duplicate group, that with the smallest id.

    Rows count one by one, so of a row that was delivered twice, or once more without
    an id, a single one stays.
    """
    rows = with_place(spark, docs)
    groups = near_duplicate_groups(rows.select(F.col("place").alias("doc_id"), "row.text"))
    members = materialize(
        groups.select(F.col("doc_id").alias("place"), "component_id")
        .join(rows.select("place", "row.doc_id"), "place"), "group-members")
    first = members.groupBy("component_id").agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "place")).alias("first"))
    others = members.join(first.select("first.place"), "place", "left_anti").select("place")
    return rows.join(others, "place", "left_anti").select("row.*")


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that also stand elsewhere."""
    cut = cut_repeated_passages(docs)
    return cut.select(*[cut["text"] if c == "text" else cut["row"][c].alias(c)
                        for c in docs.columns])


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document at least once, those of small sources up to one and a half times, in the
    order of the mixture."""
    return (mix_sources(docs, max_passes=1.5).repartitionByRange("pass", "place")
            .sortWithinPartitions("pass", "place").select("row.*"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sampled piece ids of every document."""
    return sample_pieces(docs.select("doc_id", "text"), tokenizer_file("piece_bpe_32k.model")) \
        .select("row.doc_id", "pieces")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeats),
    ("source mixing", mix),
    ("piece encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The result of the last stage over ``documents`` in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs


if __name__ == "__main__":
    run(get_session(app_name="corpus-pipeline"), sys.argv[1]).show()
