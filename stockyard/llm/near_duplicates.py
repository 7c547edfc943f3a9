"""Near-duplicate documents: groups linked by the Jaccard similarity of their word shingles.

1. Every text becomes its set of hashed shingles, of which a MinHash signature
   of 32 coordinates is kept. Texts with equal sets form one class, and only one
   document of a class goes on, so copies cost nothing further.
2. Documents are posted under their coordinate-value pairs. A pair of documents
   has to agree in at least 14 coordinates (at a similarity of 0.8 about 26 are
   expected; fewer than 14 happen about once in a million). Values that only one
   document has cannot agree with anything, so a document with fewer than 14
   other values is skipped, and one with ``s`` of them is posted only under its
   ``s - 13`` rarest: two documents that agree 14 times meet there.
3. Inside each posting list, collisions are counted over whole signatures. Pairs
   above the threshold connect documents to candidate clusters.
4. Inside each cluster, links are confirmed on the full shingle sets, and the
   confirmed links give the groups.

Lists and clusters of any size are cut into blocks, and each pair of blocks is
one unit of work that returns a spanning forest, never all of its pairs. No
link is lost by that: whatever is linked stays connected.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockyard.llm.words import Words, blocks, mix, signed, window_hashes
from stockyard.operators.graph import connected_components
from stockyard.session import materialize

COORDINATES = 32
MATCHES = 14
#: Documents (in posting lists) and shingles (in clusters) of one block.
BLOCK_DOCUMENTS = 1000
BLOCK_SHINGLES = 500_000

_random = np.random.default_rng(7)
_FACTORS = _random.integers(1, 2**63, COORDINATES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_TERMS = _random.integers(0, 2**63, COORDINATES, dtype=np.uint64)


def _shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """The distinct shingle hashes of every text, sorted.

    A text with fewer than ``size`` words has its whole word sequence as one
    shingle; a text without words has none.
    """
    words = Words(texts)
    hashes = words.hashes(lower=True)[0]
    shingles = window_hashes(hashes, size)
    out = []
    for a, b in zip(words.bounds[:-1], words.bounds[1:]):
        if b - a >= size:
            out.append(np.unique(shingles[a:b - size + 1]))
        elif b > a:
            out.append(window_hashes(hashes[a:b], int(b - a)))
        else:
            out.append(np.zeros(0, np.uint64))
    return out


def _describe(size: int) -> Callable:
    """Per document: size and two checksums of its set, and its signature as tagged values."""
    tags = np.arange(COORDINATES, dtype=np.uint64) << np.uint64(56)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in blocks(batches):
            sets = _shingle_sets(part.column("text"), size)
            lengths = np.array([len(s) for s in sets])
            full = np.flatnonzero(lengths)
            sums = np.zeros((2, len(sets)), np.uint64)
            signatures = np.zeros((len(sets), COORDINATES), np.uint64)
            if len(full):
                flat = np.concatenate(sets)
                at = (np.cumsum(lengths) - lengths)[full]
                sums[0, full] = np.add.reduceat(flat, at)
                sums[1, full] = np.add.reduceat(mix(flat + np.uint64(1)), at)
                for k in range(COORDINATES):
                    least = np.minimum.reduceat(flat * _FACTORS[k] + _TERMS[k], at)
                    signatures[full, k] = (least >> np.uint64(8)) | tags[k]
            yield pa.RecordBatch.from_arrays([
                part.column("doc_id"), pa.array(lengths.astype(np.int64)),
                pa.array(signed(sums[0])), pa.array(signed(sums[1])),
                pa.ListArray.from_arrays(
                    np.arange(len(sets) + 1, dtype=np.int32) * COORDINATES,
                    signed(signatures.ravel()))],
                ["doc_id", "n_shingles", "sum_a", "sum_b", "signature"])
    return run


def _forest(n: int, linked: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Links that connect whatever ``linked`` connects among ``n`` items, without cycles."""
    rest, links = np.arange(n), []
    while len(rest) > 1:
        reached, rest = [int(rest[0])], rest[1:]
        while reached and len(rest):
            x = reached.pop()
            hit = linked(x, rest)
            found = rest[hit].tolist()
            links += [(x, y) for y in found]
            reached += found
            rest = rest[~hit]
    return links


def _links(batches: Iterator[pa.RecordBatch], connect: Callable) -> Iterator[pa.RecordBatch]:
    """Apply ``connect(ids, values)`` to the ``members`` list of every row."""
    for batch in batches:
        members = batch.column("members")
        for i in range(len(members)):
            rows = members[i].values
            ids = rows.field(0).to_numpy(False)
            pairs = connect(ids, rows.field(1))
            if pairs:
                a, b = ids[np.array(pairs).T]
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])


def _collide(ids: np.ndarray, signatures: pa.Array) -> list[tuple[int, int]]:
    """Pairs whose signatures agree in enough coordinates."""
    values = signatures.flatten().to_numpy(False).reshape(len(ids), COORDINATES)
    return _forest(len(ids), lambda x, rest: (values[rest] == values[x]).sum(1) >= MATCHES)


def _confirm(percent: int) -> Callable:
    """Pairs whose shingle sets share at least ``percent`` per cent of their union."""

    def connect(ids: np.ndarray, sets: pa.Array) -> list[tuple[int, int]]:
        lengths = sets.value_lengths().to_numpy(False).astype(np.int64)
        _, flat = np.unique(sets.flatten().to_numpy(False), return_inverse=True)
        begin = np.cumsum(lengths) - lengths
        marked = np.zeros(flat.max() + 1, np.int64)

        def linked(x: int, rest: np.ndarray) -> np.ndarray:
            own = flat[begin[x]:begin[x] + lengths[x]]
            marked[own] = 1
            near = (np.minimum(lengths[rest], lengths[x]) * 100
                    >= np.maximum(lengths[rest], lengths[x]) * percent)
            hit = np.zeros(len(rest), bool)
            for i in np.flatnonzero(near):
                y = rest[i]
                both = marked[flat[begin[y]:begin[y] + lengths[y]]].sum()
                hit[i] = 100 * both >= percent * (lengths[x] + lengths[y] - both)
            marked[own] = 0
            return hit

        return _forest(len(ids), linked)
    return connect


def _in_blocks(rows: DataFrame, group: str, n_blocks: Column, member: str, value: str) -> DataFrame:
    """Rows gathered as ``members`` for every pair of blocks of every group."""
    return (rows.withColumn("n_blocks", n_blocks.cast("int"))
            .withColumn("block", F.pmod(F.xxhash64(member), F.col("n_blocks")).cast("int"))
            .withColumn("other", F.explode(F.expr("sequence(0, n_blocks - 1)")))
            .groupBy(group, F.least("block", "other").alias("low"),
                     F.greatest("block", "other").alias("high"))
            .agg(F.collect_list(F.struct(member, value)).alias("members"))
            .where(F.size("members") > 1).select("members"))


def _candidate_links(classes: DataFrame) -> DataFrame:
    """Connected pairs of class representatives that agree in enough coordinates."""
    posted = classes.select("doc_id", F.explode("signature").alias("value"))
    frequent = posted.groupBy("value").agg(F.count("*").alias("n")).where("n > 1")
    prefixes = (posted.join(frequent, "value").groupBy("doc_id")
                .agg(F.sort_array(F.collect_list(F.struct("n", "value"))).alias("found"))
                .where(F.size("found") >= MATCHES)
                .select("doc_id", F.explode(F.expr(
                    f"slice(found, 1, size(found) - {MATCHES - 1})")).alias("post"))
                .select("doc_id", "post.*"))
    lists = _in_blocks(prefixes.join(classes.select("doc_id", "signature"), "doc_id"),
                       "value", F.ceil(F.col("n") / BLOCK_DOCUMENTS), "doc_id", "signature")
    return lists.mapInArrow(lambda batches: _links(batches, _collide), "a long, b long")


def _confirmed_links(docs: DataFrame, clusters: DataFrame, size: int, percent: int) -> DataFrame:
    """Connected pairs within ``clusters`` that reach the similarity on their full sets."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in blocks(batches):
            found = [signed(s) for s in _shingle_sets(part.column("text"), size)]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("cluster"), part.column("total"),
                 pa.array(found, pa.list_(pa.int64()))], ["doc_id", "cluster", "total", "shingles"])

    found = (docs.join(clusters, "doc_id").select("doc_id", "cluster", "total", "text")
             .mapInArrow(sets, "doc_id long, cluster long, total long, shingles array<long>")
             .where(F.size("shingles") > 0))
    groups = _in_blocks(found, "cluster", F.ceil(F.col("total") / BLOCK_SHINGLES),
                        "doc_id", "shingles")
    connect = _confirm(percent)
    return groups.mapInArrow(lambda batches: _links(batches, connect), "a long, b long")


def near_duplicate_groups(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs`` (doc_id, text).

    Words are runs without ASCII white space, with A-Z read as a-z; a shingle is
    ``size`` consecutive words, or all words of a shorter text. Two documents
    are linked if their sets share at least ``percent`` per cent of their union;
    ``component_id`` is the smallest ``doc_id`` of all that links reach, and that
    document is kept.

    A null or wordless text is linked with nothing and kept. Rows that repeat a
    ``doc_id`` count as one document. A row without ``doc_id`` is kept only if no
    document with one has the same shingles. Other columns are not read.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    described = materialize(docs.mapInArrow(
        _describe(size), "doc_id long, n_shingles long, sum_a long, sum_b long, "
                         "signature array<long>"), "shingles")
    key = ["n_shingles", "sum_a", "sum_b"]
    classes = (described.where("n_shingles > 0").groupBy(*key)
               .agg(F.min("doc_id").alias("doc_id"), F.any_value("signature").alias("signature")))
    known = classes.where("doc_id IS NOT NULL")
    clusters = (connected_components(_candidate_links(known), "a", "b")
                .select(F.col("vertex").alias("doc_id"), F.col("component").alias("cluster")))
    sizes = (clusters.join(known.select("doc_id", "n_shingles"), "doc_id")
             .groupBy("cluster").agg(F.sum("n_shingles").alias("total")))
    links = _confirmed_links(docs, clusters.join(sizes, "cluster"), size, percent)
    groups = connected_components(links, "a", "b").select(
        F.col("vertex").alias("doc_id"), "component")
    named = (classes.drop("signature").join(groups, "doc_id", "left")
             .select(*key, F.coalesce("component", "doc_id").alias("component_id")))
    return (described.drop("signature").join(named, key, "left")
            .select("doc_id", "n_shingles",
                    F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"),
                                           F.col("component_id").isNull())))
