"""Ranked search of short texts in a whole corpus, by pipelined term partitioning.

The corpus becomes an index of document blocks: for every searched term of a block, the
documents that hold it and how often. Terms have owners by how common they are. Bundles of
items visit the owners one after the other, rarest terms first; at each, a cogroup brings a
bundle together with that owner's postings of one block and adds their whole-number
contributions to the scores the bundle carries, one sparse list an item.

The owners still ahead can add only so much to a score. A document that could not even then
reach the tenth best of its block leaves the bundle, which loses no result: ten documents of
the same block end above it. After the last owner the best ten of each block are left, and
the best of those are ranked.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockyard.llm.words import NOT_ALPHANUMERIC, Words, blocks, signed
from stockyard.operators.topk import top_k
from stockyard.session import materialize

#: Documents of one block of the index, and items of one bundle.
BLOCK_DOCUMENTS, BUNDLE_ITEMS = 1 << 14, 256
#: Least weight of the terms of each owner but the last: those in fewer than about 1%, 5%
#: and 20% of all documents.
OWNERS = (4600, 3000, 1600)
#: No occurrence adds more than this times the term's weight.
MOST_GAIN = 1_000_000
#: Bits of a term's hash that decide whether the index keeps it.
FILTER_BITS = 20
#: Stands for a missing doc_id, which comes last among equals.
_NO_ID = np.iinfo(np.int64).max


def _by_term(terms: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs of term and text in that order, and how often each occurs; texts ascend."""
    order = np.argsort(terms, kind="stable")
    terms, texts = terms[order], texts[order]
    new = np.ones(len(terms), bool)
    new[1:] = (terms[1:] != terms[:-1]) | (texts[1:] != texts[:-1])
    at = np.flatnonzero(new)
    return terms[at], texts[at], np.diff(np.append(at, len(terms)))


def _lists(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(bounds.astype(np.int32), pa.array(values.astype(np.int32)))


def _index_block(number: int, held: list[tuple]) -> pa.RecordBatch:
    """One row with the documents of the block, then one for each of its terms."""
    ids, sizes = (np.concatenate([h[i] for h in held]) for i in (0, 1))
    begins = np.cumsum([0, *(len(h[0]) for h in held)])
    # Documents are numbered by ascending id, so equal scores need no ids to be put in order.
    order = np.argsort(ids, kind="stable")
    number_of = np.empty(len(ids), np.int64)
    number_of[order] = np.arange(len(ids))
    terms = np.concatenate([h[2] for h in held])
    docs = number_of[np.concatenate([h[3] + b for h, b in zip(held, begins)])]
    counts = np.concatenate([h[4] for h in held])
    by = np.argsort(terms, kind="stable")
    terms, docs, counts = terms[by], docs[by], counts[by]
    at = np.flatnonzero(np.append(True, terms[1:] != terms[:-1])) if len(terms) else by
    bounds = np.append(at, len(terms))
    first = np.array([0, len(ids)])
    empty = np.zeros(0, np.int64)
    n = len(at)
    return pa.RecordBatch.from_arrays(
        [pa.array(np.full(n + 1, number)),
         pa.concat_arrays([pa.nulls(1, pa.int64()), pa.array(signed(terms[at]))]),
         pa.concat_arrays([_lists(empty, np.zeros(2)), _lists(docs, bounds)]),
         pa.concat_arrays([_lists(sizes[order], first), _lists(counts, bounds)]),
         pa.ListArray.from_arrays(np.append(0, np.full(n + 1, len(ids))).astype(np.int32),
                                  pa.array(ids[order]))],
        ["block", "term", "docs", "counts", "ids"])


def _index(docs: DataFrame, wanted: np.ndarray) -> DataFrame:
    """``block, term, docs, counts, ids`` of the terms that ``wanted`` lets through.

    The row without ``term`` holds the block's document ids and their numbers of terms.
    """
    shared = docs.sparkSession.sparkContext.broadcast(np.packbits(wanted))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = np.unpackbits(shared.value).view(bool)
        part = TaskContext.get().partitionId() << 32
        held, size, number = [], 0, 0
        for block in blocks(batches):
            words = Words(block.column("text"), NOT_ALPHANUMERIC)
            terms, texts = words.hashes(lower=True)[0], words.text_of_word()
            use = wanted[terms >> np.uint64(64 - FILTER_BITS)]
            held.append((block.column("doc_id").fill_null(_NO_ID).to_numpy(False), words.counts(),
                         *_by_term(terms[use], texts[use])))
            size += block.num_rows
            if size >= BLOCK_DOCUMENTS:
                yield _index_block(part + number, held)
                held, size, number = [], 0, number + 1
        if held:
            yield _index_block(part + number, held)

    return materialize(
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
            run, "block long, term long, docs array<int>, counts array<int>, ids array<long>"),
        "postings")


def _item_terms(items: DataFrame) -> DataFrame:
    """``item, term, n``: how often every item asks for each of its terms."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in blocks(batches):
            words = Words(part.column("text"), NOT_ALPHANUMERIC)
            terms, texts, n = _by_term(words.hashes(lower=True)[0], words.text_of_word())
            yield pa.RecordBatch.from_arrays(
                [part.column("item").take(pa.array(texts)), pa.array(signed(terms)), pa.array(n)],
                ["item", "term", "n"])

    return items.select("item", "text").mapInArrow(run, "item long, term long, n long")


def _asked(item_terms: DataFrame, index: DataFrame, n_docs: int, n_bundles: int) -> DataFrame:
    """``bundle, owner, term, askers``: who asks for a term, with which weight, and what the
    owners after this one can still add for them."""
    held = (index.where("term IS NOT NULL").groupBy("term")
            .agg(F.sum(F.size("docs")).alias("df")))
    weight = F.floor(1000 * F.log(F.lit(2.0 * n_docs + 2) / (2.0 * F.col("df") + 1)))
    owner = sum((F.col("weight") < least).cast("int") for least in OWNERS)
    later = (Window.partitionBy("item").orderBy("owner")
             .rangeBetween(1, Window.unboundedFollowing))
    return (item_terms.join(held, "term").withColumn("weight", weight).where("weight > 0")
            .withColumn("owner", owner).withColumn("weight", F.col("weight") * F.col("n"))
            .withColumn("rest", F.coalesce(F.sum("weight").over(later), F.lit(0)) * MOST_GAIN)
            .groupBy(F.pmod("item", F.lit(n_bundles)).cast("int").alias("bundle"), "owner", "term")
            .agg(F.collect_list(F.struct("item", "weight", "rest")).alias("askers")))


def _visit(n_docs: int, n_terms: int, k: int, last: bool) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """What one owner adds to a bundle; the last one returns the best ``k`` of the block."""

    def run(carried: pa.Table, postings: pa.Table) -> pa.Table:
        postings = postings.combine_chunks()
        is_term = postings["term"].is_valid().to_numpy()
        head = postings.filter(pa.array(~is_term))
        if not head.num_rows:
            raise ValueError("a block lacks the row of its documents")
        ids = head["ids"][0].values.to_numpy(False)
        sizes = head["counts"][0].values.to_numpy(False).astype(np.int64)
        length = 8 * (25 + 75 * sizes * n_docs // max(n_terms, 1))
        scores, rest = {}, {}
        for row in range(carried.num_rows):
            item = carried["item"][row].as_py()
            scores[item], rest[item] = np.zeros(len(ids), np.int64), carried["rest"][row].as_py()
            scores[item][carried["docs"][row].values.to_numpy(False)] = (
                carried["scores"][row].values.to_numpy(False))
        for row in np.flatnonzero(is_term):
            docs = postings["docs"][row].values.to_numpy(False)
            times = postings["counts"][row].values.to_numpy(False).astype(np.int64)
            gain = 1_000_000_000 * times // (1000 * times + length[docs])
            for asker in postings["askers"][row].as_py():
                item = asker["item"]
                if item not in scores:
                    scores[item] = np.zeros(len(ids), np.int64)
                rest[item] = asker["rest"]
                scores[item][docs] += asker["weight"] * gain
        out = []
        for item, found in scores.items():
            docs = np.flatnonzero(found)
            if len(docs) > k:
                least = np.partition(found[docs], -k)[-k]
                docs = docs[found[docs] + rest[item] >= least]
            if last:
                docs = docs[np.argsort(-found[docs], kind="stable")[:k]]
            out.append((item, rest[item], docs, found[docs]))
        if last:
            flat = [np.concatenate([x, *(o[i] for o in out)]) for i, x in
                    ((2, np.zeros(0, np.int64)), (3, np.zeros(0, np.int64)))]
            items = np.repeat(np.array([o[0] for o in out], np.int64), [len(o[2]) for o in out])
            return pa.table({"item": items, "doc_id": ids[flat[0]], "score": flat[1]})
        n = len(out)
        return pa.table({
            "bundle": pa.array([postings["bundle"][0].as_py()] * n, pa.int32()),
            "block": pa.array([postings["block"][0].as_py()] * n, pa.int64()),
            "item": pa.array([o[0] for o in out], pa.int64()),
            "rest": pa.array([o[1] for o in out], pa.int64()),
            "docs": pa.array([o[2].astype(np.int32) for o in out], pa.list_(pa.int32())),
            "scores": pa.array([o[3] for o in out], pa.list_(pa.int64()))})
    return run


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` best of ``docs`` (doc_id, text) for each item.

    ``items`` has item_id and text. Terms are runs of letters and digits (every character
    beyond ASCII counts as one), with A-Z read as a-z. A term weighs ``floor(1000 * ln((2 N +
    2) / (2 df + 1)))`` for ``df`` of ``N`` documents with terms. A document of ``n`` terms
    adds for each term of the item, repeats included, that weight times ``10**9 tf div (1000
    tf + 8 m)``, where ``m`` is ``25 + 75 n N div L`` and ``L`` counts the terms of all
    documents. Terms are compared by 64-bit hashes.

    Only scores above 0 are returned; equal ones stand in order of ``doc_id``. Null texts
    have no terms. A repeated document is ranked each time, one without id comes last among
    equals; a repeated item counts once. Texts that share an ``item_id`` are ranked apart.
    """
    spark = docs.sparkSession
    items = materialize(
        items.select("item_id", "text").distinct()
        .withColumn("item", F.xxhash64("item_id", "text")), "items")
    item_terms = materialize(_item_terms(items), "item-terms")
    # At most 2 ** FILTER_BITS numbers, however many terms are asked for.
    wanted = np.zeros(1 << FILTER_BITS, bool)
    wanted[[r[0] for r in item_terms.select(
        F.shiftrightunsigned("term", 64 - FILTER_BITS)).distinct().collect()]] = True
    index = _index(docs, wanted)
    heads = index.where("term IS NULL").select("block", "term", "docs", "counts", "ids")

    def total(x: Column) -> Column:
        return F.aggregate("counts", F.lit(0).cast("long"), lambda a, n: a + x(n))

    n_docs, n_terms = heads.agg(F.sum(total(lambda n: (n > 0).cast("long"))),
                                F.sum(total(lambda n: n.cast("long")))).first()
    n_docs, n_terms = n_docs or 0, n_terms or 0
    n_bundles = -(-items.count() // BUNDLE_ITEMS) or 1
    asked = materialize(_asked(item_terms, index, n_docs, n_bundles), "asked")
    heads = (heads.withColumn("askers", F.lit(None).cast(asked.schema["askers"].dataType))
             .withColumn("bundle", F.explode(F.sequence(F.lit(0), F.lit(n_bundles - 1)))))
    kind = "bundle int, block long, item long, rest long, docs array<int>, scores array<long>"
    carried = spark.createDataFrame([], kind)
    for owner in range(len(OWNERS) + 1):
        last = owner == len(OWNERS)
        postings = (index.drop("ids").withColumn("ids", F.lit(None).cast("array<long>"))
                    .join(asked.where(F.col("owner") == owner).drop("owner"), "term")
                    .unionByName(heads))
        carried = (carried.groupBy("bundle", "block").cogroup(postings.groupBy("bundle", "block"))
                   .applyInArrow(_visit(n_docs, n_terms, k, last),
                                 "item long, doc_id long, score long" if last else kind))
    best = top_k(carried, "item", [F.desc("score"), F.asc("doc_id")], k)
    return best.join(items.select("item", "item_id"), "item").select(
        "item_id", "rank", F.nullif("doc_id", F.lit(int(_NO_ID))).alias("doc_id"), "score")
