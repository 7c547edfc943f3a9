"""Removal of passages that occur more than once in a corpus.

A passage is a window of ``WIDTH`` consecutive words. Hashing every window of
every text would move one row per word through the cluster. Instead, shorter
anchor windows are hashed only at positions whose number modulo 21 lies in the
difference cover {3, 6, 7, 12, 14}: any two positions have a common offset below
21 at which both land in the cover, so two equal windows of 35 words share an
anchor of 15 words at the same place in both. Less than a quarter of all
positions carry an anchor, and only windows around an anchor that occurs twice
can be repeated; these are then hashed whole and counted.

Counting needs one row per hash, never pairs of occurrences, so a passage that a
third of all documents contain costs no more than its occurrences, and these are dealt
to many tasks. Whole windows are told apart by 96 bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockyard.llm.rows import with_row
from stockyard.llm.words import Words, blocks, mix, signed, window_hashes
from stockyard.operators.skew import spread_join
from stockyard.session import materialize

WIDTH = 35
PERIOD = 21
COVER = (3, 6, 7, 12, 14)


def _anchors(width: int):
    in_cover = np.isin(np.arange(PERIOD), COVER)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in blocks(batches):
            words = Words(part.column("text"))
            # A text without a whole passage has nothing to find.
            texts = words.text_of_word()
            at = words.windows(width - PERIOD + 1)
            place = at - words.bounds[:-1][texts[at]]
            use = in_cover[place % PERIOD] & (words.counts()[texts[at]] >= width)
            at, place = at[use], place[use]
            hashes = window_hashes(words.hashes()[0], width - PERIOD + 1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(signed(hashes[at])), part.column("key").take(pa.array(texts[at])),
                 pa.array(place.astype(np.int32))], ["hash", "key", "place"])
    return run


def _windows(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in blocks(batches):
            words = Words(part.column("text"))
            found = part.column("places")
            texts = np.repeat(np.arange(len(found)), found.value_lengths().to_numpy(False))
            anchors = found.flatten().to_numpy(False) + words.bounds[:-1][texts]
            # Count how many anchors lie at most PERIOD - 1 words after each word.
            steps = np.zeros(len(words) + 1, np.int64)
            np.add.at(steps, np.maximum(anchors - PERIOD + 1, words.bounds[:-1][texts]), 1)
            np.add.at(steps, anchors + 1, -1)
            at = words.windows(width)
            at = at[np.cumsum(steps)[at] > 0]
            own = words.hashes()[0]
            hashes, more = window_hashes(own, width)[at], window_hashes(mix(~own), width)[at]
            texts = words.text_of_word()[at]
            yield pa.RecordBatch.from_arrays(
                [pa.array(signed(hashes)), pa.array((more >> np.uint64(32)).astype(np.uint32).view(np.int32)),
                 part.column("key").take(pa.array(texts)),
                 pa.array((at - words.bounds[:-1][texts]).astype(np.int32))],
                ["hash", "more", "key", "place"])
    return run


def _cut(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in blocks(batches):
            words = Words(part.column("text"))
            texts = part.column("text").to_pylist()
            removed = np.zeros(len(texts), np.int64)
            starts = part.column("places")
            for i in np.flatnonzero(starts.is_valid().to_numpy(False)):
                a, b = words.bounds[i:i + 2]
                steps = np.zeros(b - a + 1, np.int64)
                at = np.unique(starts[i].values.to_numpy(False))
                np.add.at(steps, at, 1)
                np.add.at(steps, at + width, -1)
                cut = np.cumsum(steps)[:-1] > 0
                removed[i] = cut.sum()
                # A cut word goes with the white space after it.
                begin = np.append(words.first[a:b], words.offsets[i + 1])
                keep = np.ones(words.offsets[i + 1] - words.offsets[i], bool)
                keep[begin[0] - words.offsets[i]:] = np.repeat(~cut, np.diff(begin))
                data = words.data[words.offsets[i]:words.offsets[i + 1]]
                texts[i] = data[keep].tobytes().decode()
            yield pa.RecordBatch.from_arrays(
                [part.column("row"), pa.array(texts, pa.string()), pa.array(words.counts()),
                 pa.array(removed)], ["row", "text", "n_words", "n_removed"])
    return run


def _repeated(rows: DataFrame, *hashes: str) -> DataFrame:
    """Places, by document, of the ``hashes`` that ``rows`` hold more than once."""
    twice = materialize(
        rows.groupBy(*hashes).agg(F.count("*").alias("n")).where("n > 1"), "repeated")
    return (spread_join(rows, twice.select(*hashes), hashes, ["key", "place"], "left_semi", twice)
            .groupBy("key").agg(F.collect_list("place").alias("places")))


def cut_repeated_passages(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """``row, text, n_words, n_removed`` for every row of ``docs`` (doc_id, text).

    ``row`` is the input row as a struct, whatever its columns are called. ``text``
    lacks each word covered by a window of ``width`` consecutive words that also
    starts anywhere else, in the same text or another; all occurrences go. Words
    are runs without ASCII white space and are compared as they are. What is left
    keeps its white space; ``n_words`` counts the words before the cut.

    A null text stays null with no words. A repeated row is another occurrence.
    """
    if width < PERIOD + 3:
        raise ValueError(f"width must be at least {PERIOD + 3} words")
    keyed, kind = with_row(docs, F.xxhash64("doc_id", "text").alias("key"))
    anchors = keyed.select("key", "row.text").mapInArrow(
        _anchors(width), "hash long, key long, place int")
    # Both joins take the same columns, so that the texts are shuffled once for the two.
    columns = ["key", "row", "row.text", "places"]
    shared = materialize(_repeated(anchors, "hash"), "anchors")
    windows = (keyed.join(shared, "key").select(*columns)
               .mapInArrow(_windows(width), "hash long, more int, key long, place int"))
    return (keyed.join(_repeated(windows, "hash", "more"), "key", "left").select(*columns)
            .mapInArrow(_cut(width), f"row {kind}, text string, n_words long, n_removed long"))
