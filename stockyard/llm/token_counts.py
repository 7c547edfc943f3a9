"""Token counts of whole texts under a byte-pair vocabulary, by merging numpy arrays.

The distinct pre-tokens of a block lie one after the other in one array of symbols.
Each step finds the lowest merge rank of every sequence and applies it in all
sequences at the same time, until no pair can be merged; the symbols left are the
tokens. Normalising and splitting are left to the tokenizers library, so they follow
the vocabulary file.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import PreTokenizedString, Tokenizer

from stockyard.llm.words import blocks

NEVER = np.iinfo(np.int64).max
#: Distinct words whose counts a Python worker remembers between blocks.
REMEMBERED = 400_000


class MergeCounter:
    """Counts the tokens of words for one vocabulary file (its JSON text).

    The file must be a byte-pair vocabulary whose splitting drops white space, so that
    the tokens of a text are those of its words.
    """

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model, self.tokenizer = spec["model"], Tokenizer.from_str(definition)
        if model["type"] != "BPE" or self.tokenizer.pre_tokenizer.pre_tokenize_str(" \n"):
            raise ValueError("a byte-pair vocabulary that drops white space is needed")
        self.special = [t["content"] for t in spec["added_tokens"]]
        vocab, suffix = model["vocab"], model["end_of_word_suffix"] or ""
        self.size = len(vocab)
        # Byte-level symbols are the characters below U+0180.
        self.inner = np.array([vocab.get(chr(c), -1) for c in range(0x180)])
        self.final = np.array([vocab.get(chr(c) + suffix, -1) for c in range(0x180)])
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        keys = np.array([vocab[a] * self.size + vocab[b] for a, b in pairs])
        self.product = np.array([vocab[a + b] for a, b in pairs])
        self.rank = np.argsort(keys, kind="stable")
        self.keys = keys[self.rank]
        # A merge may run at all its places at once unless its product merges earlier.
        earliest = np.full(self.size, NEVER)
        for side in (keys // self.size, keys % self.size):
            np.minimum.at(earliest, side, np.arange(len(keys)))
        self.at_once = earliest[self.product] > np.arange(len(keys))
        self.words: dict[str, int] = {}

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.rank[at], NEVER)

    def merge(self, pieces: list[str]) -> np.ndarray:
        """Number of tokens of every pre-token."""
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        codes = np.frombuffer("".join(pieces).encode("utf-32-le"), np.uint32)
        symbols = self.inner[codes]
        ends = np.cumsum(lengths) - 1
        symbols[ends] = self.final[codes[ends]]
        owner = np.repeat(np.arange(len(pieces)), lengths)
        ranks = np.full(len(symbols), NEVER)
        inside = np.flatnonzero(owner[:-1] == owner[1:])
        ranks[inside] = self._ranks(symbols[inside], symbols[inside + 1])
        counts = lengths.copy()
        while len(symbols):
            begin = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            length = np.diff(np.append(begin, len(owner)))
            lowest = np.minimum.reduceat(ranks, begin)
            counts[owner[begin]] = length
            going = np.repeat(lowest != NEVER, length)
            lowest = np.repeat(lowest, length)[going]
            symbols, owner, ranks = symbols[going], owner[going], ranks[going]
            hit = np.flatnonzero(ranks == lowest)
            if not len(hit):
                break
            # Of overlapping places ("aaa") every second one is taken, from the left.
            number = np.arange(len(hit))
            alone = np.append(True, np.diff(hit) != 1)
            first = np.append(True, owner[hit[1:]] != owner[hit[:-1]])
            run = np.maximum.accumulate(np.where(alone | first, number, 0))
            hit = hit[((number - run) % 2 == 0) & (self.at_once[ranks[hit]] | first)]
            symbols[hit] = self.product[ranks[hit]]
            keep = np.ones(len(symbols), bool)
            keep[hit + 1] = False
            at = hit - np.arange(len(hit))
            symbols, owner, ranks = symbols[keep], owner[keep], ranks[keep]
            changed = np.unique(np.concatenate([at, at[at > 0] - 1]))
            pair = changed[changed < len(symbols) - 1]
            pair = pair[owner[pair] == owner[pair + 1]]
            ranks[changed] = NEVER
            ranks[pair] = self._ranks(symbols[pair], symbols[pair + 1])
        return counts

    def _count_new(self, words: list[str]) -> np.ndarray:
        # White space beyond ASCII may end, split or blank a word, so every pre-token is
        # traced to its word by its place in the text before normalising.
        text = PreTokenizedString(" ".join(words))
        text.normalize(self.tokenizer.normalizer.normalize)
        self.tokenizer.pre_tokenizer.pre_tokenize(text)
        split = text.get_splits("original", "char")
        if not split:
            return np.zeros(len(words), np.int64)
        pieces = pa.array([p for p, *_ in split]).dictionary_encode()
        counts = self.merge(pieces.dictionary.to_pylist())[pieces.indices.to_numpy(False)]
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
        word = np.searchsorted(ends, np.fromiter((a for _, (a, _), _ in split), np.int64, len(split)))
        return np.bincount(word, counts, len(words)).astype(np.int64)

    def count(self, texts: pa.Array) -> np.ndarray:
        """Number of tokens of every text; special tokens count where their string occurs."""
        texts = pc.fill_null(texts, "")
        total = np.zeros(len(texts), np.int64)
        for token in self.special:
            if pc.any(pc.match_substring(texts, token)).as_py():
                total += pc.count_substring(texts, token).to_numpy(False)
                texts = pc.replace_substring(texts, token, " ")
        words = pc.ascii_split_whitespace(texts)
        distinct = words.flatten().dictionary_encode()
        names = distinct.dictionary.to_pylist()
        known = self.words
        new = [w for w in names if w and w not in known]
        if len(known) + len(new) > REMEMBERED:
            known.clear()
            new = [w for w in names if w]
        if new:
            known.update(zip(new, self._count_new(new).tolist()))
        known[""] = 0
        counts = np.fromiter(map(known.__getitem__, names), np.int64, len(names))
        upto = np.append(0, np.cumsum(counts[distinct.indices.to_numpy(False)]))
        ends = words.offsets.to_numpy(False) - words.offsets[0].as_py()
        return total + np.diff(upto[ends])


@lru_cache(maxsize=1)
def _counter(definition: str) -> MergeCounter:
    """One counter a Python worker, so that its later tasks know the words of earlier ones."""
    return MergeCounter(definition)


def count_tokens(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id, n_bytes, n_tokens`` for every row of ``docs`` (doc_id, text).

    ``vocabulary`` is the path of a tokenizers JSON file, read once on the driver. No
    begin, end or padding tokens are added and nothing is cut off. A null text has no
    bytes and no tokens.
    """
    with open(vocabulary, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(shared.value)
        for part in blocks(batches):
            texts = part.column("text")
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"),
                 pc.fill_null(pc.binary_length(texts), 0).cast(pa.int64()),
                 pa.array(counter.count(texts))], ["doc_id", "n_bytes", "n_tokens"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, n_bytes long, n_tokens long")
