"""Token ids in compressed, searchable shard files.

A shard holds the ids of consecutive documents as a wavelet matrix (Claude, Navarro and
Ordóñez, 2015): one plane of bits for each binary digit, highest first, where every
plane lists the ids in the order of the digits above. With counts of ones kept every 512
bits, the id at any place, the number of uses of an id in a range and the place of its
k-th use are read from the planes directly. A vocabulary of 50,000 ids takes 16 bits and
a sixteenth more for each token.

File layout, little-endian: ``WAVM``, then as unsigned 64-bit integers the number of
tokens, documents and planes; the documents' ids (signed 64-bit) and ends (unsigned
64-bit); then for every plane the number of zeros (unsigned 64-bit), the counts of ones
before each block of 512 bits (unsigned 32-bit) and the bits, lowest first, in whole bytes.
"""

from __future__ import annotations

import itertools
import os
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stockyard.llm.words import blocks, take_runs
from stockyard.session import materialize

MAGIC = b"WAVM"
BLOCK = 512
#: Distinct words whose ids a Python worker remembers, and bytes of text encoded together.
REMEMBERED, BLOCK_BYTES = 600_000, 3 << 20
#: ASCII punctuation after a Latin letter. Apostrophes begin endings such as "'s", and bars
#: stand inside special tokens; a capital I with a dot ends in a combining dot in lower case.
AFTER_LETTER = r"([a-z\x{C0}-\x{D6}\x{D8}-\x{F6}\x{F8}-\x{12F}\x{131}-\x{24F}])([!-&(-/:-@\[-`{}~])"


class WaveletMatrix:
    """Ids as bit planes with rank and select; ``planes`` are (zeros, counts, bytes)."""

    def __init__(self, size: int, planes: list[tuple[int, np.ndarray, np.ndarray]]):
        self.size, self.planes = size, planes

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        planes, width = [], int(ids.max()).bit_length() if len(ids) else 0
        for digit in range(width - 1, -1, -1):
            ones = (ids >> ids.dtype.type(digit)) & ids.dtype.type(1) == 1
            padded = np.zeros(-(-len(ids) // BLOCK) * BLOCK, bool)
            padded[:len(ids)] = ones
            per_block = padded.reshape(-1, BLOCK).sum(1)
            counts = (np.cumsum(per_block) - per_block).astype(np.uint32)
            planes.append((len(ids) - int(ones.sum()), counts,
                           np.packbits(ones, bitorder="little")))
            ids = np.concatenate([ids[~ones], ids[ones]])
        return cls(len(ids), planes)

    def ids(self) -> np.ndarray:
        """All ids in order, by undoing the planes from the last to the first."""
        out = np.zeros(self.size, np.uint32)
        for digit, (zeros, _, packed) in enumerate(reversed(self.planes)):
            ones = np.unpackbits(packed, count=self.size, bitorder="little").view(bool)
            before = np.empty_like(out)
            before[~ones] = out[:zeros]
            before[ones] = out[zeros:] | np.uint32(1 << digit)
            out = before
        return out

    def _ones(self, plane: int, at: int) -> int:
        """Ones of a plane before place ``at``."""
        _, counts, packed = self.planes[plane]
        block = min(at // BLOCK, len(counts) - 1)
        bits = np.unpackbits(packed[block * BLOCK // 8:-(-at // 8)], bitorder="little")
        return int(counts[block]) + int(bits[:at - block * BLOCK].sum())

    def access(self, at: int) -> int:
        """The id at place ``at``."""
        if not 0 <= at < self.size:
            raise IndexError(at)
        value = 0
        for plane, (zeros, _, packed) in enumerate(self.planes):
            one = int(packed[at // 8]) >> (at % 8) & 1
            ones = self._ones(plane, at)
            at = zeros + ones if one else at - ones
            value = 2 * value + one
        return value

    def _narrow(self, value: int, low: int, high: int) -> tuple[int, int]:
        """Where the uses of ``value`` among places ``low`` to ``high`` lie below the last plane."""
        if value < 0 or value.bit_length() > len(self.planes):
            return 0, 0
        for plane, (zeros, _, _) in enumerate(self.planes):
            a, b = self._ones(plane, low), self._ones(plane, high)
            one = value >> (len(self.planes) - 1 - plane) & 1
            low, high = (zeros + a, zeros + b) if one else (low - a, high - b)
        return low, high

    def count(self, value: int, low: int = 0, high: int | None = None) -> int:
        """How often ``value`` occurs from place ``low`` up to, not including, ``high``."""
        if not self.size:
            return 0
        low, high = self._narrow(value, low, self.size if high is None else high)
        return high - low

    def select(self, value: int, k: int) -> int:
        """Place of the use number ``k`` (from 0) of ``value``."""
        if not 0 <= k < self.count(value):
            raise IndexError(k)
        at = self._narrow(value, 0, self.size)[0] + k
        for plane in range(len(self.planes) - 1, -1, -1):
            zeros = self.planes[plane][0]
            one = at >= zeros
            low, high, wanted = 0, self.size, at - zeros if one else at
            # The place whose bit is number ``wanted`` of its kind.
            while low < high:
                middle = (low + high) // 2
                ones = self._ones(plane, middle + 1)
                if (ones if one else middle + 1 - ones) > wanted:
                    high = middle
                else:
                    low = middle + 1
            at = low
        return at


def pack_shard(doc_ids: np.ndarray, ends: np.ndarray, matrix: WaveletMatrix) -> bytes:
    """The bytes of a shard file."""
    parts = [MAGIC, np.array([matrix.size, len(doc_ids), len(matrix.planes)], "<u8"),
             doc_ids.astype("<i8"), ends.astype("<u8")]
    for zeros, counts, packed in matrix.planes:
        parts += [np.array([zeros], "<u8"), counts.astype("<u4"), packed]
    return b"".join(p if isinstance(p, bytes) else p.tobytes() for p in parts)


def unpack_shard(data: bytes) -> tuple[np.ndarray, np.ndarray, WaveletMatrix]:
    """Documents' ids, ends and the wavelet matrix of a shard file."""
    if data[:4] != MAGIC:
        raise ValueError("not a token shard")
    at = 4

    def read(kind: str, n: int) -> np.ndarray:
        nonlocal at
        out = np.frombuffer(data, kind, n, at)
        at += out.nbytes
        return out

    size, n_docs, n_planes = map(int, read("<u8", 3))
    doc_ids, ends, planes = read("<i8", n_docs), read("<u8", n_docs), []
    for _ in range(n_planes):
        planes.append((int(read("<u8", 1)[0]), read("<u4", -(-size // BLOCK)),
                       read("u1", -(-size // 8))))
    return doc_ids, ends.astype(np.int64), WaveletMatrix(size, planes)


class _Encoder:
    """Ids of texts from the tokenizers library, each text closed by ``end_id``.

    If the vocabulary drops white space, the ids of a text are those of its words, and
    only distinct words are encoded; otherwise whole texts are.
    """

    def __init__(self, definition: str, end_id: int):
        # Spark already runs a task on every core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer, self.end_id = Tokenizer.from_str(definition), end_id
        split = self.tokenizer.pre_tokenizer
        self.by_word = split is not None and not split.pre_tokenize_str(" \n\t")
        # If case and a space before punctuation make no difference, there are fewer words to encode.
        ids = [self.tokenizer.encode(t, add_special_tokens=False).ids
               for t in ("Ab.C,d$%\u00e9<", "ab .c ,d $%\u00e9 <")]
        self.plain = self.by_word and ids[0] == ids[1]
        self.special = self.tokenizer.get_added_tokens_decoder().values()
        self._forget()

    def _forget(self) -> None:
        self.slots = {"": 0}
        self.flat, self.begin = np.array([self.end_id], np.uint32), np.array([0, 0])
        self.length = np.array([0, 1])

    def _learn(self, words: list[str]) -> None:
        found = [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        length = np.fromiter(map(len, found), np.int64, len(found))
        begin = len(self.flat) + np.cumsum(length) - length
        self.slots.update(zip(words, range(len(self.begin), len(self.begin) + len(words))))
        self.begin, self.length = np.append(self.begin, begin), np.append(self.length, length)
        self.flat = np.concatenate([self.flat, np.fromiter(
            itertools.chain.from_iterable(found), np.uint32, int(length.sum()))])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids one after the other, and the number of ids of every text."""
        texts = pc.fill_null(texts, "")
        # The library composes letters with marks before it lowers their case.
        if self.plain and not pc.any(pc.match_substring_regex(texts, r"\p{M}")).as_py():
            plain = pc.replace_substring_regex(pc.ascii_lower(texts), AFTER_LETTER, r"\1 \2")
            if all(pc.sum(pc.count_substring(plain, t.content)).as_py()
                   == pc.sum(pc.count_substring(texts, t.content)).as_py() for t in self.special):
                texts = plain
        if self.by_word:
            lists = pc.ascii_split_whitespace(texts)
            words, ends = lists.flatten().dictionary_encode(), lists.offsets.to_numpy(False)
            ends = ends[1:] - ends[0]
        else:
            words, ends = texts.dictionary_encode(), np.arange(1, len(texts) + 1)
        names = words.dictionary.to_pylist()
        new = [w for w in names if w not in self.slots]
        if len(self.slots) + len(new) > REMEMBERED or not self.by_word:
            self._forget()
            new = [w for w in names if w]
        if new:
            self._learn(new)
        slots = np.fromiter(map(self.slots.__getitem__, names), np.int64, len(names))
        order = np.insert(slots[words.indices.to_numpy(False)], ends, 1)
        ids, lengths = take_runs(self.flat, self.begin, self.length, order)
        upto = np.append(0, np.cumsum(lengths))[ends + np.arange(1, len(ends) + 1)]
        return ids, np.diff(upto, prepend=0)


@lru_cache(maxsize=1)
def _encoder(definition: str, end_id: int) -> _Encoder:
    """One encoder a Python worker, so that its later tasks know the words of earlier ones."""
    return _Encoder(definition, end_id)


def write_token_shards(docs: DataFrame, vocabulary: str, folder: str, end_id: int = 1,
                       shard_tokens: int = 1 << 22) -> DataFrame:
    """Encode ``docs`` (doc_id, text) into shard files under ``folder`` and list them.

    ``vocabulary`` is the path of a tokenizers JSON file, read once on the driver;
    ``folder`` a path or address that every executor reaches. Shards follow ascending
    ``doc_id`` and hold about ``shard_tokens`` ids (more only for one longer document);
    every document ends with ``end_id``. A null text is an empty one; rows without
    ``doc_id`` are left out; repeated rows are kept.

    Returns ``part, number, path, n_tokens``, in whose order the shards follow each
    other. A task that is run again writes new files, and only those of the run that
    counted are listed.
    """
    with open(vocabulary, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        encoder = _encoder(shared.value, end_id)
        part = TaskContext.get().partitionId()
        number, held, size = 0, [], 0

        def close() -> pa.RecordBatch:
            doc_ids, ids, lengths = (np.concatenate(x) for x in zip(*held))
            path = f"{root}/{part:06d}-{number:06d}-{uuid.uuid4().hex}.wavm"
            with store.open_output_stream(path) as out:
                out.write(pack_shard(doc_ids, np.cumsum(lengths), WaveletMatrix.build(ids)))
            return pa.RecordBatch.from_pydict(
                {"part": [part], "number": [number], "path": [path], "n_tokens": [len(ids)]})

        for block in blocks(batches, limit=BLOCK_BYTES):
            ids, lengths = encoder.encode(block.column("text"))
            if held and size + len(ids) > shard_tokens:
                yield close()
                number, held, size = number + 1, [], 0
            held.append((block.column("doc_id").to_numpy(False), ids, lengths))
            size += len(ids)
        if held:
            yield close()

    ordered = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
               .where("doc_id IS NOT NULL").repartitionByRange("doc_id")
               .sortWithinPartitions("doc_id"))
    return materialize(ordered.mapInArrow(
        write, "part long, number long, path string, n_tokens long"), "token-shards")


def read_token_shards(shards: DataFrame, folder: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` of every document in the files that ``shards`` lists.

    ``start`` is the number of ids before the document in all shards; ``ids`` its ids as
    little-endian unsigned 32-bit integers.
    """
    order = Window.orderBy("part", "number")
    placed = shards.select("path", (F.sum("n_tokens").over(order) - F.col("n_tokens"))
                           .alias("start"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for row in batch.to_pylist():
                with store.open_input_stream(row["path"]) as file:
                    doc_ids, ends, matrix = unpack_shard(file.read())
                begins = np.append(0, ends[:-1])
                ids = matrix.ids().astype("<u4")
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc_ids), pa.array(begins + row["start"]), pa.array(ends - begins),
                     pa.Array.from_buffers(pa.binary(), len(ends), [
                         None, pa.py_buffer(np.append(0, 4 * ends).astype(np.int32)),
                         pa.py_buffer(ids)])], ["doc_id", "start", "n_tokens", "ids"])

    # One row a file: without a number of partitions all would be read by one task.
    return placed.repartition(min(max(shards.count(), 1), 10_000), "path").mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids binary")
