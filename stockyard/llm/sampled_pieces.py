"""Sampled SentencePiece segmentations and their lossless decoding.

All ways to cut a word into pieces form a lattice. A forward pass sums the weights of
all paths to every position (filtering); walking back from the end, each piece is drawn
with its share of that sum (sampling), so whole segmentations come out with their exact
probability. The random numbers are hashes of the row's key, the place in the text and
the step: the same row always gives the same pieces, on any cluster and after any retry.

Pieces never continue past a space, so a lattice is built once for each distinct word and
remembered for later texts; all occurrences in a block are then drawn together. Chances are
whole numbers of 2**-53, so a word's draws do not depend on the words around it.

Memory is bounded: lattices are built for a few thousand words at a time, into arrays that
are filled once and then begun anew. Decoding needs only the bytes of every piece.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockyard.llm.rows import from_row, with_row
from stockyard.llm.words import blocks, mix, take_runs

SPACE_SIGN = "\u2581"
#: Bytes of text whose words are drawn together.
BLOCK_BYTES = 1 << 19
#: Lattice edges after which a Python worker forgets all lattices, 14 bytes each, and new
#: words whose lattices are built together.
REMEMBERED, TOGETHER = 3_000_000, 4096
_STEP = np.uint64(0x9E3779B97F4A7C15)
#: What a lattice spans: spaces with the word after them, spaces alone, or a line end.
UNIT = re.compile(r" *[^ \n]+| +|\n")


class PieceBytes:
    """The bytes that every piece of a SentencePiece model (its own bytes) stands for."""

    def __init__(self, model: bytes):
        own = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.size = own.get_piece_size()
        bytes_of, self.pieces, self.byte_ids = [b""] * self.size, {}, np.full(256, own.unk_id())
        for i in range(self.size):
            piece = own.id_to_piece(i)
            if own.is_byte(i):
                bytes_of[i] = bytes([int(piece[1:-1], 16)])
                self.byte_ids[bytes_of[i][0]] = i
            elif not (own.is_control(i) or own.is_unknown(i) or own.is_unused(i)):
                piece = piece.replace(SPACE_SIGN, " ")
                bytes_of[i] = piece.encode()
                self.pieces[piece] = i, own.get_score(i)
        if (self.byte_ids == own.unk_id()).any():
            raise ValueError("the model has no byte pieces, so decoding would lose characters")
        self.flat = np.frombuffer(b"".join(bytes_of), np.uint8)
        self.length = np.fromiter(map(len, bytes_of), np.int64, self.size)
        self.begin = np.cumsum(self.length) - self.length

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> pa.Array:
        """The texts of consecutive runs of ``counts`` ids."""
        data, lengths = take_runs(self.flat, self.begin, self.length, ids)
        ends = np.append(0, np.cumsum(lengths))[np.append(0, np.cumsum(counts))]
        texts = pa.Array.from_buffers(pa.large_string(), len(counts), [
            None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(data)])
        return pc.utf8_slice_codeunits(texts, 1)


class PieceSampler:
    """Samples segmentations under one SentencePiece model (its bytes).

    The weight of a piece is its probability to the power ``sharpness``. Byte-pair models
    store merge ranks instead of probabilities; these are read as Zipf's law,
    ``1 / (rank + 2)``. Characters without a piece are spelt as byte pieces.
    """

    def __init__(self, model: bytes, sharpness: float):
        known = PieceBytes(model)
        pieces, self.size, self.byte_ids = known.pieces, known.size, known.byte_ids
        self.longest = max(map(len, pieces))
        scores = np.array([score for _, score in pieces.values()])
        if (scores == np.floor(scores)).all():
            scores = -np.log(2 + np.minimum(-scores, self.size))
        hashes = np.ones(len(pieces), np.uint64)
        # Most runs of characters begin no piece; few of their hashes begin as those that do.
        self.begins = np.zeros(1 << 20, bool)
        for i in range(self.longest):
            long = np.array([len(p) > i for p in pieces])
            codes = np.array([ord(p[i]) for p in pieces if len(p) > i], np.uint64)
            hashes[long] = self._longer(hashes[long], codes)
            self.begins[hashes[long] >> np.uint64(44)] = True
        order = np.argsort(hashes)
        self.hashes = hashes[order]
        self.ids = np.array([i for i, _ in pieces.values()])[order]
        self.scores = scores[order] * sharpness
        self.unseen = -np.log(2 + self.size) * sharpness
        # Edges are sorted by the node they end at, longest first. Pages of these arrays take
        # no memory before they are written to.
        room = 2 * REMEMBERED
        self.chance, self.number = np.empty(room, np.uint64), np.empty(room, np.int32)
        self.width = np.empty(room, np.int16)
        # The first edge of every node (-1: a unit's start), and the last node of every unit.
        self.first, self.last = np.empty(room, np.int64), np.empty(room, np.int64)
        self._forget()

    def _forget(self) -> None:
        self.slots: dict[str, int] = {}
        self.n_edges = self.n_nodes = 0

    def _put(self, name: str, at: int, values: np.ndarray) -> None:
        """Write ``values`` from place ``at`` on, into a longer array if they do not fit."""
        array = getattr(self, name)
        if at + len(values) > len(array):
            array = np.concatenate([array[:at], np.empty(2 * len(values) + at, array.dtype)])
            setattr(self, name, array)
        array[at:at + len(values)] = values

    def _last_nodes(self, units: list[str]) -> np.ndarray:
        """The last node of every unit, with lattices built for those not yet known."""
        if self.n_edges > REMEMBERED:
            self._forget()
        # Units of like length are summed in few steps.
        new = sorted((u for u in units if u not in self.slots), key=len)
        at = 0
        while at < len(new):
            part = new[at:at + max(1, min(TOGETHER, 32 * TOGETHER // len(new[at])))]
            chance, width, number, first, last = self._filter(part)
            self._put("chance", self.n_edges, chance)
            self._put("width", self.n_edges, width)
            self._put("number", self.n_edges, number)
            self._put("first", self.n_nodes, np.where(first < 0, -1, first + self.n_edges))
            self._put("last", len(self.slots), last + self.n_nodes)
            self.slots.update(zip(part, range(len(self.slots), len(self.slots) + len(part))))
            self.n_edges += len(chance)
            self.n_nodes += len(first)
            at += len(part)
        return self.last[np.fromiter(map(self.slots.__getitem__, units), np.int64, len(units))]

    @staticmethod
    def _longer(hashes: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Hashes of runs of characters from those of runs one shorter."""
        out = (hashes + codes) * _STEP
        return out ^ (out >> np.uint64(29))

    def _lattice(self, units: list[str]) -> tuple[np.ndarray, ...]:
        """Edges of all units by their end, longest first: end, start, id and log weight.

        Place ``i`` of a unit's characters, which lie one after the other with one place
        more for each unit's start, is a node.
        """
        text = "\0" + "\0".join(units)
        codes = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64)
        lengths = np.fromiter(map(len, units), np.int64, len(units))
        starts = np.cumsum(lengths + 1) - lengths - 1
        place = np.arange(len(codes)) - np.repeat(starts, lengths + 1)
        ends, begins, ids, weights = [], [], [], []
        first = np.flatnonzero(place > 0)
        left = np.repeat(lengths, lengths + 1)[first] - place[first] + 1
        hashes = np.ones(len(first), np.uint64)
        for length in range(1, min(self.longest, int(lengths.max())) + 1):
            if length > 1:
                fits = left >= length
                first, left, hashes = first[fits], left[fits], hashes[fits]
            hashes = self._longer(hashes, codes[first + (length - 1)])
            likely = np.flatnonzero(self.begins[hashes >> np.uint64(44)])
            every, first, left, hashes = first, first[likely], left[likely], hashes[likely]
            at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
            found = np.flatnonzero(self.hashes[at] == hashes)
            at = at[found]
            ends.append(first[found] + (length - 1))
            begins.append(first[found] - 1)
            ids.append(self.ids[at])
            weights.append(self.scores[at])
            if length == 1:
                # Without a piece of its own, a character stands for its bytes.
                to = np.delete(every, likely[found])
                ends.append(to)
                begins.append(to - 1)
                ids.append(self.size + codes[to].astype(np.int64))
                weights.append(np.full(len(to), self.unseen))
        end, begin, number, weight = map(np.concatenate, (ends, begins, ids, weights))
        order = np.argsort(end * self.longest + (begin - end))
        return end[order], begin[order], number[order], weight[order], place, starts + lengths

    def _filter(self, units: list[str]) -> tuple[np.ndarray, ...]:
        """Cumulative chance, length and id of all edges, each node's first edge, each unit's last node."""
        end, begin, number, weight, place, last = self._lattice(units)
        first = np.flatnonzero(np.append(True, end[1:] != end[:-1]))
        size = np.diff(np.append(first, len(end)))
        # All nodes that lie equally far from their unit's start are summed together.
        level = place[end[first]]
        order = np.argsort(level, kind="stable")
        edges, sizes = take_runs(np.arange(len(end)), first, size, order)
        nodes, sources, weight = end[first][order], begin[edges], weight[edges]
        cuts = np.searchsorted(level[order], np.arange(1, level.max() + 2))
        starts = np.append(0, np.cumsum(sizes))
        total, share = np.zeros(len(place)), np.empty(len(end))
        for a, b in zip(cuts[:-1], cuts[1:]):
            lo, hi = starts[a], starts[b]
            at = starts[a:b] - lo
            value = total[sources[lo:hi]] + weight[lo:hi]
            top = np.maximum.reduceat(value, at)
            value = np.exp(value - np.repeat(top, sizes[a:b]))
            sums = np.add.reduceat(value, at)
            total[nodes[a:b]] = top + np.log(sums)
            share[edges[lo:hi]] = value / np.repeat(sums, sizes[a:b])
        # Sums of whole numbers may run over: differences stay exact.
        share = (share * 2.0 ** 53).astype(np.uint64)
        upto = np.cumsum(share)
        upto -= np.repeat(upto[first] - share[first], size)
        upto[first + size - 1] = 1 << 53
        edge = np.full(len(place), -1)
        edge[end[first]] = first
        return upto, end - begin, number, edge, last

    def encode(self, texts: pa.Array, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all texts one after the other, and the number of each text."""
        # As the model does, a space is put before every text that is not empty.
        split = [UNIT.findall(" " + t) if t else [] for t in texts.to_pylist()]
        size = np.fromiter(map(len, split), np.int64, len(split))
        if not size.sum():
            return np.zeros(0, np.int64), size
        units = pa.array([u for found in split for u in found]).dictionary_encode()
        node = self._last_nodes(units.dictionary.to_pylist())[units.indices.to_numpy(False)]
        chance, width, number, first = self.chance, self.width, self.number, self.first
        place = np.arange(len(node)) - np.repeat(np.cumsum(size) - size, size)
        seed = mix(np.repeat(mix(keys.astype(np.uint64)), size) + place.astype(np.uint64) * _STEP)
        active, drawn, count = np.arange(len(node)), [], np.zeros(len(node), np.int64)
        while len(active):
            dice = mix(seed[active] + np.uint64(len(drawn) + 1)) >> np.uint64(11)
            edge = first[node]
            beyond = np.flatnonzero(chance[edge] <= dice)
            while len(beyond):
                edge[beyond] += 1
                beyond = beyond[chance[edge[beyond]] <= dice[beyond]]
            drawn.append((active, number[edge]))
            count[active] += 1
            node = node - width[edge]
            going = first[node] >= 0
            active, node = active[going], node[going]
        # Pieces were drawn from the end of each unit to its start.
        ids, ends = np.empty(count.sum(), np.int64), np.cumsum(count)
        for step, (at, found) in enumerate(drawn):
            ids[ends[at] - 1 - step] = found
        upto = np.append(0, ends)[np.append(0, np.cumsum(size))]
        odd = np.flatnonzero(ids >= self.size)
        if len(odd):
            chars, which = np.unique(ids[odd] - self.size, return_inverse=True)
            spelt = [chr(c).encode() for c in chars]
            lengths = np.fromiter(map(len, spelt), np.int64, len(spelt))
            flat = np.concatenate([ids, self.byte_ids[np.frombuffer(b"".join(spelt), np.uint8)]])
            at, length = np.arange(len(ids)), np.ones(len(ids), np.int64)
            at[odd] = len(ids) + (np.cumsum(lengths) - lengths)[which]
            length[odd] = lengths[which]
            ids, length = take_runs(flat, at, length, np.arange(len(ids)))
            upto = np.append(0, np.cumsum(length))[upto]
        return ids, np.diff(upto)


@lru_cache(maxsize=1)
def _sampler(model: bytes, sharpness: float) -> PieceSampler:
    """One sampler for all tasks of a Python worker."""
    return PieceSampler(model, sharpness)


@lru_cache(maxsize=1)
def _piece_bytes(model: bytes) -> PieceBytes:
    return PieceBytes(model)


def sample_pieces(docs: DataFrame, model: str, sharpness: float = 1.0) -> DataFrame:
    """``row, pieces`` for every row of ``docs`` (doc_id, text).

    ``row`` is the input row as a struct, whatever its columns are called; ``pieces`` are
    the ids of one segmentation drawn for ``doc_id``, so repeated rows get the same.
    ``model`` is the path of a SentencePiece model with byte pieces, read once on the
    driver. An empty text has no pieces, a null text null; a null ``doc_id`` counts as 0.
    """
    with open(model, "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler = _sampler(shared.value, sharpness)
        for part in blocks(from_row(batches, "text"), limit=BLOCK_BYTES):
            texts = part.column("text")
            ids, counts = sampler.encode(texts, part.column("key").to_numpy(False))
            lists = pa.ListArray.from_arrays(
                np.append(0, np.cumsum(counts)).astype(np.int32), ids.astype(np.int32),
                mask=texts.is_null())
            yield pa.RecordBatch.from_arrays([part.column("row"), lists], ["row", "pieces"])

    rows, kind = with_row(docs, F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("key"))
    return rows.mapInArrow(run, f"row {kind}, pieces array<int>")


def decode_pieces(encoded: DataFrame, model: str) -> DataFrame:
    """``row, text`` for every row of ``encoded`` (with a column ``pieces``).

    The text is exactly the one that was encoded, line ends and repeated spaces
    included; null pieces give null.
    """
    with open(model, "rb") as file:
        shared = encoded.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _piece_bytes(shared.value)
        for batch in from_row(batches, "pieces"):
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                pieces = part.column("pieces")
                texts = table.decode(pieces.flatten().to_numpy(False),
                                     pc.fill_null(pieces.value_lengths(), 0).to_numpy(False))
                texts = pc.if_else(pieces.is_null(), None, texts).cast(pa.string())
                yield pa.RecordBatch.from_arrays([part.column("row"), texts], ["row", "text"])

    rows, kind = with_row(encoded)
    return rows.mapInArrow(run, f"row {kind}, text string")
