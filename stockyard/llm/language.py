"""Language identification of whole texts, with spans for texts that mix languages.

The UTF-8 lead byte of a word tells its script range, and only languages that use
that script stay candidates for it. Each candidate gets the word's log-likelihood
under the language's letter trigrams. A Viterbi pass with a penalty for every
switch then labels all words, so single odd words do not break a span while a
quoted paragraph becomes a span of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockyard.llm.words import BLOCK_BYTES, Words, blocks, byte_set

#: Everything in ASCII but letters ends a word.
NOT_LETTER = byte_set(b for b in range(128) if not chr(b).isalpha())
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint32)
#: First lead byte of each script range: Latin, Greek, Cyrillic, Armenian and Hebrew,
#: Arabic, Indic and Thai, other alphabets and signs, kana and Han, Hangul, the rest.
SCRIPTS = (0x00, 0xCD, 0xD0, 0xD5, 0xD8, 0xE0, 0xE1, 0xE3, 0xEA, 0xEE)
_SCRIPT = np.searchsorted(SCRIPTS, np.arange(256), "right") - 1
BUCKETS = 1 << 16
#: Log-likelihood that a switch of language has to gain, in nats.
SWITCH = 15.0
UNDETERMINED = "und"


@dataclass(frozen=True)
class LanguageModel:
    """``scores[bucket, language]`` are log-probabilities; ``allowed[script, language]``."""

    languages: list[str]
    scores: np.ndarray
    allowed: np.ndarray


def _trigrams(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of the trigram around every byte of the words, and where each word begins."""
    letters = _LOWER[words.data]
    before, after = np.append(np.uint32(0), letters[:-1]), np.append(letters[1:], np.uint32(0))
    before[words.first] = 0
    after[words.last - 1] = 0
    grams = ((before << np.uint32(16)) | (letters << np.uint32(8)) | after)[words.inside]
    lengths = words.last - words.first
    return (grams * np.uint32(2654435761)) >> np.uint32(16), np.cumsum(lengths) - lengths


def fit_languages(labelled: DataFrame, sample: int = 10_000) -> LanguageModel:
    """Learn from ``labelled`` (doc_id, text, lang); rows without text or lang are ignored.

    Of a language with more than ``sample`` documents about that many are read, chosen
    by a hash of ``doc_id``; of any other language all are, so rare ones stay known.
    """
    known = labelled.where("text IS NOT NULL AND lang IS NOT NULL AND doc_id IS NOT NULL")
    sizes = known.groupBy("lang").agg(F.count("*").alias("n_docs"))
    # Evenly spread over [0, 1).
    place = F.shiftrightunsigned(F.xxhash64("doc_id"), 11) / F.lit(2.0 ** 53)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in blocks(batches):
            words = Words(part.column("text"), NOT_LETTER)
            if not len(words):
                continue
            names = part.column("lang").dictionary_encode()
            lang = names.indices.to_numpy(False)[words.text_of_word()].astype(np.int64)
            grams, _ = _trigrams(words)
            keys = np.concatenate([
                np.repeat(lang, words.last - words.first) * 2 * BUCKETS + grams,
                lang * 2 * BUCKETS + BUCKETS + _SCRIPT[words.data[words.first]]])
            keys, n = np.unique(keys, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [names.dictionary.take(pa.array(keys // (2 * BUCKETS))),
                 pa.array(keys % (2 * BUCKETS)), pa.array(n)], ["lang", "feature", "n"])

    # At most 2 ** 16 trigram buckets and ten scripts for each language.
    rows = (known.join(F.broadcast(sizes), "lang").where(place < sample / F.col("n_docs"))
            .select("lang", "text")
            .mapInArrow(count, "lang string, feature long, n long")
            .groupBy("lang", "feature").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(rows["lang"].unique())
    counts = np.zeros((2 * BUCKETS, len(languages)))
    counts[rows["feature"], np.searchsorted(languages, rows["lang"])] = rows["n"]
    grams, scripts = counts[:BUCKETS] + 0.1, counts[BUCKETS:BUCKETS + len(SCRIPTS)]
    return LanguageModel([str(x) for x in languages],
                         np.log(grams / grams.sum(0)).astype(np.float32),
                         scripts >= 0.001 * scripts.sum(0))


def _word_scores(words: Words, model: LanguageModel) -> np.ndarray:
    grams, at = _trigrams(words)
    scores = np.add.reduceat(model.scores[grams], at, axis=0).astype(np.float64)
    allowed = model.allowed[_SCRIPT[words.data[words.first]]]
    # A script that no language uses says nothing.
    known = allowed.any(1)
    scores[~known] = 0
    return np.where(allowed | ~known[:, None], scores, scores.min(1, keepdims=True) - SWITCH)


def _gain_of_switching(scores: np.ndarray, main: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """For each text, the most that any stretch of words gains over its ``main`` language."""
    own = np.take_along_axis(scores, main[:, None], 1)[:, 0]
    others = scores.copy()
    np.put_along_axis(others, main[:, None], -np.inf, 1)
    gain = others.max(1) - own
    # The largest sum of a stretch, for all texts at once: each text lies far below the last.
    text = np.zeros(len(gain))
    text[begin[1:]] = 1
    total = np.cumsum(gain) - np.cumsum(text) * (2 * np.abs(gain).sum() + 1)
    return np.maximum.reduceat(total - np.minimum.accumulate(total - gain), begin)


def _viterbi(scores: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Best label of every word of texts that lie one after the other in ``scores``."""
    order = np.argsort(-lengths, kind="stable")
    begin, size = (np.cumsum(lengths) - lengths)[order], lengths[order]
    active = np.searchsorted(-size, -np.arange(size[0]), "left")
    best = scores[begin].copy()
    back = np.zeros(scores.shape, np.int16)
    every = np.arange(scores.shape[1], dtype=np.int16)
    for t in range(1, size[0]):
        k = active[t]
        now = best[:k]
        top = now.argmax(1)
        switched = now[np.arange(k), top] - SWITCH
        stay = now >= switched[:, None]
        back[begin[:k] + t] = np.where(stay, every, top[:, None])
        best[:k] = np.where(stay, now, switched[:, None]) + scores[begin[:k] + t]
    path = np.zeros(len(scores), np.int64)
    label = best.argmax(1)
    for t in range(size[0] - 1, -1, -1):
        k = active[t]
        path[begin[:k] + t] = label[:k]
        label[:k] = back[begin[:k] + t, label[:k]]
    return path


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, lang_pred, score, spans`` for every row of ``docs`` (doc_id, text).

    ``spans`` lists the runs of words of one language in order, as ``lang`` and
    ``n_words`` (words are runs of letters). ``lang_pred`` is the language with the
    most bytes of words, the first by name if several have as many, and ``score``
    its share. A text that is null or has no letters gets ``und``, 0 and no spans. Repeated
    rows are labelled each time.
    """
    shared = docs.sparkSession.sparkContext.broadcast(
        (model.languages, model.scores, model.allowed))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = LanguageModel(*shared.value)
        names = pa.array([*model.languages, UNDETERMINED])
        none = len(model.languages)
        # Every word has a score in every language.
        for part in blocks(batches, limit=BLOCK_BYTES * 8 // max(none, 8)):
            words = Words(part.column("text"), NOT_LETTER)
            counts = words.counts()
            full = np.flatnonzero(counts)
            label, share = np.full(len(counts), none), np.zeros(len(counts))
            path = np.zeros(len(words), np.int64)
            if len(full) and none:
                scores = _word_scores(words, model)
                begin = words.bounds[:-1][full]
                main = np.add.reduceat(scores, begin, axis=0).argmax(1)
                path = np.repeat(main, counts[full])
                if none > 1:
                    # No stretch pays for a switch: the best path stays in one language.
                    mixed = _gain_of_switching(scores, path, begin) > SWITCH
                    inside = np.repeat(mixed, counts[full])
                    if mixed.any():
                        path[inside] = _viterbi(scores[inside], counts[full][mixed])
                size = np.bincount(
                    np.repeat(np.arange(len(full)), counts[full]) * none + path,
                    words.last - words.first, len(full) * none).reshape(-1, none)
                label[full] = size.argmax(1)
                share[full] = size.max(1) / size.sum(1)
                # Bytes beyond ASCII may be signs; texts with ASCII letters need no second look.
                plain = np.add.reduceat(words.data[words.first] < 128, begin)
                for i in full[plain == 0]:
                    if not any(c.isalpha() for c in part.column("text")[int(i)].as_py()):
                        label[i], share[i] = none, 0
            use = (label != none)[words.text_of_word()]
            text = words.text_of_word()[use]
            lang = path[use]
            new = np.ones(len(lang), bool)
            new[1:] = (lang[1:] != lang[:-1]) | (text[1:] != text[:-1])
            at = np.flatnonzero(new)
            spans = pa.StructArray.from_arrays(
                [names.take(pa.array(lang[at])),
                 pa.array(np.diff(np.append(at, len(lang))).astype(np.int32))], ["lang", "n_words"])
            ends = np.searchsorted(text[at], np.arange(len(counts) + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), names.take(pa.array(label)), pa.array(share),
                 pa.ListArray.from_arrays(ends, spans)],
                ["doc_id", "lang_pred", "score", "spans"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, lang_pred string, score double, "
             "spans array<struct<lang: string, n_words: int>>")
