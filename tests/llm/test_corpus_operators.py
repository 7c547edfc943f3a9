"""Corpus operators against brute force, exact round trips and held-out accuracy.

All texts here are made up for the tests.
"""

from __future__ import annotations

import os
import random
import subprocess
import sys
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from llm.conftest import ODD_TEXTS, SCHEMA, words
from stockyard.llm.language import SWITCH, _viterbi, fit_languages, identify_languages
from stockyard.llm.mixing import mix_sources, mixing_plan
from stockyard.llm.near_duplicates import near_duplicate_groups
from stockyard.llm.neighbours import build_index, search_index
from stockyard.llm.passages import cut_repeated_passages
from stockyard.llm.quality import quality_report
from stockyard.llm.sampled_pieces import (PieceBytes, PieceSampler, decode_pieces,
                                          sample_pieces)
from stockyard.llm.token_counts import MergeCounter, count_tokens
from stockyard.llm.token_store import (WaveletMatrix, _Encoder, pack_shard, read_token_shards,
                                       unpack_shard, write_token_shards)
from stockyard.llm.toxicity import fit_toxicity, score_toxicity
from stockyard.operators import skew
from stockyard.session import scratch_path

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def prose(rng, n, stock="abcdefgh"):
    """``n`` made-up words of two letters."""
    return [rng.choice(stock) + rng.choice(stock) for _ in range(n)]


def shingles(text, size):
    w = [x.lower() for x in words(text)]
    return {tuple(w[i:i + size]) for i in range(max(len(w) - size + 1, min(len(w), 1)))}


# near duplicates

def duplicate_corpus():
    rng = random.Random(3)
    base = prose(rng, 120)
    docs = [" ".join(prose(rng, 90)) for _ in range(40)]
    # A family that drifts: neighbours are alike, the ends are not.
    for i in range(30):
        base[4 * i % 120] = f"new{i}"
        docs.append(" ".join(base))
    docs += [docs[45].upper()] * 5 + ["one two", "ONE  two", "one two three"]
    return docs


def test_near_duplicates_equal_brute_force(spark):
    docs = duplicate_corpus()
    sets = [shingles(t, 5) for t in docs]
    group = list(range(len(docs)))
    for i in range(len(docs)):
        for j in range(i):
            if 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                a, b = sorted((group[i], group[j]))
                group = [a if g == b else g for g in group]
    assert len(set(group)) < len(docs) - 20
    frame = spark.createDataFrame(list(enumerate(docs)), SCHEMA)
    got = {r.doc_id: r for r in near_duplicate_groups(frame).collect()}
    assert [got[i].component_id for i in range(len(docs))] == group
    assert [got[i].n_shingles for i in range(len(docs))] == [len(s) for s in sets]
    assert all(r.kept == (r.doc_id == r.component_id) for r in got.values())


def test_near_duplicates_in_several_blocks(spark, monkeypatch):
    from stockyard.llm import near_duplicates
    docs = spark.createDataFrame(list(enumerate(duplicate_corpus())), SCHEMA)
    whole = sorted(near_duplicate_groups(docs).collect())
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCUMENTS", 4)
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 500)
    assert sorted(near_duplicate_groups(docs).collect()) == whole


def test_near_duplicates_odd_input(spark, odd_docs, no_docs):
    rows = near_duplicate_groups(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    by_id = {r.doc_id: r for r in rows}
    assert by_id[7].component_id == 6 and not by_id[7].kept
    assert all(by_id[i].kept and by_id[i].n_shingles == 0 for i in (0, 1, 2))
    assert by_id[None].kept
    assert near_duplicate_groups(no_docs).count() == 0


# repeated passages

def cut_by_hand(docs, width):
    seen = Counter(tuple(w[i:i + width]) for w in map(words, docs)
                   for i in range(len(w) - width + 1))
    out = []
    for w in map(words, docs):
        cut = set()
        for i in range(len(w) - width + 1):
            if seen[tuple(w[i:i + width])] > 1:
                cut |= set(range(i, i + width))
        out.append([x for i, x in enumerate(w) if i not in cut])
    return out


def test_repeated_passages_equal_brute_force(spark):
    rng = random.Random(5)
    shared = [prose(rng, n) for n in (34, 35, 36, 60, 80)]
    docs = []
    for i in range(60):
        text = prose(rng, rng.randrange(50))
        for passage in rng.sample(shared, 2):
            text += passage + prose(rng, rng.randrange(30))
        docs.append("\n".join(text) if i % 2 else "  ".join(text))
    docs += ["again " * 70, docs[0]]
    got = {r.row.doc_id: r for r in cut_repeated_passages(
        spark.createDataFrame(list(enumerate(docs)), SCHEMA)).collect()}
    for i, (text, kept) in enumerate(zip(docs, cut_by_hand(docs, 35))):
        assert words(got[i].text) == kept, i
        assert got[i].n_words == len(words(text))
        assert got[i].n_removed == len(words(text)) - len(kept)


def test_very_common_passage_is_spread_over_tasks(spark, monkeypatch):
    monkeypatch.setattr(skew.spread_join, "__defaults__", ("inner", None, 40))
    rng = random.Random(6)
    common = prose(rng, 50)
    docs = [" ".join(prose(rng, 30) + common * (i % 3 == 0) + prose(rng, 30)) for i in range(300)]
    got = {r.row.doc_id: words(r.text) for r in cut_repeated_passages(
        spark.createDataFrame(list(enumerate(docs)), SCHEMA)).collect()}
    assert [got[i] for i in range(300)] == cut_by_hand(docs, 35)


def test_repeated_passages_odd_input(odd_docs, no_docs):
    rows = cut_repeated_passages(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    by_id = {r.row.doc_id: r for r in rows}
    assert by_id[0].text is None and by_id[2].text == ODD_TEXTS[2]
    assert by_id[4].n_removed == 30_000 and by_id[8].text == ODD_TEXTS[8]
    assert by_id[3].row.score == 2.0
    assert cut_repeated_passages(no_docs).count() == 0


# tokens

TEXTS = ["It's the U.S.A., isn't it?  aaaaaaaaaaaaa 12345", "Straße İstanbul ΣΣ é",
         "a<|endoftext|>b <|startoftext|>", "one two three \x85 x", *ODD_TEXTS]


def test_token_counts_equal_the_library(spark, no_docs):
    rng = random.Random(1)
    texts = TEXTS + ["".join(rng.choice("abcdethinos \n.'é中") for _ in range(400))
                     for _ in range(60)]
    own = Tokenizer.from_file(VOCABULARY)
    got = {r.doc_id: r for r in count_tokens(
        spark.createDataFrame(list(enumerate(texts)), SCHEMA), VOCABULARY).collect()}
    for i, text in enumerate(texts):
        assert got[i].n_tokens == len(own.encode(text or "", add_special_tokens=False).ids), text
        assert got[i].n_bytes == len((text or "").encode())
    assert count_tokens(no_docs, VOCABULARY).count() == 0


def test_token_counts_with_white_space_beyond_ascii():
    # One word is only such a space, another holds one: together as many spaces as plain words.
    texts = ["a \u00a0 b 10\u00a0km c", "b", "c", "10\u00a0km", "\u3000", "\u3000漢\u3000\u3000字 é", "km"]
    own = Tokenizer.from_file(VOCABULARY)
    with open(VOCABULARY, encoding="utf-8") as file:
        counter = MergeCounter(file.read())
    want = [len(own.encode(t, add_special_tokens=False).ids) for t in texts]
    assert counter.count(pa.array(texts)).tolist() == want
    assert counter.count(pa.array(texts[::-1])).tolist() == want[::-1]


def test_wavelet_matrix():
    ids = np.random.default_rng(2).integers(0, 37, 3000).astype(np.uint32)
    doc_ids, ends, matrix = unpack_shard(pack_shard(
        np.array([4, 9]), np.array([1000, 3000]), WaveletMatrix.build(ids)))
    assert doc_ids.tolist() == [4, 9] and ends.tolist() == [1000, 3000]
    assert (matrix.ids() == ids).all()
    assert [matrix.access(i) for i in range(0, 3000, 97)] == ids[::97].tolist()
    for value in (0, 5, 36, 63, 64, 1000):
        places = np.flatnonzero(ids == value)
        assert matrix.count(value) == len(places)
        assert matrix.count(value, 500, 2100) == ((places >= 500) & (places < 2100)).sum()
        assert [matrix.select(value, k) for k in range(0, len(places), 20)] == places[::20].tolist()
    with pytest.raises(IndexError):
        matrix.select(5, 3000)
    assert WaveletMatrix.build(ids[:0]).count(3) == 0


@pytest.mark.parametrize("shard_tokens", [100, 1 << 22])
def test_token_store_round_trip(spark, shard_tokens):
    folder = scratch_path(spark, "tokens")
    docs = spark.createDataFrame([(5 * i % 13, t) for i, t in enumerate(TEXTS)], SCHEMA)
    shards = write_token_shards(docs, VOCABULARY, folder, shard_tokens=shard_tokens)
    got = sorted(read_token_shards(shards, folder).collect())
    own, start = Tokenizer.from_file(VOCABULARY), 0
    for row, (doc_id, text) in zip(got, sorted(docs.collect(), key=lambda r: r[0]), strict=True):
        ids = own.encode(text or "", add_special_tokens=False).ids + [1]
        assert (row.doc_id, row.start, row.n_tokens) == (doc_id, start, len(ids))
        assert zlib.crc32(row.ids) == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_token_ids_of_letters_with_marks_equal_the_library():
    with open(VOCABULARY, encoding="utf-8") as file:
        encoder = _Encoder(file.read(), 1)
    rng = random.Random(14)
    texts = ["I\u0307\u0338 x", "I\u0338\u0307"] + [
        "".join(rng.choice("aIEi .,\u0307\u0338\u0301\u0327") for _ in range(30)) for _ in range(200)]
    for text in texts:
        ids, _ = encoder.encode(pa.array([text]))
        want = encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert ids.tolist() == [*want, 1], ascii(text)


def test_token_store_empty(spark, no_docs):
    folder = scratch_path(spark, "tokens")
    assert read_token_shards(write_token_shards(no_docs, VOCABULARY, folder), folder).count() == 0


def test_sampled_pieces_are_lossless_and_reproducible(spark, odd_docs, no_docs):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS * 2)], SCHEMA)
    encoded = sample_pieces(docs, PIECES, sharpness=0.3)
    for r in decode_pieces(encoded, PIECES).collect():
        assert r.text == r.row.row.text
    first = {r.row.doc_id: r.pieces for r in encoded.collect()}
    again = sample_pieces(docs.repartition(5), PIECES, sharpness=0.3)
    assert {r.row.doc_id: r.pieces for r in again.collect()} == first
    assert first[0] != first[len(TEXTS)]  # the same text under another id
    assert decode_pieces(sample_pieces(odd_docs, PIECES), PIECES).count() == odd_docs.count()
    assert sample_pieces(no_docs, PIECES).count() == 0


def test_pieces_are_drawn_with_their_probability():
    with open(PIECES, "rb") as file:
        model = file.read()
    sampler, table = PieceSampler(model, 0.5), PieceBytes(model)
    n = 40_000
    ids, counts = sampler.encode(pa.array(["the"] * n), np.arange(n))
    ends = np.cumsum(counts)
    drawn = Counter(tuple(ids[e - c:e]) for e, c in zip(ends, counts))
    # All ways to cut " the", each with the product of its pieces' weights.
    score = dict(zip(sampler.ids.tolist(), sampler.scores.tolist()))
    piece = {table.flat[b:b + k].tobytes().decode("utf-8", "ignore"): i for i, (b, k) in
             enumerate(zip(table.begin, table.length)) if i in score}

    def ways(rest):
        if not rest:
            yield (), 0.0
        for i in range(1, len(rest) + 1):
            if rest[:i] in piece:
                for more, weight in ways(rest[i:]):
                    yield (piece[rest[:i]], *more), weight + score[piece[rest[:i]]]

    weights = {cut: np.exp(w) for cut, w in ways(" the")}
    total = sum(weights.values())
    assert set(drawn) <= set(weights) and len(drawn) > 3
    for cut, weight in weights.items():
        assert abs(drawn[cut] / n - weight / total) < 0.01


def test_sampler_memory_is_bounded_while_new_words_keep_coming():
    code = f"""
import random, resource
import numpy as np, pyarrow as pa
from stockyard.llm.sampled_pieces import BLOCK_BYTES, PieceSampler
sampler = PieceSampler(open({PIECES!r}, "rb").read(), 1.0)
rng, peak = random.Random(1), []
for turn in range(20):
    words = ["".join(rng.choices("etaoinshrdlu", k=rng.randrange(2, 14))) for _ in range(BLOCK_BYTES // 9)]
    sampler.encode(pa.array([" ".join(words)]), np.array([turn]))
    peak.append(resource.getrusage(resource.RUSAGE_SELF).ru_maxrss >> 10)
print(peak[0], peak[-1])
"""
    done = subprocess.run([sys.executable, "-c", code], capture_output=True, text=True, check=True)
    first, last = map(int, done.stdout.split())
    assert last < 420 and last - first < 200, (first, last)


# neighbours

def test_neighbours_recall_and_order(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(3000, 16))
    vectors[100:900] = vectors[100]  # one very common vector
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)],
                                  "vec_id long, embedding array<double>")
    rows = search_index(build_index(frame), frame.where("vec_id % 50 = 0")).collect()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for query in range(0, 3000, 50):
        found = sorted((r for r in rows if r.query_id == query), key=lambda r: r["rank"])
        score = unit @ unit[query]
        score[query] = -2
        best = np.sort(score)[::-1][:5]
        assert [r["rank"] for r in found] == [1, 2, 3, 4, 5]
        assert np.allclose([r.score for r in found], score[[r.vec_id for r in found]])
        hits += sum(r.score >= best[-1] - 1e-9 for r in found)
        if 100 <= query < 900:
            assert [r.vec_id for r in found] == [i for i in range(100, 106) if i != query][:5]
    assert hits >= 0.9 * 300


def test_neighbours_odd_input(spark):
    nan = float("nan")
    kind = "vec_id long, embedding array<float>"
    frame = spark.createDataFrame(
        [(0, [1.0, 0.0]), (1, [2.0, 0.0]), (2, None), (3, [0.0, 0.0]), (4, [nan, 1.0]),
         (5, [None, 1.0]), (None, [1.0, 1.0]), (6, [0.0, 3.0]), (6, [0.0, 3.0])], kind)
    rows = search_index(build_index(frame), frame).collect()
    assert sorted((r.query_id, r["rank"], r.vec_id, r.score) for r in rows) == [
        (0, 1, 1, 1.0), (0, 2, 6, 0.0), (1, 1, 0, 1.0), (1, 2, 6, 0.0), (6, 1, 0, 0.0),
        (6, 2, 1, 0.0)]
    empty = spark.createDataFrame([], kind)
    assert search_index(build_index(empty), frame).count() == 0


def test_neighbours_over_shards_query_blocks_and_lengths(spark, monkeypatch):
    from stockyard.llm import neighbours
    monkeypatch.setattr(neighbours, "SHARD", 400)
    monkeypatch.setattr(neighbours, "QUERIES", 20)
    rng = np.random.default_rng(5)
    # Every third vector has 8 components instead of 12; only equal lengths can be near.
    vectors = [rng.normal(size=8 if i % 3 == 0 else 12) for i in range(1500)]
    frame = spark.createDataFrame([(i, v.tolist(), "own column") for i, v in enumerate(vectors)],
                                  "vec_id long, embedding array<double>, shard string")
    index = build_index(frame)
    assert index.select("length", "shard").distinct().count() == 8
    rows = search_index(index, frame.where("vec_id % 25 = 0")).collect()
    assert len(rows) == 300
    hits = 0
    for query in range(0, 1500, 25):
        alike = [i for i, v in enumerate(vectors) if len(v) == len(vectors[query]) and i != query]
        table = np.stack([vectors[i] for i in alike])
        score = table @ vectors[query] / np.linalg.norm(table, axis=1) / np.linalg.norm(vectors[query])
        best = {alike[i] for i in np.argsort(-score)[:5]}
        found = [r.vec_id for r in rows if r.query_id == query]
        assert set(found) <= set(alike)
        hits += len(best & set(found))
    assert hits >= 0.9 * 300


# language, toxicity, quality, mixing

def test_language_of_mixed_and_odd_texts(spark, odd_docs, no_docs):
    rng = random.Random(6)
    say = {"aa": "abcdefgh", "bb": "mnopqrst", "cc": "абвгде"}
    rows = [(i, " ".join(prose(rng, 40, say[lang])), lang)
            for i, lang in enumerate(list(say) * 40)]
    known = spark.createDataFrame(rows, SCHEMA + ", lang string")
    model = fit_languages(known.where("doc_id < 90"))
    got = identify_languages(known.where("doc_id >= 90"), model).collect()
    assert all(r.lang_pred == rows[r.doc_id][2] and r.score == 1 for r in got)
    mixed = " ".join(prose(rng, 50, say["aa"]) + prose(rng, 20, say["bb"])
                     + prose(rng, 30, say["aa"]))
    row = identify_languages(spark.createDataFrame([(1, mixed)], SCHEMA), model).first()
    assert row.lang_pred == "aa" and 0.75 < row.score < 0.85
    assert [(s.lang, s.n_words) for s in row.spans] == [("aa", 50), ("bb", 20), ("aa", 30)]
    odd = {r.doc_id: r for r in identify_languages(odd_docs, model).collect()}
    assert {odd[i].lang_pred for i in (0, 1, 2)} == {"und"} and odd[8].lang_pred != "und"
    signs = spark.createDataFrame([(1, "123 € … !!")], SCHEMA)
    assert identify_languages(signs, model).first().lang_pred == "und"
    assert identify_languages(odd_docs, fit_languages(no_docs)).count() == odd_docs.count()


def test_best_path_among_200_languages_equals_plain_viterbi():
    rng = np.random.default_rng(5)
    scores = rng.normal(size=(400, 200)) * 3
    for at, language in ((0, 180), (90, 3), (170, 199), (260, 129), (330, 60)):
        scores[at:at + 80, language] += 9
    best, back = scores[0], []
    for row in scores[1:]:
        # Coming from the same language costs nothing, from any other one a switch.
        ways = best[:, None] - SWITCH * (1 - np.eye(200))
        back.append(ways.argmax(0))
        best = ways.max(0) + row
    want = [int(best.argmax())]
    for step in reversed(back):
        want.append(int(step[want[-1]]))
    lengths = np.array([400, 1])
    got = _viterbi(np.concatenate([scores, scores[:1]]), lengths)
    assert got[:400].tolist() == want[::-1] and got[400] == scores[0].argmax()
    assert {180, 3, 199, 129, 60} <= set(want)


def test_rare_languages_are_learned_from_large_tables(spark):
    rng = random.Random(7)
    say = {"aa": "abcdefgh", "bb": "mnopqrst", "cc": "абвгде"}
    rows = [(i, " ".join(prose(rng, 20, say[lang])), lang)
            for i, lang in enumerate(["aa"] * 900 + ["bb"] * 2 + ["cc"])]
    known = spark.createDataFrame(rows, SCHEMA + ", lang string")
    model = fit_languages(known, sample=50)
    assert model.languages == ["aa", "bb", "cc"]
    got = identify_languages(known.where("doc_id >= 890"), model).collect()
    assert all(r.lang_pred == rows[r.doc_id][2] for r in got)


def test_toxicity_held_out(spark, odd_docs, no_docs):
    rng = random.Random(8)
    rows = []
    for i in range(600):
        text, bad = prose(rng, 60), i % 3 == 0
        if bad:
            text[rng.randrange(60)] = rng.choice(["vilewordish", "vileworder", "badterm"])
        rows.append((i, " ".join(text), int(bad)))
    docs = spark.createDataFrame(rows, SCHEMA + ", toxic int")
    model = fit_toxicity(docs, docs.where("doc_id < 450").select("doc_id", "toxic"))
    held = score_toxicity(docs.where("doc_id >= 450"), model).collect()
    assert sum((r.score >= 0.5) == r.row.toxic for r in held) >= 147
    odd = score_toxicity(odd_docs, model).collect()
    assert len(odd) == odd_docs.count() and all(0 <= r.score <= 1 for r in odd)
    none = fit_toxicity(no_docs, docs.select("doc_id", "toxic"))
    assert {r.score for r in score_toxicity(docs, none).collect()} == {0.5}


def test_quality_counts_and_verdict(spark, odd_docs, no_docs):
    rng = random.Random(9)
    good = [" ".join(prose(rng, 80)) for _ in range(1000)]
    bad = [" ".join(prose(rng, 80, "uvwxyz")) for _ in range(20)]
    lines = "a b c d\n\na b c d\n x #$\n x #$\nq a b c"
    docs = good + bad + [lines, "Erst, " * 60]
    frame = spark.createDataFrame(list(enumerate(docs)), SCHEMA)
    trusted = spark.createDataFrame([(i,) for i in range(600)], "doc_id long")
    got = {r.doc_id: r for r in quality_report(frame, trusted).collect()}
    for i, text in enumerate(docs):
        w = words(text)
        seen = Counter(tuple(w[j:j + 3]) for j in range(len(w) - 2))
        repeated = {k for j in range(len(w) - 2) if seen[tuple(w[j:j + 3])] > 1
                    for k in (j, j + 1, j + 2)}
        assert (got[i].n_words, got[i].n_repeat_words) == (len(w), len(repeated))
        assert got[i].word_chars == sum(map(len, w))
    assert (got[1020].n_dup_lines, got[1020].n_symbols) == (2, 4)
    assert all(got[i].kept for i in range(1000))
    assert not any(got[i].kept for i in range(1000, 1022))
    odd = {r.doc_id: r for r in quality_report(odd_docs, trusted).collect()}
    assert odd[0].n_words == 0 and odd[0].base_failed and odd[4].n_repeat_words == 30_000
    assert quality_report(no_docs, trusted).count() == 0


def test_mixing_budgets(spark, odd_docs, no_docs):
    rng = random.Random(10)
    rows = [(i, " ".join(prose(rng, 20)), s) for i, s in
            enumerate(["big"] * 1600 + ["mid"] * 400 + ["low"] * 200 + [None] * 200)]
    docs = spark.createDataFrame(rows, SCHEMA + ", source string")
    used = Counter(r.row.doc_id for r in mix_sources(docs, max_passes=3.0).collect())
    share = Counter()
    for i, _, source in rows:
        assert used[i] >= 1
        share[source] += used[i]
    # 8 times smaller sources are used 3 times, so the exponent is 1 - ln 3 / ln 8.
    assert share["big"] == 1600
    assert abs(share["low"] - 600) <= 2 and abs(share[None] - 600) <= 2
    assert abs(share["mid"] - 400 * 4 ** (np.log(3) / np.log(8))) <= 2
    even = Counter(r.row.source for r in mix_sources(docs, entropy=np.log(4) - 1e-6).collect())
    assert max(even.values()) - min(even.values()) <= 20
    # Half as many characters, which take three bytes each and no spaces: nearly equal shares.
    unspaced = docs.selectExpr("doc_id", "source", "CASE WHEN source = 'low' THEN repeat('漢', 20) "
                               "WHEN source = 'mid' THEN repeat('ab ', 20) END AS text")
    plan = {r.source: r.n_tokens for r in mixing_plan(unspaced).collect()}
    assert plan == {"mid": 400 * 15, "low": 200 * 15}
    # Ten ids and the row without one.
    assert mix_sources(odd_docs).select("row.doc_id").distinct().count() == len(ODD_TEXTS) + 1
    assert mix_sources(no_docs).count() == 0
