"""Ranked search against brute force. All texts here are made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from llm.conftest import ODD_TEXTS, SCHEMA
from stockyard.llm import ranking
from stockyard.llm.ranking import rank_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
ITEMS = "item_id long, text string, doc_id string, score int"


def rank_by_hand(docs, items, k=10):
    counts = [(i, Counter(TERM.findall((t or "").translate(LOWER)))) for i, t in docs]
    n_docs = sum(1 for _, c in counts if c)
    n_terms = sum(sum(c.values()) for _, c in counts)
    held = Counter(t for _, c in counts for t in c)
    out = []
    for item, text in items:
        asked, found = Counter(TERM.findall((text or "").translate(LOWER))), []
        for i, c in counts:
            m = 25 + 75 * sum(c.values()) * n_docs // max(n_terms, 1)
            score = sum(n * math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1)))
                        * (10 ** 9 * c[t] // (1000 * c[t] + 8 * m))
                        for t, n in asked.items() if c[t])
            if score > 0:
                found.append((-score, i))
        out += [(item, r + 1, i, -s) for r, (s, i) in enumerate(sorted(found)[:k])]
    return sorted(out)


def test_ranking_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(ranking, "BLOCK_DOCUMENTS", 60)
    monkeypatch.setattr(ranking, "BUNDLE_ITEMS", 4)
    rng = random.Random(11)
    # Few very common words and many rare ones, so that every owner has some.
    word = [f"w{int(rng.paretovariate(0.7)) % 900}" for _ in range(40_000)]
    docs = [(i, " ".join(rng.sample(word, rng.randrange(80)))) for i in range(900)]
    # Thirty copies of one text tie for more places than there are.
    docs += [(i, docs[17][1]) for i in range(900, 930)]
    items = [(i, " ".join(rng.sample(word, 12))) for i in range(15)] + [(15, docs[17][1].upper())]
    got = rank_documents(spark.createDataFrame(docs, SCHEMA).repartition(3),
                         spark.createDataFrame([(*i, "x", 0) for i in items], ITEMS))
    assert sorted(map(tuple, got.collect())) == rank_by_hand(docs, items)


def test_ranking_of_odd_rows(spark, odd_docs, no_docs):
    texts = ["SAME here", "café", None, "", "???", "absent", "id row"]
    items = spark.createDataFrame([(i, t, None, None) for i, t in enumerate(texts)], ITEMS)
    found = rank_documents(odd_docs, items.unionAll(items.limit(1))).collect()
    # The row that was delivered twice is ranked twice.
    assert [(r["rank"], r.doc_id) for r in sorted(found) if r.item_id == 0] == [
        (1, 6), (2, 6), (3, 7)]
    assert [r.doc_id for r in found if r.item_id == 1] == [ODD_TEXTS.index(ODD_TEXTS[9])]
    assert [r.doc_id for r in found if r.item_id == 6] == [None]
    assert {r.item_id for r in found} == {0, 1, 6}
    assert rank_documents(no_docs, items).count() == 0
    assert rank_documents(odd_docs, items.where("false")).count() == 0
