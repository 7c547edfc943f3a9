"""All stages of the corpus pipeline in sequence. All texts here are made up for the tests."""

from __future__ import annotations

import random

import corpus_pipeline
from stockyard.session import materialize, scratch_path


def test_repeated_rows_and_rows_without_id_keep_one_whole_text(spark):
    rng = random.Random(12)
    texts = [" ".join(rng.choice("abcdefgh") + rng.choice("abcdefgh") for _ in range(60))
             for _ in range(40)]
    rows = [(i, t, "web") for i, t in enumerate(texts[:38])]
    # Delivered twice, copied without an id, copied under another id, twice without any id.
    rows += [rows[3], (None, texts[5], "web"), (90, texts[7], "web")]
    rows += [(None, texts[38], "web")] * 2 + [(91, texts[39], "web"), (91, texts[0] + " x", "web")]
    folder = scratch_path(spark, "corpus")
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3)
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 0) for i in range(38)], "doc_id long, toxic int") \
        .write.parquet(f"{folder}/labels.parquet")

    docs = spark.read.parquet(f"{folder}/documents.parquet")
    want = sorted([*enumerate(texts[:38]), (-1, texts[38]), (91, texts[39])])
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
        if name == "toxicity":
            assert docs.count() == len(rows)
        if name in ("near duplicates", "repeated passages"):
            got = [(-1 if r.doc_id is None else r.doc_id, r.text) for r in docs.collect()]
            assert sorted(got) == want, name
    pieces = docs.collect()
    assert {r.doc_id for r in pieces} == {*range(38), None, 91}
    assert all(len(r.pieces) >= 60 for r in pieces)
