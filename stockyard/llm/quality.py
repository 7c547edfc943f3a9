"""Quality rules: counts of common faults, and likeness to trusted text.

Likeness is the log-likelihood ratio of a text's hashed words and word pairs under two
multinomials, one counted over trusted documents and one over the whole corpus (the
weights of data selection by importance resampling, Xie et al., 2023), divided by the
number of features. Instead of resampling, every document is held against one
threshold, so the verdict on a text does not depend on chance. Everything is built-in
DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
BITS = 16
#: Nats per feature below which a document reads unlike the trusted ones.
THRESHOLD = -0.2


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def words_of(text: Column) -> Column:
    """Runs without ASCII white space; none for null."""
    return F.coalesce(F.array_remove(F.split(text, SPACE), ""), F.array().cast("array<string>"))


def repeated_window_words(words: Column) -> Column:
    """Number of words inside 3-word windows that ``words`` holds twice or more.

    A window is a hash with its place in the low bits; sorted, equal windows are
    neighbours.
    """

    def of_windows(data: Column) -> Column:
        found, bits = data["w"], data["bits"]
        keys = F.sort_array(F.transform(
            F.slice(found, 1, F.greatest(F.size(found) - 2, F.lit(0))),
            lambda w, i: F.call_function("shiftleft", F.call_function(
                "shiftright", F.xxhash64(w, F.get(found, i + 1), F.get(found, i + 2)), bits),
                bits).bitwiseOR(i.cast("long"))))

        def twice(keys: Column) -> Column:
            high = lambda key: F.call_function("shiftright", key, bits)
            same = lambda key, j: F.coalesce(high(key) == high(F.get(keys, j)), F.lit(False))
            return F.filter(keys, lambda key, j: same(key, j - 1) | same(key, j + 1))

        places = F.sort_array(F.transform(_let(keys, twice), lambda key: key.bitwiseAND(
            F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1)))
        return _let(places, lambda at: F.aggregate(
            F.transform(at, lambda p, j: F.least(F.lit(3).cast("long"), F.coalesce(
                F.get(at, j + 1) - p, F.lit(3).cast("long")))),
            F.lit(0).cast("long"), lambda total, n: total + n))

    return _let(F.struct(words.alias("w"), F.length(F.bin(F.size(words))).alias("bits")), of_windows)


def _features(words: Column) -> Column:
    """Hash buckets of the lower-cased words and of their pairs."""
    mask = F.lit((1 << BITS) - 1)
    single = F.transform(words, lambda w: F.lower(w))
    return _let(single, lambda found: F.concat(
        F.transform(found, lambda w: F.xxhash64(w).bitwiseAND(mask).cast("int")),
        F.transform(F.slice(found, 1, F.greatest(F.size(found) - 1, F.lit(0))), lambda w, i:
                    F.xxhash64(w, F.get(found, i + 1)).bitwiseAND(mask).cast("int"))))


def _counts(docs: DataFrame, name: str) -> DataFrame:
    return (docs.select(F.explode(_features(words_of(F.col("text")))).alias("feature"))
            .groupBy("feature").agg(F.count("*").alias(name)))


def likeness_weights(docs: DataFrame, trusted: DataFrame, limit: int = 10_000) -> DataFrame:
    """One row: ``weights``, the log-ratio of every feature, ``2 ** BITS`` doubles.

    ``trusted`` (doc_id) names trusted documents, of which at most ``limit`` are used,
    chosen by a hash of ``doc_id``; the corpus side counts every text of ``docs``. The
    trusted side starts from one count a feature, spread like the corpus, so a small
    trusted set condemns little.
    """
    chosen = (trusted.where("doc_id IS NOT NULL").select("doc_id")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit).distinct())
    counts = (docs.sparkSession.range(1 << BITS).select(F.col("id").cast("int").alias("feature"))
              .join(_counts(docs, "raw"), "feature", "left")
              .join(_counts(docs.join(F.broadcast(chosen), "doc_id"), "good"), "feature", "left")
              .fillna(0))
    both = counts.agg(
        F.sum("raw").alias("n_raw"), F.sum("good").alias("n_good"),
        F.sort_array(F.collect_list(F.struct("feature", "raw", "good"))).alias("all"))
    return both.select(F.transform("all", lambda x: F.log(
        (x["good"] + (x["raw"] + 1.0) * (1 << BITS) / (F.col("n_raw") + (1 << BITS)))
        / (F.col("n_good") + (1 << BITS))
        / ((x["raw"] + 1.0) / (F.col("n_raw") + (1 << BITS))))).alias("weights"))


def quality_report(docs: DataFrame, trusted: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Counts, likeness and verdict for every row of ``docs`` (doc_id, text).

    ``n_words`` runs without ASCII white space; ``word_chars`` their characters;
    ``n_symbols`` characters of ``#*$%&|<>``; ``n_dup_lines`` lines with a word that
    equal an earlier line; ``n_repeat_words`` words in 3-word windows found twice or
    more. ``base_failed`` is true under 50 words or if more than half of them are
    repeated. ``likeness`` is nats per feature, null without words. ``kept`` needs the
    base rules passed and a likeness of at least ``threshold``.

    A null text counts as one without words. A repeated row gets its result each time.
    """
    weights = likeness_weights(docs, trusted).scalar()
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counted = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                          weights.alias("weights")).select(
        "doc_id",
        F.length(F.translate(text, " \t\n\x0b\f\r", "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, "#*$%&|<>", ""))).cast("long")
        .alias("n_symbols"),
        _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")
        .alias("n_dup_lines"),
        _let(F.struct(words_of(F.col("text")).alias("words"), F.col("weights")), lambda x: F.struct(
            F.size(x["words"]).cast("long").alias("n_words"),
            repeated_window_words(x["words"]).alias("n_repeat_words"),
            _let(_features(x["words"]), lambda f: F.aggregate(
                f, F.lit(0.0), lambda total, i: total + F.get(x["weights"], i))
                / F.nullif(F.size(f), F.lit(0))).alias("likeness"))).alias("of"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return counted.select(
        "doc_id", "of.n_words", "word_chars", "n_symbols", "n_dup_lines", "of.n_repeat_words",
        "of.likeness").withColumn("base_failed", failed).withColumn(
        "kept", ~F.col("base_failed") & F.coalesce(F.col("likeness") >= threshold, F.lit(False)))
