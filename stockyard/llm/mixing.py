"""Mixing of document sources to target weights.

With ``p`` the share of all tokens that a source holds, its weight is ``p ** a``,
normalised. An exponent ``a`` of 1 keeps the corpus as it is, 0 gives every source
the same weight. The exponent is found by bisection, either for the flattest mixture
in which no source is repeated more often than allowed, or for a wanted entropy.

Tokens are estimated from the length of a text in UTF-8, four bytes each: a short word in most
alphabets, one or two signs in scripts without spaces.

Weights become documents as permutations: a source whose budget is 2.3 times its
tokens gives two whole passes over its documents and the first 0.3 of a third, in an
order fixed by a hash. Everything is built-in DataFrame functions. The cut-off of the
last pass comes from a histogram over the hash order, of which only the slice holding
the cut-off is sorted, so a source may hold any share of all rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockyard.session import materialize

BYTES_PER_TOKEN = 4
#: Slices of the hash order of each source.
SLICE_BITS = 12
#: Exponents tried at once; 15 points halve the interval four times in one job.
POINTS, ROUNDS = 15, 6


def _order_key(seed: int) -> Column:
    """Place of a document in the fixed order: a non-negative 62-bit hash."""
    return F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 2)


def mixing_exponent(shares: DataFrame, max_passes: float | None, entropy: float | None) -> float:
    """The exponent in [0, 1] for ``shares`` (share), by bisection.

    With ``max_passes``, the smallest exponent at which the smallest source is
    repeated at most that often while the largest is used once. With ``entropy``
    (in nats), the largest exponent whose weights have at least that entropy, or 0
    if even equal weights have less.
    """
    low, high = 0.0, 1.0
    for _ in range(ROUNDS):
        step = (high - low) / (POINTS + 1)
        tried = [low + step * (i + 1) for i in range(POINTS)]
        power = F.pow("share", "a")
        rows = (shares.select("share", F.explode(F.array(*map(F.lit, tried))).alias("a"))
                .groupBy("a").agg(
                    F.log(F.sum(power)).alias("log_sum"),
                    (F.sum(power * F.log("share")) / F.sum(power)).alias("mean_log"),
                    F.max("share").alias("most"), F.min("share").alias("least"))
                .select("a", (F.col("log_sum") - F.col("a") * F.col("mean_log")).alias("entropy"),
                        F.pow(F.col("most") / F.col("least"), 1 - F.col("a")).alias("passes"))
                .orderBy("a").collect())
        if not rows:
            return 1.0
        # True from some exponent on (passes), or up to some exponent (entropy).
        upper = [r.a for r in rows
                 if (r.passes <= max_passes if entropy is None else r.entropy < entropy)]
        high = min(upper, default=high)
        low = max([a for a in tried if a < high], default=low)
    return high if entropy is None else low


def mixing_plan(docs: DataFrame, max_passes: float | None = 2.0, entropy: float | None = None,
                seed: int = 0) -> DataFrame:
    """``source, n_tokens, weight, passes, cut`` for every source with text in ``docs``.

    ``weight`` is the source's share of the mixture, ``passes`` how often its tokens
    are used. The budget is the smallest at which every source is used at least once.
    Documents whose order key is at most ``cut`` take part in the last, partial pass.
    A null source is a source of its own.
    """
    tokens = F.when(F.col("text").rlike(r"[^\x20\x09-\x0D]"),
                    F.ceil(F.octet_length("text") / BYTES_PER_TOKEN))
    sized = materialize(docs.select(
        "source", tokens.alias("n"),
        _order_key(seed).alias("key")).where("n > 0"), "mixing")
    sources = sized.groupBy("source").agg(F.sum("n").alias("n_tokens"))
    total = sources.agg(F.sum("n_tokens").alias("total"), F.max("n_tokens").alias("most")).first()
    if total["total"] is None:
        total = {"total": 1, "most": 1}
    exponent = mixing_exponent(sources.select((F.col("n_tokens") / total["total"]).alias("share")),
                               max_passes, entropy)
    power = F.pow(F.col("n_tokens") / total["total"], F.lit(exponent))
    sum_of_powers = sources.agg(F.sum(power)).first()[0] or 1.0
    weights = sources.select(
        "source", "n_tokens", (power / sum_of_powers).alias("weight"),
        F.pow(total["most"] / F.col("n_tokens"), F.lit(1 - exponent)).alias("passes"))
    weights = weights.withColumn(
        "rest", (F.col("passes") - F.floor("passes")) * F.col("n_tokens"))

    piece = F.shiftright("key", 62 - SLICE_BITS)
    ordered = Window.partitionBy("source").orderBy("slice")
    # The slice in which the tokens of the partial pass run out.
    last = (sized.groupBy("source", piece.alias("slice")).agg(F.sum("n").alias("n"))
            .withColumn("upto", F.sum("n").over(ordered))
            .join(weights.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
            .where("upto > rest AND upto - n <= rest")
            .select("of", "slice", (F.col("rest") - F.col("upto") + F.col("n")).alias("room")))
    # Equal keys (repeated rows) are taken or left together.
    within = Window.partitionBy("source", "slice").orderBy("key")
    cuts = (sized.withColumn("slice", piece)
            .join(last.withColumnRenamed("slice", "at"),
                  F.col("source").eqNullSafe(F.col("of")) & (F.col("slice") == F.col("at")))
            .withColumn("used", F.sum("n").over(within))
            .groupBy("of").agg(F.coalesce(
                F.max(F.when(F.col("used") <= F.col("room"), F.col("key"))),
                F.shiftleft(F.min("slice"), 62 - SLICE_BITS) - 1).alias("cut")))
    return (weights.join(cuts, F.col("source").eqNullSafe(F.col("of")), "left")
            .select("source", "n_tokens", "weight", "passes", F.coalesce("cut", F.lit(-1)).alias("cut")))


def mix_sources(docs: DataFrame, max_passes: float | None = 2.0, entropy: float | None = None,
                seed: int = 0) -> DataFrame:
    """``row, pass, place`` for every use of a row of ``docs`` (doc_id, text, source).

    ``row`` is the input row as a struct, whatever its columns are called; sorting by
    ``pass`` and ``place`` gives the permutations. See :func:`mixing_plan` for the
    weights. Texts that are null or without words weigh nothing and are used once.
    """
    plan = materialize(mixing_plan(docs, max_passes, entropy, seed).select(
        F.struct("source", "passes", "cut").alias("plan")), "mixing-plan")
    uses = (F.floor(F.coalesce("plan.passes", F.lit(1.0)))
            + F.coalesce((F.col("key") <= F.col("plan.cut")).cast("int"), F.lit(0)))
    return (docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                        _order_key(seed).alias("key"))
            .join(plan, F.col("row.source").eqNullSafe(F.col("plan.source")), "left")
            .select("row", F.explode(F.sequence(F.lit(0), uses.cast("int") - 1)).alias("pass"))
            .withColumn("place", F.xxhash64("row.doc_id", "pass", F.lit(seed))))
