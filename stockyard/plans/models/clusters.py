"""Groups of employees with similar mixes of operation types over recent weeks.

Each employee's operations over the last ``days`` days are turned into the
share of every operation group (a pivot over the groups of the
operation-type dictionary, a short fixed list), and Spark ML's k-means
clusters the share vectors. Training and assignment are distributed; only
the ``k`` centres pass through the Spark driver.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockyard.functions.time import lookback
from stockyard.plans.workforce.work import DEFAULT_AS_OF, with_group


def operation_mix(operations: DataFrame, dim_prodtype: DataFrame, as_of=DEFAULT_AS_OF,
                  days: int = 28) -> tuple[DataFrame, list[int]]:
    """Per known employee: operation count and share of each operation group."""
    recent = operations.where(lookback("dt", as_of, days) & F.col("employee_id").isNotNull()
                              & (F.col("employee_id") != 0))
    counts = (with_group(recent.select("employee_id", "prodtype_id"), dim_prodtype)
              .groupBy("employee_id", "ProdTypePart_id").agg(F.count(F.lit(1)).alias("n")))
    # The groups come from the dictionary (plus 0 for unknown types): a short list.
    groups = sorted({int(r[0]) for r in dim_prodtype.select("ProdTypePart_id").distinct().collect()}
                    | {0})
    wide = counts.groupBy("employee_id").pivot("ProdTypePart_id", groups).agg(F.sum("n")).fillna(0)
    total = sum((F.col(f"`{g}`") for g in groups), F.lit(0))
    shares = wide.select("employee_id", total.alias("operations"),
                         *[(F.col(f"`{g}`") / total).alias(f"share_{g}") for g in groups])
    return shares, groups


def employee_work_clusters(operations: DataFrame, dim_prodtype: DataFrame, as_of=DEFAULT_AS_OF,
                           days: int = 28, k: int = 4, seed: int = 11) -> DataFrame:
    shares, groups = operation_mix(operations, dim_prodtype, as_of, days)
    cols = [f"share_{g}" for g in groups]
    data = VectorAssembler(inputCols=cols, outputCol="features").transform(shares).cache()
    n = data.count()
    if n == 0:
        return data.select("employee_id", F.lit(0).alias("cluster"), "operations",
                           F.lit(0).cast("long").alias("main_group"),
                           F.lit(0.0).alias("main_share"))
    model = KMeans(k=max(1, min(k, n)), seed=seed, featuresCol="features",
                   predictionCol="cluster").fit(data)
    out = model.transform(data)
    main = F.greatest(*[F.col(c) for c in cols])
    main_group = F.lit(None).cast("long")
    for g in reversed(groups):
        main_group = F.when(F.col(f"share_{g}") == main, F.lit(g).cast("long")).otherwise(main_group)
    return out.select("employee_id", F.col("cluster").cast("int").alias("cluster"), "operations",
                      main_group.alias("main_group"), main.alias("main_share"))
