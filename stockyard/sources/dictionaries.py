"""Dictionary checks that run before any report reads a dictionary.

A dictionary lookup is only well defined when its key is never NULL and never
repeats; a repeated key would silently multiply report rows in a join. The
check is one aggregation per dictionary and returns a handful of numbers to
the Spark driver, which also tells lookups whether a dictionary is small
enough to broadcast.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockyard.sources.schemas import DICTIONARY_KEYS
from stockyard.functions.lookup import sized
from stockyard.sources.tables import read_table


class InvalidDictionaryError(ValueError):
    """A dictionary has a NULL or repeated key."""


@dataclass(frozen=True)
class DictionaryCheck:
    dictionary: str
    rows: int
    distinct_keys: int
    valid: bool


def dictionary_summary(df: DataFrame, name: str, key: str) -> DataFrame:
    """One row: dictionary, rows, distinct_keys, valid."""
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.col(key)).alias("distinct_keys"),
        F.count(F.col(key)).alias("_filled"),
    ).select(
        F.lit(name).alias("dictionary"),
        "rows",
        "distinct_keys",
        ((F.col("_filled") == F.col("rows")) & (F.col("distinct_keys") == F.col("rows")))
        .alias("valid"),
    )


def check_dictionary(df: DataFrame, name: str, key: str | None = None) -> DictionaryCheck:
    """Run the check and raise :class:`InvalidDictionaryError` if it fails."""
    key = key or DICTIONARY_KEYS.get(name) or df.columns[0]
    row = dictionary_summary(df, name, key).first()
    check = DictionaryCheck(name, int(row["rows"]), int(row["distinct_keys"]), bool(row["valid"]))
    if not check.valid:
        raise InvalidDictionaryError(
            f"{name}: key {key} must be non-NULL and unique "
            f"({check.rows} rows, {check.distinct_keys} distinct keys)")
    return check


def load_dictionary(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a dictionary, stop on a NULL or repeated key, and mark it for broadcast
    when its checked row count is under the broadcast bound.

    Above the bound the dictionary stays a normal join side; adaptive
    execution can still broadcast it at run time from its measured size.
    """
    df = read_table(spark, root, name)
    return sized(df, rows=check_dictionary(df, name).rows)


def dictionary_load_validated(dictionaries: dict[str, DataFrame]) -> DataFrame:
    """Summary rows of all given dictionaries (no exception raised)."""
    parts = [dictionary_summary(df, name, DICTIONARY_KEYS.get(name) or df.columns[0])
             for name, df in dictionaries.items()]
    return reduce(DataFrame.unionByName, parts)


def load_validated_dictionaries(spark: SparkSession, root: str,
                                names=tuple(DICTIONARY_KEYS)) -> dict[str, DataFrame]:
    """Read dictionaries, check them all in one Spark job, and stop the run if any key
    is NULL or repeated. Each is marked for broadcast as in :func:`load_dictionary`."""
    dictionaries = {name: read_table(spark, root, name) for name in names}
    summary = dictionary_load_validated(dictionaries).collect()
    bad = [r for r in summary if not r["valid"]]
    if bad:
        raise InvalidDictionaryError(
            "; ".join(f"{r['dictionary']}: {r['rows']} rows, {r['distinct_keys']} distinct keys"
                      for r in bad))
    rows = {r["dictionary"]: int(r["rows"]) for r in summary}
    return {name: sized(df, rows=rows[name]) for name, df in dictionaries.items()}


def dictionary_load_validated_job(spark: SparkSession, root: str) -> DataFrame:
    """Check the four dictionaries; the run stops on an invalid one."""
    dictionaries = {name: read_table(spark, root, name) for name in DICTIONARY_KEYS}
    summary = dictionary_load_validated(dictionaries)
    rows = summary.collect()
    bad = [r["dictionary"] for r in rows if not r["valid"]]
    if bad:
        raise InvalidDictionaryError(f"invalid dictionaries: {', '.join(bad)}")
    return spark.createDataFrame(rows, summary.schema)
