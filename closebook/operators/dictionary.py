"""The line-of-business dictionary: validation and exact-match standardization."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebook import rules
from closebook.operators.relational import checked_once


class ConflictingDictionaryError(ValueError):
    """One raw line name maps to two different standard lines."""


def mapping_check(mapping: DataFrame) -> DataFrame:
    """One row per raw name with its row count, distinct standard lines and flags."""
    return (
        mapping.groupBy("ramo_original")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("ramo_estandar").alias("n_standard"),
            F.min("ramo_estandar").alias("_one"),
        )
        .select(
            "ramo_original",
            F.when(F.col("n_standard") == 1, F.col("_one")).alias("ramo_estandar"),
            "n_rows",
            "n_standard",
            (F.col("n_rows") > 1).alias("duplicated"),
            (F.col("n_standard") > 1).alias("conflicting"),
        )
    )


def checked_dictionary(mapping: DataFrame, limit: int = rules.BROADCAST_ROW_LIMIT) -> DataFrame:
    """Distinct dictionary rows, ready to join; stops when a raw name conflicts.

    One small aggregate both validates the dictionary and bounds its size, so
    the result is broadcast only when it is proven small.
    """
    check = checked_once(
        mapping,
        "dictionary",
        lambda m: mapping_check(m)
        .agg(
            F.count(F.lit(1)).alias("keys"),
            F.count_if(F.col("conflicting")).alias("conflicts"),
            F.min(F.when(F.col("conflicting"), F.col("ramo_original"))).alias("example"),
        )
        .first()
        .asDict(),
    )
    if check["conflicts"]:
        raise ConflictingDictionaryError(
            f"{check['conflicts']} raw line name(s) map to several standard lines, e.g. {check['example']!r}"
        )
    distinct = mapping.select("ramo_original", "ramo_estandar").distinct()
    return F.broadcast(distinct) if check["keys"] <= limit else distinct


def standardize(df: DataFrame, name_col: str, dictionary: DataFrame, out_col: str = "standard_line") -> DataFrame:
    """Add the standard line of `name_col` by exact match; null when unmapped."""
    d = dictionary.select(F.col("ramo_original").alias("_raw"), F.col("ramo_estandar").alias(out_col))
    return df.join(d, df[name_col] == d["_raw"], "left").drop("_raw")


def cession_rate(line: Column, rates: Mapping[str, object] | None = None) -> Column:
    """Quota-share rate of a standard line as decimal(5,4); 0 for a null line and those without a rate.

    `rates` maps standard lines to rates (default: the treaty in force).
    """
    none = F.lit(0).cast("decimal(5,4)")
    rate = none
    for name, value in (rules.CESSION_RATES if rates is None else rates).items():
        rate = F.when(line == F.lit(name), F.lit(str(value)).cast("decimal(5,4)")).otherwise(rate)
    return rate
