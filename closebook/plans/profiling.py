"""Data-quality profiles of an extract: overview, per-column statistics and missing values.

The per-column profile folds every column into one long table of
(column, value) pairs and counts each distinct value once; distinct counts,
null counts, extremes, moments, exact quartiles and the most common value
all come from those counts, so the full extract is shuffled once however
many columns it has. Quartiles use running counts over range-partitioned
value order, so no column's distinct values are gathered in one task. The
approximate variant reads the extract in one pass with mergeable sketches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from closebook.operators.relational import consecutive_ids, exact_quantiles, range_tagged
from closebook.schemas import POLICY_RECEIPTS as RECEIPT_SCHEMA

NUMERIC = (T.IntegerType, T.LongType, T.ShortType, T.ByteType, T.DecimalType, T.DoubleType, T.FloatType)


def _is_numeric(dtype: T.DataType) -> bool:
    return isinstance(dtype, NUMERIC)


def _as_text(c: str, dtype: T.DataType) -> Column:
    """A value as text; timestamps as `yyyy-MM-dd HH:mm:ss` with fractional seconds when present."""
    return F.col(c).cast("string")


def profile_overview(df: DataFrame) -> DataFrame:
    """Rows, columns, null cells, repeated rows and the count of columns of each type."""
    fields = df.schema.fields
    nulls_in_row = sum((F.col(f.name).isNull().cast("long") for f in fields), F.lit(0).cast("long"))
    distinct_rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"), F.first(nulls_in_row).alias("_nulls"))

    def n_of(*types) -> int:
        return sum(1 for f in fields if isinstance(f.dataType, types))

    return distinct_rows.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("n_rows"),
        F.lit(len(fields)).alias("n_columns"),
        F.coalesce(F.sum(F.col("_n") * F.col("_nulls")), F.lit(0)).cast("long").alias("null_cells"),
        (F.coalesce(F.sum("_n"), F.lit(0)) - F.count(F.lit(1))).cast("long").alias("duplicate_rows"),
        F.lit(n_of(T.StringType)).alias("n_string"),
        F.lit(n_of(T.IntegerType, T.LongType, T.ShortType, T.ByteType)).alias("n_integer"),
        F.lit(n_of(T.DecimalType)).alias("n_decimal"),
        F.lit(n_of(T.TimestampType, T.TimestampNTZType)).alias("n_timestamp"),
    )


def _long_values(df: DataFrame) -> DataFrame:
    cells = []
    for f in df.schema.fields:
        num = F.col(f.name).cast("double") if _is_numeric(f.dataType) else F.lit(None).cast("double")
        length = F.length(F.col(f.name)) if isinstance(f.dataType, T.StringType) else F.lit(None).cast("int")
        cells.append(
            F.struct(
                F.lit(f.name).alias("column"),
                _as_text(f.name, f.dataType).alias("value"),
                num.alias("num"),
                length.alias("len"),
            )
        )
    return df.select(F.inline(F.array(*cells)))


def profile_variables(df: DataFrame) -> DataFrame:
    """Per column: distinct and null counts, range, mean, spread, quartiles, text lengths, top value.

    The (column, value) counts are checkpointed once, range-partitioned by
    (column, value): every statistic reads that reduced table, and the running
    counts behind the quartiles reuse its partitions.
    """
    counts = range_tagged(
        _long_values(df)
        .groupBy("column", "value")
        .agg(F.count(F.lit(1)).alias("n"), F.min("num").alias("num"), F.min("len").alias("len")),
        ["column", "num", "value"],
    )
    has_num = F.col("num").isNotNull()
    first = counts.groupBy("column").agg(
        F.count("value").alias("n_distinct"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).cast("long").alias("n_null"),
        F.min("num").alias("min"),
        F.max("num").alias("max"),
        (F.sum(F.when(has_num, F.col("num") * F.col("n"))) / F.sum(F.when(has_num, F.col("n")))).alias("mean"),
        F.sum(F.when(has_num, F.col("n"))).alias("_n_num"),
        F.min(F.when(F.col("value").isNotNull(), F.col("len"))).cast("int").alias("min_length"),
        F.max(F.when(F.col("value").isNotNull(), F.col("len"))).cast("int").alias("max_length"),
        F.min(F.when(F.col("value").isNotNull(), F.struct((-F.col("n")).alias("neg"), F.col("value").alias("v")))).alias("_top"),
    )
    means = F.broadcast(first.select("column", F.col("mean").alias("_mean")))
    spread = (
        counts.join(means, "column")
        .groupBy("column")
        .agg(F.sum(F.when(has_num, F.col("n") * (F.col("num") - F.col("_mean")) ** 2)).alias("_ss"))
    )
    quartiles = exact_quantiles(
        counts.where(has_num).select("column", "num", "n", "_pid"), "column", "num", "n", [0.25, 0.5, 0.75], tagged=True
    )
    out = first.join(spread, "column").join(quartiles, "column", "left")
    return out.select(
        "column",
        "n_distinct",
        "n_null",
        "min",
        "max",
        "mean",
        F.when(F.col("_n_num") > 1, F.sqrt(F.col("_ss") / (F.col("_n_num") - 1))).alias("stddev"),
        F.col("q0").alias("p25"),
        F.col("q1").alias("p50"),
        F.col("q2").alias("p75"),
        "min_length",
        "max_length",
        F.col("_top.v").alias("top_value"),
        (-F.col("_top.neg")).cast("long").alias("top_count"),
    )


def profile_missing(df: DataFrame, order_col: str = "cnrecibo", bins: int = 10) -> DataFrame:
    """Null share per column in each of `bins` equal row bands, rows ranked by `order_col`.

    Only the ranking key and a bitmask of null cells per row (62 columns per
    long) are ranked and checkpointed, not the full rows. Ranks come from
    range-partitioned numbering, never from one global window.
    """
    cols = df.columns
    chunks = [cols[i : i + 62] for i in range(0, len(cols), 62)]
    masks = [
        sum((F.col(c).isNull().cast("long") * F.lit(1 << j) for j, c in enumerate(chunk)), F.lit(0).cast("long")).alias(f"_m{k}")
        for k, chunk in enumerate(chunks)
    ]
    narrow = df.select(order_col, *masks)
    n = narrow.count()
    ranked = consecutive_ids(narrow, [order_col], "_r")
    band = (F.floor((F.col("_r") - 1) * bins / F.lit(max(n, 1))) + 1).cast("int")
    null_counts = [
        F.sum(F.shiftright(F.col(f"_m{k}"), j).bitwiseAND(F.lit(1))).alias(f"_null_{k * 62 + j}")
        for k, chunk in enumerate(chunks)
        for j in range(len(chunk))
    ]
    per_band = ranked.groupBy(band.alias("band")).agg(F.count(F.lit(1)).alias("n_rows"), *null_counts)
    cells = F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"_null_{i}").alias("_nulls")) for i, c in enumerate(cols)])
    return per_band.select("band", "n_rows", F.inline(cells)).select(
        "band", "column", "n_rows", (F.col("_nulls") / F.col("n_rows")).cast("double").alias("null_share")
    )


def profile_variables_approx(df: DataFrame, rsd: float = 0.01, accuracy: int = 10000) -> DataFrame:
    """Numeric columns: exact nulls, approximate distinct count, approximate median and 90th percentile.

    Columns are folded into (column, value) rows so that each group carries
    one distinct-count sketch and one quantile sketch; sketches merge
    partially on the map side. (One wide aggregate with a sketch per column
    would build a single enormous aggregation buffer instead.)
    """
    numeric = [f.name for f in df.schema.fields if _is_numeric(f.dataType)]
    cells = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("v")) for c in numeric])
    return (
        df.select(F.inline(cells))
        .groupBy("column")
        .agg(
            F.count_if(F.col("v").isNull()).cast("long").alias("n_null"),
            F.approx_count_distinct("v", rsd).cast("long").alias("approx_distinct"),
            F.percentile_approx("v", [0.5, 0.9], accuracy).alias("_q"),
        )
        .select("column", "n_null", "approx_distinct", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
    )


def ledger_amount_quantiles_approx(ledger: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 99th percentile of journal-line amounts per account.

    Quantile sketches merge partially on the map side, so the operating
    bank account, with a large share of all lines, is summarized in pieces.
    """
    amount = F.abs(F.col("monto_d") - F.col("monto_h")).cast("decimal(18,2)")
    lines = ledger.select("co_cue", amount.alias("amount")).where(F.col("amount").isNotNull())
    q = F.percentile_approx("amount", [0.5, 0.99], accuracy)
    return lines.groupBy("co_cue").agg(F.count(F.lit(1)).alias("n_lines"), q.alias("_q")).select(
        "co_cue", "n_lines", F.col("_q")[0].cast("decimal(18,2)").alias("p50"), F.col("_q")[1].cast("decimal(18,2)").alias("p99")
    )


def distinct_policies_by_line_approx(detail: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Receipts, and approximate distinct policies and policyholders, per standard line."""
    return detail.groupBy("standard_line").agg(
        F.count(F.lit(1)).alias("n_receipts"),
        F.approx_count_distinct("cnpoliza", rsd).alias("policies"),
        F.approx_count_distinct("ctenedor", rsd).alias("holders"),
    )


# ---------------------------------------------------------------------------
# Expected results as DuckDB SQL, over policy_receipts
# ---------------------------------------------------------------------------

_FIELDS = [(f.name, f.dataType) for f in RECEIPT_SCHEMA.fields]

PROFILE_OVERVIEW_SQL = f"""
SELECT count(*) AS n_rows, CAST({len(_FIELDS)} AS INTEGER) AS n_columns,
       CAST({' + '.join(f"(count(*) - count({c}))" for c, _ in _FIELDS)} AS BIGINT) AS null_cells,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM policy_receipts)) AS duplicate_rows,
       CAST((SELECT count(*) FROM (DESCRIBE policy_receipts) WHERE column_type = 'VARCHAR') AS INTEGER) AS n_string,
       CAST((SELECT count(*) FROM (DESCRIBE policy_receipts)
             WHERE column_type IN ('TINYINT', 'SMALLINT', 'INTEGER', 'BIGINT')) AS INTEGER) AS n_integer,
       CAST((SELECT count(*) FROM (DESCRIBE policy_receipts) WHERE column_type LIKE 'DECIMAL%') AS INTEGER) AS n_decimal,
       CAST((SELECT count(*) FROM (DESCRIBE policy_receipts) WHERE column_type LIKE 'TIMESTAMP%') AS INTEGER) AS n_timestamp
FROM policy_receipts
"""


def _variable_sql(c: str, dtype: T.DataType) -> str:
    num = _is_numeric(dtype)
    d = f"CAST({c} AS DOUBLE)"
    stats = (
        f"min({d}), max({d}), avg({d}), stddev_samp({d}), quantile_cont({d}, 0.25), quantile_cont({d}, 0.5), quantile_cont({d}, 0.75)"
        if num
        else ", ".join(["CAST(NULL AS DOUBLE)"] * 7)
    )
    lengths = f"CAST(min(length({c})) AS INTEGER), CAST(max(length({c})) AS INTEGER)" if isinstance(dtype, T.StringType) else "CAST(NULL AS INTEGER), CAST(NULL AS INTEGER)"
    top = f"(SELECT CAST({c} AS VARCHAR) AS v, count(*) AS n FROM policy_receipts WHERE {c} IS NOT NULL GROUP BY 1 ORDER BY n DESC, v LIMIT 1)"
    return f"""SELECT '{c}' AS "column", count(DISTINCT {c}) AS n_distinct, count(*) - count({c}) AS n_null, {stats},
       {lengths}, (SELECT v FROM {top}) AS top_value, (SELECT n FROM {top}) AS top_count
FROM policy_receipts"""


_VARIABLES_UNION = "\nUNION ALL\n".join(_variable_sql(c, t) for c, t in _FIELDS)
PROFILE_VARIABLES_SQL = f"""
SELECT * FROM ({_VARIABLES_UNION}) AS p("column", n_distinct, n_null, min, max, mean, stddev, p25, p50, p75,
                                            min_length, max_length, top_value, top_count)
"""

PROFILE_MISSING_SQL = (
    "WITH r AS (SELECT *, row_number() OVER (ORDER BY cnrecibo) AS rn, count(*) OVER () AS n FROM policy_receipts),\n"
    "b AS (SELECT *, CAST(floor((rn - 1) * 10 / n) + 1 AS INTEGER) AS band FROM r)\n"
    + "\nUNION ALL\n".join(
        f"SELECT band, '{c}' AS \"column\", count(*) AS n_rows, CAST(count(*) - count({c}) AS DOUBLE) / count(*) AS null_share "
        "FROM b GROUP BY band"
        for c, _ in _FIELDS
    )
)
