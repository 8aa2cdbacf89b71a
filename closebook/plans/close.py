"""Month-end premium close.

The policy system (receipts) and the general ledger (journal lines) each say
how much premium and commission was collected in a period. The close puts
both on the same standard lines of business and reports the differences.

Plan shape: receipts are filtered at the Parquet scan, named through a
broadcast line table, and given their chosen coverage by one shuffle join
on the trimmed receipt number. Ledger accounts are classified once (a small
table), broadcast, and joined to the period's journal lines without a
shuffle. Both sides aggregate partially before their only shuffle, on about
twenty standard lines.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebook import rules, sqlparts as S
from closebook.functions.dates import add_months, as_date, in_days, in_stored_days, ts_literal
from closebook.functions.money import format_currency, variance_band
from closebook.functions.text import (
    account_line_name,
    commission_name,
    normalized_status,
    premium_name,
    receipt_number,
    trim_ws,
    trimmed_key,
)
from closebook.operators.dictionary import checked_dictionary, mapping_check, standardize
from closebook.operators.relational import bounded_broadcast, strict_sum, sum_or_zero, with_totals_row
from closebook.schemas import TOTAL

MEASURES = (
    "technical_premium",
    "technical_commission",
    "accounting_premium",
    "accounting_commission",
    "premium_difference",
    "commission_difference",
)

# ---------------------------------------------------------------------------
# Policy side
# ---------------------------------------------------------------------------


def collected_receipts(receipts: DataFrame, f1, f2, legacy: bool = False) -> DataFrame:
    """Receipts with status C (any case or padding) collected from f1 to f2.

    The period is `[f1, f2 + 1 day)`. With `legacy=True` it ends at midnight
    of f2, as the previous close system compared timestamps with a bare date.
    """
    f1, f2 = as_date(f1), as_date(f2)
    if legacy:
        period = (F.col("fcobro") >= ts_literal(f1)) & (F.col("fcobro") <= ts_literal(f2))
    else:
        period = in_days("fcobro", f1, f2)
    receipts = in_stored_days(receipts, "collection_month", f1.replace(day=1), f2)
    return receipts.where(period).where(normalized_status("iestadorec") == rules.COLLECTED_STATUS)


def collected_between(receipts: DataFrame, start: dt.date, end_exclusive: dt.date) -> DataFrame:
    """Collected receipts with fcobro in `[start, end_exclusive)`."""
    receipts = in_stored_days(receipts, "collection_month", as_date(start).replace(day=1), as_date(end_exclusive))
    return receipts.where(
        (F.col("fcobro") >= ts_literal(start)) & (F.col("fcobro") < ts_literal(end_exclusive))
    ).where(normalized_status("iestadorec") == rules.COLLECTED_STATUS)


def line_names(lines: DataFrame) -> DataFrame:
    """Line code to trimmed raw line name, broadcast after a size check."""
    return bounded_broadcast(lines.select("cramo", trim_ws("xdescripcion_l").alias("raw_line")))


def coverage_pick(covers: DataFrame) -> DataFrame:
    """One row per trimmed receipt number with its smallest trimmed code.

    Codes compare as binary strings (`'15'` before `'2'`). `n_rows` counts the
    receipt's rows, exact repeats included; `n_codes` its distinct codes.
    """
    c = covers.select(trim_ws("cnrecibo").alias("cnrecibo"), trim_ws("ccober").alias("ccober"))
    counts = c.groupBy("cnrecibo", "ccober").agg(F.count(F.lit(1)).alias("_n"))
    picked = counts.groupBy("cnrecibo").agg(F.min("ccober").alias("ccober"), F.sum("_n").alias("n_rows"), F.count("ccober").alias("n_codes"))
    return picked.select("cnrecibo", "ccober", F.col("n_rows").cast("long").alias("n_rows"), F.col("n_codes").cast("long").alias("n_codes"))


def chosen_coverage(covers: DataFrame, receipts: DataFrame) -> DataFrame:
    """Smallest trimmed non-null coverage code of each trimmed receipt number in `receipts`.

    The coverages of all history are first cut to these receipts, so a close
    aggregates one period's coverages only.
    """
    c = covers.select(trimmed_key(covers, "cnrecibo"), trim_ws("ccober").alias("ccober"))
    return c.join(receipts.select("cnrecibo"), "cnrecibo", "left_semi").groupBy("cnrecibo").agg(F.min("ccober").alias("ccober"))


def motor_line(raw_line: Column, ccober: Column) -> Column:
    """Motor receipts stay own damage only with coverage 1 or 2; all others are liability."""
    own_damage = F.coalesce(ccober.isin(*rules.OWN_DAMAGE_COVERS), F.lit(False))
    return F.when((raw_line == rules.MOTOR_LINE) & ~own_damage, F.lit(rules.MOTOR_LIABILITY_LINE)).otherwise(raw_line)


def classify_receipts(receipts: DataFrame, lines: DataFrame, covers: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Trimmed receipt number, raw line, chosen coverage and the motor-split line."""
    r = receipts.select(
        trim_ws("cnrecibo").alias("cnrecibo"),
        "cnpoliza",
        "cramo",
        "fcobro",
        "fdesde",
        "fhasta",
        F.col("mprimabruta").alias("gross"),
        F.col("mcomision").alias("commission"),
        F.col("mpcedida").alias("ceded"),
        *extra,
    )
    # The receipts' numbers alone cut the coverages; line names come after.
    chosen = chosen_coverage(covers, receipts.select(trim_ws("cnrecibo").alias("cnrecibo")))
    r = r.join(chosen, "cnrecibo", "left").join(line_names(lines), "cramo", "left")
    return r.withColumn("line", motor_line(F.col("raw_line"), F.col("ccober")))


DETAIL_COLUMNS = (
    "cnrecibo",
    "cnpoliza",
    "raw_line",
    "ccober",
    "line",
    "standard_line",
    "fcobro",
    "fdesde",
    "fhasta",
    "gross",
    "commission",
    "ceded",
)


def technical_receipt_detail(
    receipts: DataFrame,
    lines: DataFrame,
    covers: DataFrame,
    mapping: DataFrame,
    f1=rules.DEFAULT_F1,
    f2=rules.DEFAULT_F2,
    dictionary: DataFrame | None = None,
    extra: tuple[str, ...] = (),
) -> DataFrame:
    """Collected receipts of the period with raw line, coverage, line and standard line.

    The shared base of the premium, cession and reserve jobs.
    """
    dictionary = dictionary if dictionary is not None else checked_dictionary(mapping)
    r = classify_receipts(collected_receipts(receipts, f1, f2), lines, covers, extra)
    return standardize(r, "line", dictionary).select(*DETAIL_COLUMNS, *extra)


# Receipt fields of the close's receipt report, after number, policy and line.
RECEIPT_REPORT_COLUMNS = (
    "femision", "fdesde_pol", "fhasta_pol", "ctenedor", "fdesde", "fhasta", "fcobro", "cmoneda",
    "ptasamon_pago", "msumabruta", "msumabrutaext", "mprimabruta", "mprimabrutaext", "pcomision",
    "mcomision", "mcomisionext", "mpcedida", "mpcedidaext", "mpfp", "mpfpext", "mpret", "mpretext",
)


def receipt_detail(receipts: DataFrame, lines: DataFrame, f1=rules.DEFAULT_F1, f2=rules.DEFAULT_F2) -> DataFrame:
    """The close's receipt report: collected receipts with their line name, keys trimmed."""
    r = collected_receipts(receipts, f1, f2)
    names = bounded_broadcast(lines.select("cramo", trim_ws("xdescripcion_l").alias("ramo")))
    return r.join(names, "cramo", "left").select(
        trim_ws("cnrecibo").alias("cnrecibo"), "cnpoliza", "ramo", *RECEIPT_REPORT_COLUMNS
    )


def motor_by_coverage(receipts: DataFrame, lines: DataFrame, covers: DataFrame, f1=rules.DEFAULT_F1, f2=rules.DEFAULT_F2) -> DataFrame:
    """Collected receipts with raw line, chosen coverage and the own-damage / liability split."""
    return classify_receipts(collected_receipts(receipts, f1, f2), lines, covers).select(
        "cnrecibo", "raw_line", "ccober", "line"
    )


def technical_premiums_by_line(detail: DataFrame) -> DataFrame:
    """Gross premium and commission per standard line (null line is one group)."""
    return detail.groupBy("standard_line").agg(
        sum_or_zero("gross").alias("premium"), sum_or_zero("commission").alias("commission")
    )


# ---------------------------------------------------------------------------
# Ledger side
# ---------------------------------------------------------------------------


def named_accounts(accounts: DataFrame, trim: bool = True) -> DataFrame:
    """Premium and commission accounts with their line name, one row per (account, kind).

    `kind` is `premium` or `commission`. Commission accounts that are not
    insurance lines are left out. With `trim=False` names keep their padding.
    """
    a = accounts.select(
        "co_cue",
        "des_cue",
        premium_name("des_cue", trim).alias("_p"),
        commission_name("des_cue", trim).alias("_c"),
    )
    prem = a.where(F.col("_p").isNotNull()).select("co_cue", "des_cue", F.lit("premium").alias("kind"), F.col("_p").alias("name"))
    comm = a.where(F.col("_c").isNotNull() & ~F.col("_c").isin(*rules.NON_LINE_COMMISSIONS)).select(
        "co_cue", "des_cue", F.lit("commission").alias("kind"), F.col("_c").alias("name")
    )
    return prem.unionByName(comm)


def account_lines(accounts: DataFrame, dictionary: DataFrame, trim: bool = True) -> DataFrame:
    """Named premium and commission accounts with their standard line (null when unmapped)."""
    return standardize(named_accounts(accounts, trim), "name", dictionary)


def ledger_in_period(ledger: DataFrame, f1=rules.DEFAULT_F1, f2=rules.DEFAULT_F2) -> DataFrame:
    """Journal lines posted from f1 to f2; the filter reaches the Parquet scan."""
    return in_stored_days(ledger, "posting_date", as_date(f1), as_date(f2)).where(in_days("fec_emis", as_date(f1), as_date(f2)))


def line_amount() -> Column:
    """|debit − credit| of a journal line; null if either side is null, so a reversal adds."""
    return F.abs(F.col("monto_d") - F.col("monto_h"))


def accounting_premiums_by_line(
    ledger: DataFrame,
    accounts: DataFrame,
    mapping: DataFrame,
    f1=rules.DEFAULT_F1,
    f2=rules.DEFAULT_F2,
    dictionary: DataFrame | None = None,
    net: bool = False,
) -> DataFrame:
    """Ledger premium and commission per standard line for the period.

    Each journal line counts |debit − credit|, so a reversal adds to the
    total. With `net=True` lines count with their sign instead (credit minus
    debit for premium, debit minus credit for commission), so reversals offset.
    """
    dictionary = dictionary if dictionary is not None else checked_dictionary(mapping)
    acc = bounded_broadcast(account_lines(accounts, dictionary).where(F.col("standard_line").isNotNull()))
    lines = ledger_in_period(ledger, f1, f2).select("co_cue", "monto_d", "monto_h").join(acc, "co_cue")
    if net:
        amount = F.when(F.col("kind") == "premium", F.col("monto_h") - F.col("monto_d")).otherwise(F.col("monto_d") - F.col("monto_h"))
    else:
        amount = line_amount()
    return _ledger_by_line(lines.withColumn("amount", amount), ["standard_line"])


def _ledger_by_line(joined: DataFrame, keys: list[str]) -> DataFrame:
    return joined.groupBy(*keys).agg(
        sum_or_zero(F.when(F.col("kind") == "premium", F.col("amount"))).alias("premium"),
        sum_or_zero(F.when(F.col("kind") == "commission", F.col("amount"))).alias("commission"),
    )


# ---------------------------------------------------------------------------
# Reconciliation
# ---------------------------------------------------------------------------


def _reconcile(tech: DataFrame, acct: DataFrame, keys: list[str]) -> DataFrame:
    """Union both sides as zero-padded columns and sum per key: a null-safe full join."""
    zero = F.lit(0).cast(TOTAL)
    t = tech.select(
        *keys,
        F.col("premium").alias("technical_premium"),
        F.col("commission").alias("technical_commission"),
        zero.alias("accounting_premium"),
        zero.alias("accounting_commission"),
    )
    a = acct.select(
        *keys,
        zero.alias("technical_premium"),
        zero.alias("technical_commission"),
        F.col("premium").alias("accounting_premium"),
        F.col("commission").alias("accounting_commission"),
    )
    return (
        t.unionByName(a)
        .groupBy(*keys)
        .agg(*[F.sum(c).cast(TOTAL).alias(c) for c in MEASURES[:4]])
        .withColumn("premium_difference", (F.col("accounting_premium") - F.col("technical_premium")).cast(TOTAL))
        .withColumn("commission_difference", (F.col("accounting_commission") - F.col("technical_commission")).cast(TOTAL))
    )


def month_end_premium_close(
    receipts: DataFrame,
    lines: DataFrame,
    covers: DataFrame,
    mapping: DataFrame,
    ledger: DataFrame,
    accounts: DataFrame,
    f1=rules.DEFAULT_F1,
    f2=rules.DEFAULT_F2,
) -> DataFrame:
    """Premium and commission per standard line on both sides, differences and a totals row.

    Differences are ledger minus policy system. The null line of unmapped
    receipts matches only itself.
    """
    dictionary = checked_dictionary(mapping)
    detail = technical_receipt_detail(receipts, lines, covers, mapping, f1, f2, dictionary)
    return premium_reconciliation(
        technical_premiums_by_line(detail), accounting_premiums_by_line(ledger, accounts, mapping, f1, f2, dictionary)
    )


def premium_reconciliation(technical: DataFrame, accounting: DataFrame) -> DataFrame:
    """Both sides per standard line (each `standard_line, premium, commission`), differences
    (ledger minus policy system) and a totals row."""
    tech = technical.withColumnRenamed("standard_line", "line")
    acct = accounting.withColumnRenamed("standard_line", "line")
    return with_totals_row(_reconcile(tech, acct, ["line"]), "line", MEASURES)


def reconciliation_drilldown(
    receipts: DataFrame,
    lines: DataFrame,
    covers: DataFrame,
    mapping: DataFrame,
    ledger: DataFrame,
    accounts: DataFrame,
    line: str | None = "Incendio",
    f1=rules.DEFAULT_F1,
    f2=rules.DEFAULT_F2,
) -> DataFrame:
    """Receipts and journal lines behind one report row; `line=None` is the unmapped row."""
    dictionary = checked_dictionary(mapping)
    target = F.lit(line).cast("string")
    detail = technical_receipt_detail(receipts, lines, covers, mapping, f1, f2, dictionary)
    tech = detail.where(F.col("standard_line").eqNullSafe(target)).select(
        F.lit("technical").alias("source"),
        F.col("cnrecibo").alias("reference"),
        F.lit(None).cast("string").alias("co_cue"),
        F.col("gross").alias("premium"),
        F.col("commission").alias("commission"),
    )
    if line is None:  # the report counts no ledger lines without a standard line
        return tech
    acc = bounded_broadcast(
        account_lines(accounts, dictionary).where(F.col("standard_line").eqNullSafe(target)).select("co_cue", "kind")
    )
    amount = line_amount().cast("decimal(18,2)")
    zero = F.lit(0).cast("decimal(18,2)")
    led = (
        ledger_in_period(ledger, f1, f2)
        .join(acc, "co_cue")
        .select(
            F.col("kind").alias("source"),
            receipt_number("descri").alias("reference"),
            "co_cue",
            F.when(F.col("kind") == "premium", amount).otherwise(zero).alias("premium"),
            F.when(F.col("kind") == "commission", amount).otherwise(zero).alias("commission"),
        )
    )
    return tech.unionByName(led)


def classified_history(
    receipts: DataFrame,
    lines: DataFrame,
    covers: DataFrame,
    mapping: DataFrame,
    first_month=rules.HISTORY_FIRST_MONTH,
    last_month=rules.HISTORY_LAST_MONTH,
    dictionary: DataFrame | None = None,
) -> DataFrame:
    """Receipts collected from `first_month` through `last_month`, classified like the close's
    detail, each with `month`, the first day of its collection month. Without a month, that
    side is open."""
    first = as_date(first_month) if first_month else dt.date(1, 1, 1)
    end = add_months(as_date(last_month), 1) if last_month else dt.date(9999, 12, 31)
    dictionary = dictionary if dictionary is not None else checked_dictionary(mapping)
    r = classify_receipts(collected_between(receipts, first, end), lines, covers)
    return standardize(r, "line", dictionary).withColumn("month", F.trunc(F.to_date("fcobro"), "month"))


def premium_close_by_month(
    receipts: DataFrame,
    lines: DataFrame,
    covers: DataFrame,
    mapping: DataFrame,
    ledger: DataFrame,
    accounts: DataFrame,
    first_month: dt.date = rules.HISTORY_FIRST_MONTH,
    last_month: dt.date = rules.HISTORY_LAST_MONTH,
) -> DataFrame:
    """The month-end close for every month from `first_month` to `last_month`, in one job.

    Each receipt and journal line is read once and keyed by the first day of
    its month, so the history costs one pass, not one pass per month.
    """
    first_month, last_month = as_date(first_month), as_date(last_month)
    end = add_months(last_month, 1)
    dictionary = checked_dictionary(mapping)
    detail = classified_history(receipts, lines, covers, mapping, first_month, last_month, dictionary)
    tech = (
        detail.groupBy("month", "standard_line")
        .agg(sum_or_zero("gross").alias("premium"), sum_or_zero("commission").alias("commission"))
        .withColumnRenamed("standard_line", "line")
    )
    acc = bounded_broadcast(account_lines(accounts, dictionary).where(F.col("standard_line").isNotNull()))
    led = (
        ledger.where((F.col("fec_emis") >= ts_literal(first_month)) & (F.col("fec_emis") < ts_literal(end)))
        .select("co_cue", F.trunc(F.to_date("fec_emis"), "month").alias("month"), line_amount().alias("amount"))
        .join(acc, "co_cue")
    )
    acct = _ledger_by_line(led, ["month", "standard_line"]).withColumnRenamed("standard_line", "line")
    rows = _reconcile(tech, acct, ["month", "line"])
    spark = receipts.sparkSession
    months = spark.range(0, (end.year - first_month.year) * 12 + end.month - first_month.month).select(
        F.add_months(F.lit(first_month), F.col("id").cast("int")).alias("month")
    )
    totals = months.join(
        rows.groupBy("month").agg(*[F.sum(c).alias(c) for c in MEASURES]), "month", "left"
    ).select("month", F.lit(None).cast("string").alias("line"), F.lit(True).alias("is_total"), *[F.coalesce(F.col(c), F.lit(0)).cast(TOTAL).alias(c) for c in MEASURES])
    body = rows.select("month", "line", F.lit(False).alias("is_total"), *MEASURES)
    return body.unionByName(totals).orderBy("month", "is_total", F.asc_nulls_last("line"))


def legacy_premium_close(
    receipts: DataFrame,
    lines: DataFrame,
    covers: DataFrame,
    mapping: DataFrame,
    ledger: DataFrame,
    accounts: DataFrame,
    f1=rules.DEFAULT_F1,
    f2=rules.DEFAULT_F2,
) -> DataFrame:
    """The previous close system's reconciliation figures, reproduced with its quirks.

    Receipts count up to midnight of f2; every dictionary row counts, so a
    raw name listed twice doubles; ledger names are looked up untrimmed; and
    sums are taken per raw name first, where one null amount voids the group
    (which then counts as 0).
    """
    raw_dict = bounded_broadcast(mapping.select("ramo_original", "ramo_estandar"))
    r = classify_receipts(collected_receipts(receipts, f1, f2, legacy=True), lines, covers)
    per_raw = r.groupBy("line").agg(
        F.coalesce(strict_sum("gross"), F.lit(0)).alias("premium"),
        F.coalesce(strict_sum("commission"), F.lit(0)).alias("commission"),
    )
    tech = (
        standardize(per_raw, "line", raw_dict)
        .groupBy(F.col("standard_line").alias("line"))
        .agg(sum_or_zero("premium").alias("premium"), sum_or_zero("commission").alias("commission"))
    )
    names = named_accounts(accounts, trim=False).select("co_cue", "kind", "name")
    led = ledger_in_period(ledger, f1, f2).select("co_cue", line_amount().alias("amount")).join(bounded_broadcast(names), "co_cue")
    per_name = led.groupBy("kind", "name").agg(F.coalesce(strict_sum("amount"), F.lit(0)).alias("amount"))
    acct = _ledger_by_line(
        standardize(per_name, "name", raw_dict).where(F.col("standard_line").isNotNull()), ["standard_line"]
    ).withColumnRenamed("standard_line", "line")
    return with_totals_row(_reconcile(tech, acct, ["line"]), "line", MEASURES)


def premium_close_display(report: DataFrame, tolerance: str = "0.01", prefix: str = "Bs. ") -> DataFrame:
    """The reconciliation as reviewers see it: a row label, amounts as currency text, and a
    band per difference (`under` / `ok` / `over` at ± one cent)."""
    label = F.when(F.col("is_total"), F.lit("TOTAL GENERAL")).otherwise(F.col("line"))
    return report.select(
        "line",
        "is_total",
        label.alias("label"),
        *[format_currency(F.col(c), prefix).alias(c) for c in MEASURES],
        variance_band(F.col("premium_difference"), tolerance).alias("premium_band"),
        variance_band(F.col("commission_difference"), tolerance).alias("commission_band"),
    )


def standardize_lines(lines: DataFrame, accounts: DataFrame, mapping: DataFrame) -> DataFrame:
    """Every policy line and every premium or commission account with its standard line."""
    dictionary = checked_dictionary(mapping)
    policy = lines.select(
        F.lit("policy").alias("source"), F.col("cramo").cast("string").alias("code"), trim_ws("xdescripcion_l").alias("raw_name")
    )
    markers = "|".join(rules.PREMIUM_MARKERS + rules.COMMISSION_MARKERS)
    ledger = accounts.where(F.col("des_cue").rlike(f"(?:{markers}){rules.WHITESPACE_CLASS}")).select(
        F.lit("ledger").alias("source"), F.col("co_cue").alias("code"), account_line_name("des_cue").alias("raw_name")
    )
    return standardize(policy.unionByName(ledger), "raw_name", dictionary).withColumn(
        "mapped", F.col("standard_line").isNotNull()
    )


def line_mapping_check(mapping: DataFrame) -> DataFrame:
    """Dictionary validation: repeats collapse, conflicting raw names are flagged."""
    return mapping_check(mapping)


def unmapped_line_names(
    receipts: DataFrame,
    lines: DataFrame,
    covers: DataFrame,
    mapping: DataFrame,
    ledger: DataFrame,
    accounts: DataFrame,
    f1=rules.DEFAULT_F1,
    f2=rules.DEFAULT_F2,
) -> DataFrame:
    """Raw line names on either side that the dictionary does not map, with their premium."""
    dictionary = checked_dictionary(mapping)
    detail = technical_receipt_detail(receipts, lines, covers, mapping, f1, f2, dictionary)
    policy = (
        detail.where(F.col("standard_line").isNull())
        .groupBy(F.col("line").alias("name"))
        .agg(
            sum_or_zero("gross").alias("premium"),
            sum_or_zero("commission").alias("commission"),
            F.count(F.lit(1)).alias("n_rows"),
        )
        .select(F.lit("policy").alias("side"), "name", "premium", "commission", "n_rows")
    )
    acc = bounded_broadcast(account_lines(accounts, dictionary).where(F.col("standard_line").isNull()).select("co_cue", "kind", "name"))
    led = ledger_in_period(ledger, f1, f2).select("co_cue", line_amount().alias("amount")).join(acc, "co_cue")
    ledger_side = (
        led.groupBy("name")
        .agg(
            sum_or_zero(F.when(F.col("kind") == "premium", F.col("amount"))).alias("premium"),
            sum_or_zero(F.when(F.col("kind") == "commission", F.col("amount"))).alias("commission"),
            F.count(F.lit(1)).alias("n_rows"),
        )
        .select(F.lit("ledger").alias("side"), "name", "premium", "commission", "n_rows")
    )
    return policy.unionByName(ledger_side)


def monthly_technical_premiums(receipts: DataFrame, lines: DataFrame, covers: DataFrame, mapping: DataFrame) -> DataFrame:
    """Collected premium and commission per collection month and standard line, all history."""
    dictionary = checked_dictionary(mapping)
    collected = receipts.where(F.col("fcobro").isNotNull()).where(normalized_status("iestadorec") == rules.COLLECTED_STATUS)
    d = standardize(classify_receipts(collected, lines, covers), "line", dictionary)
    labels = F.array(*[F.lit(x) for x in rules.MONTH_LABELS])
    return (
        d.groupBy(F.year("fcobro").alias("year"), F.month("fcobro").alias("month"), "standard_line")
        .agg(
            sum_or_zero("gross").alias("premium"),
            sum_or_zero("commission").alias("commission"),
            F.count(F.lit(1)).alias("n_receipts"),
        )
        .select("year", "month", F.element_at(labels, F.col("month")).alias("month_label"), "standard_line", "premium", "commission", "n_receipts")
    )


# ---------------------------------------------------------------------------
# Expected results as DuckDB SQL, one per job, for the default period
# ---------------------------------------------------------------------------

TECHNICAL_RECEIPT_DETAIL_SQL = f"""
WITH {S.technical_detail_cte(S.DEFAULT_PERIOD)}
SELECT cnrecibo, cnpoliza, raw_line, ccober, line, standard_line, fcobro, fdesde, fhasta, gross, commission, ceded
FROM tech
"""

RECEIPT_DETAIL_SQL = f"""
SELECT {S.trim('r.cnrecibo')} AS cnrecibo, r.cnpoliza, {S.trim('b.xdescripcion_l')} AS ramo,
       femision, fdesde_pol, fhasta_pol, ctenedor, fdesde, fhasta, fcobro, cmoneda, ptasamon_pago,
       msumabruta, msumabrutaext, mprimabruta, mprimabrutaext, pcomision, mcomision, mcomisionext,
       mpcedida, mpcedidaext, mpfp, mpfpext, mpret, mpretext
FROM policy_receipts r LEFT JOIN business_lines b ON r.cramo = b.cramo
WHERE {S.collected(S.DEFAULT_PERIOD)}
"""

COVERAGE_PICK_SQL = f"""
SELECT {S.trim('cnrecibo')} AS cnrecibo, min({S.trim('ccober')}) AS ccober,
       count(*) AS n_rows, count(DISTINCT {S.trim('ccober')}) AS n_codes
FROM receipt_covers GROUP BY 1
"""

MOTOR_BY_COVERAGE_SQL = f"""
WITH {S.technical_detail_cte(S.DEFAULT_PERIOD)}
SELECT cnrecibo, raw_line, ccober, line FROM l
"""

STANDARDIZE_LINES_SQL = f"""
WITH dict AS (SELECT DISTINCT ramo_original, ramo_estandar FROM line_mapping),
names AS (
  SELECT 'policy' AS source, CAST(cramo AS VARCHAR) AS code, {S.trim('xdescripcion_l')} AS raw_name FROM business_lines
  UNION ALL
  SELECT 'ledger', co_cue,
         {S.trim("nullif(regexp_extract(des_cue, '(?:PRIMAS COBRADAS -|Prima Cobrada -|Comisiones -)' || '" + rules.WHITESPACE_CLASS + "' || '(.*)', 1), '')")}
  FROM ledger_accounts
  WHERE regexp_matches(des_cue, '(?:PRIMAS COBRADAS -|Prima Cobrada -|Comisiones -){rules.WHITESPACE_CLASS}')
)
SELECT n.source, n.code, n.raw_name, d.ramo_estandar AS standard_line, d.ramo_estandar IS NOT NULL AS mapped
FROM names n LEFT JOIN dict d ON n.raw_name = d.ramo_original
"""

LINE_MAPPING_CHECK_SQL = """
SELECT ramo_original,
       CASE WHEN count(DISTINCT ramo_estandar) = 1 THEN min(ramo_estandar) END AS ramo_estandar,
       count(*) AS n_rows, count(DISTINCT ramo_estandar) AS n_standard,
       count(*) > 1 AS duplicated, count(DISTINCT ramo_estandar) > 1 AS conflicting
FROM line_mapping GROUP BY ramo_original
"""

TECHNICAL_PREMIUMS_BY_LINE_SQL = f"""
WITH {S.technical_detail_cte(S.DEFAULT_PERIOD)}
SELECT standard_line, CAST(coalesce(sum(gross), 0) AS DECIMAL(28,2)) AS premium,
       CAST(coalesce(sum(commission), 0) AS DECIMAL(28,2)) AS commission
FROM tech GROUP BY standard_line
"""

_ACCOUNTING_CTE = f"""{S.ACCOUNT_LINES_CTE},
led AS (
  SELECT a.standard_line, a.kind, abs(e.monto_d - e.monto_h) AS amount
  FROM ledger_entries e JOIN acc a ON e.co_cue = a.co_cue
  WHERE {S.LEDGER_PERIOD} AND a.standard_line IS NOT NULL
),
acct AS (
  SELECT standard_line,
         CAST(coalesce(sum(CASE WHEN kind = 'premium' THEN amount END), 0) AS DECIMAL(28,2)) AS premium,
         CAST(coalesce(sum(CASE WHEN kind = 'commission' THEN amount END), 0) AS DECIMAL(28,2)) AS commission
  FROM led GROUP BY standard_line
)"""

ACCOUNTING_PREMIUMS_BY_LINE_SQL = f"""
WITH {_ACCOUNTING_CTE}
SELECT * FROM acct
"""

_REPORT_SELECT = """
body AS (
  SELECT line, false AS is_total,
         CAST(sum(tp) AS DECIMAL(28,2)) AS technical_premium, CAST(sum(tc) AS DECIMAL(28,2)) AS technical_commission,
         CAST(sum(ap) AS DECIMAL(28,2)) AS accounting_premium, CAST(sum(ac) AS DECIMAL(28,2)) AS accounting_commission,
         CAST(sum(ap) - sum(tp) AS DECIMAL(28,2)) AS premium_difference,
         CAST(sum(ac) - sum(tc) AS DECIMAL(28,2)) AS commission_difference
  FROM u GROUP BY line
)
SELECT * FROM body
UNION ALL
SELECT NULL, true,
       CAST(coalesce(sum(technical_premium), 0) AS DECIMAL(28,2)), CAST(coalesce(sum(technical_commission), 0) AS DECIMAL(28,2)),
       CAST(coalesce(sum(accounting_premium), 0) AS DECIMAL(28,2)), CAST(coalesce(sum(accounting_commission), 0) AS DECIMAL(28,2)),
       CAST(coalesce(sum(premium_difference), 0) AS DECIMAL(28,2)), CAST(coalesce(sum(commission_difference), 0) AS DECIMAL(28,2))
FROM body
"""

MONTH_END_PREMIUM_CLOSE_SQL = f"""
WITH {S.technical_detail_cte(S.DEFAULT_PERIOD)},
{_ACCOUNTING_CTE},
u AS (
  SELECT standard_line AS line, coalesce(sum(gross), 0) AS tp, coalesce(sum(commission), 0) AS tc, 0 AS ap, 0 AS ac
  FROM tech GROUP BY standard_line
  UNION ALL
  SELECT standard_line, 0, 0, premium, commission FROM acct
),
{_REPORT_SELECT}
"""

def _currency_sql(x: str) -> str:
    return f"'Bs. ' || replace(replace(replace(format('{{:,.2f}}', {x}), ',', '#'), '.', ','), '#', '.')"


def _band_sql(x: str) -> str:
    return f"CASE WHEN {x} <= -0.01 THEN 'under' WHEN {x} <= 0.01 THEN 'ok' WHEN {x} > 0.01 THEN 'over' END"


PREMIUM_CLOSE_DISPLAY_SQL = f"""
WITH report AS ({MONTH_END_PREMIUM_CLOSE_SQL})
SELECT line, is_total, CASE WHEN is_total THEN 'TOTAL GENERAL' ELSE line END AS label,
       {', '.join(f"{_currency_sql(c)} AS {c}" for c in MEASURES)},
       {_band_sql('premium_difference')} AS premium_band, {_band_sql('commission_difference')} AS commission_band
FROM report
"""

RECONCILIATION_DRILLDOWN_SQL = f"""
WITH {S.technical_detail_cte(S.DEFAULT_PERIOD)},
{S.ACCOUNT_LINES_CTE}
SELECT 'technical' AS source, cnrecibo AS reference, CAST(NULL AS VARCHAR) AS co_cue, gross AS premium, commission
FROM tech WHERE standard_line IS NOT DISTINCT FROM 'Incendio'
UNION ALL
SELECT a.kind, {S.receipt_no('e.descri')}, e.co_cue,
       CAST(CASE WHEN a.kind = 'premium' THEN abs(e.monto_d - e.monto_h) ELSE 0 END AS DECIMAL(18,2)),
       CAST(CASE WHEN a.kind = 'commission' THEN abs(e.monto_d - e.monto_h) ELSE 0 END AS DECIMAL(18,2))
FROM ledger_entries e JOIN acc a ON e.co_cue = a.co_cue
WHERE {S.LEDGER_PERIOD} AND a.standard_line IS NOT DISTINCT FROM 'Incendio'
"""

_HISTORY_PERIOD = "fcobro >= TIMESTAMP '2025-07-01 00:00:00' AND fcobro < TIMESTAMP '2026-04-01 00:00:00'"

PREMIUM_CLOSE_BY_MONTH_SQL = f"""
WITH {S.technical_detail_cte(_HISTORY_PERIOD)},
{S.ACCOUNT_LINES_CTE},
u AS (
  SELECT date_trunc('month', fcobro)::DATE AS month, standard_line AS line,
         coalesce(sum(gross), 0) AS tp, coalesce(sum(commission), 0) AS tc, 0 AS ap, 0 AS ac
  FROM tech GROUP BY ALL
  UNION ALL
  SELECT date_trunc('month', e.fec_emis)::DATE, a.standard_line, 0, 0,
         coalesce(sum(CASE WHEN a.kind = 'premium' THEN abs(e.monto_d - e.monto_h) END), 0),
         coalesce(sum(CASE WHEN a.kind = 'commission' THEN abs(e.monto_d - e.monto_h) END), 0)
  FROM ledger_entries e JOIN acc a ON e.co_cue = a.co_cue
  WHERE e.fec_emis >= TIMESTAMP '2025-07-01 00:00:00' AND e.fec_emis < TIMESTAMP '2026-04-01 00:00:00'
    AND a.standard_line IS NOT NULL
  GROUP BY ALL
),
body AS (
  SELECT month, line, false AS is_total,
         CAST(sum(tp) AS DECIMAL(28,2)) AS technical_premium, CAST(sum(tc) AS DECIMAL(28,2)) AS technical_commission,
         CAST(sum(ap) AS DECIMAL(28,2)) AS accounting_premium, CAST(sum(ac) AS DECIMAL(28,2)) AS accounting_commission,
         CAST(sum(ap) - sum(tp) AS DECIMAL(28,2)) AS premium_difference,
         CAST(sum(ac) - sum(tc) AS DECIMAL(28,2)) AS commission_difference
  FROM u GROUP BY month, line
),
months AS (SELECT unnest(generate_series(DATE '2025-07-01', DATE '2026-03-01', INTERVAL 1 MONTH))::DATE AS month)
SELECT * FROM body
UNION ALL
SELECT m.month, NULL, true,
       CAST(coalesce(sum(technical_premium), 0) AS DECIMAL(28,2)), CAST(coalesce(sum(technical_commission), 0) AS DECIMAL(28,2)),
       CAST(coalesce(sum(accounting_premium), 0) AS DECIMAL(28,2)), CAST(coalesce(sum(accounting_commission), 0) AS DECIMAL(28,2)),
       CAST(coalesce(sum(premium_difference), 0) AS DECIMAL(28,2)), CAST(coalesce(sum(commission_difference), 0) AS DECIMAL(28,2))
FROM months m LEFT JOIN body b ON m.month = b.month GROUP BY m.month
"""

LEGACY_PREMIUM_CLOSE_SQL = f"""
WITH {S.technical_detail_cte(f"fcobro >= {S.F1} AND fcobro <= {S.F2}")},
per_raw AS (
  SELECT line,
         coalesce(CASE WHEN count(gross) = count(*) THEN sum(gross) END, 0) AS premium,
         coalesce(CASE WHEN count(commission) = count(*) THEN sum(commission) END, 0) AS commission
  FROM l GROUP BY line
),
tech_std AS (
  SELECT m.ramo_estandar AS line, coalesce(sum(premium), 0) AS tp, coalesce(sum(commission), 0) AS tc
  FROM per_raw p LEFT JOIN line_mapping m ON p.line = m.ramo_original GROUP BY m.ramo_estandar
),
names AS (
  SELECT co_cue, 'premium' AS kind, {S.premium_name('des_cue', False)} AS name
  FROM ledger_accounts WHERE {S.premium_name('des_cue', False)} IS NOT NULL
  UNION ALL
  SELECT co_cue, 'commission', {S.commission_name('des_cue', False)}
  FROM ledger_accounts
  WHERE {S.commission_name('des_cue', False)} IS NOT NULL AND {S.commission_name('des_cue', False)} NOT IN ({S.NON_LINE_COMMISSIONS})
),
per_name AS (
  SELECT n.kind, n.name,
         coalesce(CASE WHEN count(abs(e.monto_d - e.monto_h)) = count(*) THEN sum(abs(e.monto_d - e.monto_h)) END, 0) AS amount
  FROM ledger_entries e JOIN names n ON e.co_cue = n.co_cue
  WHERE {S.LEDGER_PERIOD}
  GROUP BY n.kind, n.name
),
acct_std AS (
  SELECT m.ramo_estandar AS line,
         coalesce(sum(CASE WHEN kind = 'premium' THEN amount END), 0) AS ap,
         coalesce(sum(CASE WHEN kind = 'commission' THEN amount END), 0) AS ac
  FROM per_name p JOIN line_mapping m ON p.name = m.ramo_original GROUP BY m.ramo_estandar
),
u AS (
  SELECT line, tp, tc, 0 AS ap, 0 AS ac FROM tech_std
  UNION ALL
  SELECT line, 0, 0, ap, ac FROM acct_std
),
{_REPORT_SELECT}
"""

UNMAPPED_LINE_NAMES_SQL = f"""
WITH {S.technical_detail_cte(S.DEFAULT_PERIOD)},
{S.ACCOUNT_LINES_CTE},
led AS (
  SELECT a.name, a.kind, abs(e.monto_d - e.monto_h) AS amount
  FROM ledger_entries e JOIN acc a ON e.co_cue = a.co_cue
  WHERE {S.LEDGER_PERIOD} AND a.standard_line IS NULL
)
SELECT 'policy' AS side, line AS name, CAST(coalesce(sum(gross), 0) AS DECIMAL(28,2)) AS premium,
       CAST(coalesce(sum(commission), 0) AS DECIMAL(28,2)) AS commission, count(*) AS n_rows
FROM tech WHERE standard_line IS NULL GROUP BY line
UNION ALL
SELECT 'ledger', name,
       CAST(coalesce(sum(CASE WHEN kind = 'premium' THEN amount END), 0) AS DECIMAL(28,2)),
       CAST(coalesce(sum(CASE WHEN kind = 'commission' THEN amount END), 0) AS DECIMAL(28,2)),
       count(*)
FROM led GROUP BY name
"""

MONTHLY_TECHNICAL_PREMIUMS_SQL = f"""
WITH {S.technical_detail_cte("fcobro IS NOT NULL")}
SELECT CAST(year(fcobro) AS INTEGER) AS year, CAST(month(fcobro) AS INTEGER) AS month,
       ['ene','feb','mar','abr','may','jun','jul','ago','sep','oct','nov','dic'][month(fcobro)] AS month_label,
       standard_line,
       CAST(coalesce(sum(gross), 0) AS DECIMAL(28,2)) AS premium,
       CAST(coalesce(sum(commission), 0) AS DECIMAL(28,2)) AS commission,
       count(*) AS n_receipts
FROM tech GROUP BY ALL
"""
