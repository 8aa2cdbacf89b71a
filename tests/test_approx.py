"""Approximate jobs against exact answers computed by brute force on the same rows."""

from __future__ import annotations

import bisect

from pyspark.sql import types as T

from closebook import jobs, schemas
from closebook import sqlparts as S
from closebook.sources.tables import Tables
from oracle import duckdb_rows


def _rank_ok(sorted_values, v, target, n, tol=0.01):
    lo, hi = bisect.bisect_left(sorted_values, v), bisect.bisect_right(sorted_values, v)
    # Some occurrence of v sits within tol·n of the target rank.
    return lo - tol * n <= target <= hi + tol * n


def test_profile_variables_approx_within_bounds(spark, sf001):
    got = {r["column"]: r for r in jobs.profile_variables_approx(spark, sf001).collect()}
    pdf = Tables(spark, sf001).policy_receipts.toPandas()
    numeric = {f.name for f in schemas.POLICY_RECEIPTS.fields if isinstance(f.dataType, (T.IntegerType, T.DecimalType))}
    assert set(got) == numeric
    for c, r in got.items():
        vals = sorted(float(v) for v in pdf[c].dropna())
        assert r["n_null"] == int(pdf[c].isna().sum())
        exact = len(set(vals))
        assert abs(r["approx_distinct"] - exact) <= 0.05 * exact
        if vals:
            assert _rank_ok(vals, r["p50"], 0.5 * len(vals), len(vals))
            assert _rank_ok(vals, r["p90"], 0.9 * len(vals), len(vals))


def test_ledger_quantiles_within_rank_tolerance(spark, sf001):
    got = {r["co_cue"]: r for r in jobs.ledger_amount_quantiles_approx(spark, sf001).collect()}
    _, rows = duckdb_rows(sf001, "SELECT co_cue, abs(monto_d - monto_h) FROM ledger_entries WHERE monto_d - monto_h IS NOT NULL")
    by_acc: dict[str, list[float]] = {}
    for acc, amount in rows:
        by_acc.setdefault(acc, []).append(float(amount))
    assert set(got) == set(by_acc)
    for acc, vals in by_acc.items():
        vals.sort()
        r = got[acc]
        assert r["n_lines"] == len(vals)
        assert _rank_ok(vals, float(r["p50"]), 0.5 * len(vals), len(vals))
        assert _rank_ok(vals, float(r["p99"]), 0.99 * len(vals), len(vals))


def test_distinct_policies_within_five_percent(spark, sf001):
    got = {r["standard_line"]: r for r in jobs.distinct_policies_by_line_approx(spark, sf001).collect()}
    sql = f"""WITH {S.technical_detail_cte(S.DEFAULT_PERIOD)}
    SELECT standard_line, count(*), count(DISTINCT cnpoliza), count(DISTINCT ctenedor) FROM tech GROUP BY 1"""
    _, rows = duckdb_rows(sf001, sql)
    assert set(got) == {r[0] for r in rows}
    for line, n, policies, holders in rows:
        r = got[line]
        assert r["n_receipts"] == n
        assert abs(r["policies"] - policies) <= 0.05 * policies
        assert abs(r["holders"] - holders) <= 0.05 * holders
