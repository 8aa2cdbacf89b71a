"""Physical-plan checks: filters reach the scan, dimensions are broadcast, no Python in the hot path."""

from __future__ import annotations

import contextlib
import io

from closebook import jobs


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_close_pushes_period_filters_and_broadcasts_dimensions(spark, sf001):
    plan = _plan(jobs.month_end_premium_close(spark, sf001))
    assert "PushedFilters: [IsNotNull(fcobro), GreaterThanOrEqual(fcobro,2026-01-01T00:00), LessThan(fcobro,2026-02-01T00:00)" in plan
    assert "GreaterThanOrEqual(fec_emis,2026-01-01T00:00), LessThan(fec_emis,2026-02-01T00:00)" in plan
    assert "BroadcastHashJoin" in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_scans_read_only_needed_columns(spark, sf001):
    plan = _plan(jobs.accounting_premiums_by_line(spark, sf001))
    assert "ReadSchema: struct<co_cue:string,fec_emis:timestamp_ntz,monto_d:decimal(18,2),monto_h:decimal(18,2)>" in plan


def test_first_rows_use_partial_aggregation_not_windows(spark, sf001):
    plan = _plan(jobs.motor_by_policy(spark, sf001))
    assert "Window" not in plan
    assert "min_by" in plan


def test_filing_runs_without_python_or_driver_round_trips(spark, sf001):
    plan = _plan(jobs.filings_all_entities_control(spark, sf001))
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan


def test_change_feed_never_windows_by_document(spark, sf001):
    plan = _plan(jobs.workflow_transition_check(spark, sf001))
    assert "windowspecdefinition(id" not in plan
    assert "_pid" in plan


def test_a_text_column_is_profiled_in_several_partitions(spark):
    from closebook.operators.relational import range_tagged

    # The counts of one text column: no numbers, so only the values can spread them.
    counts = spark.range(2000).selectExpr("'a' AS column", "CAST(NULL AS double) AS num", "CAST(id AS string) AS value")
    assert range_tagged(counts, ["column", "num", "value"], 4).select("_pid").distinct().count() == 4
