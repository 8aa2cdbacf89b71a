"""Closes that read landed tables: equal results, only the period's partitions, no shuffle of the coverages."""

from __future__ import annotations

import re

from closebook import jobs
from closebook.plans import close
from closebook.sinks.landed import LandedTables, land
from closebook.sources.tables import Tables


def _explained(df, capsys) -> str:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def test_close_on_landed_tables(spark, sf0001, tmp_path, capsys):
    root = str(tmp_path / "landed's")
    source = Tables(spark, sf0001)
    land(source, root, "2025-12-01", "2025-12-31")
    land(source, root, "2026-01-01", "2026-01-31")
    stored = LandedTables(spark, root)
    for period in (("2025-12-01", "2025-12-31"), ("2026-01-10", "2026-01-20")):
        for job in (jobs.month_end_premium_close, jobs.motor_by_coverage):
            assert sorted(map(str, job(spark, stored, *period).collect())) == sorted(map(str, job(spark, sf0001, *period).collect()))

    receipts = close.collected_receipts(stored.policy_receipts, "2026-01-01", "2026-01-31")
    assert {r[0].isoformat() for r in receipts.select("collection_month").distinct().collect()} == {"2026-01-01"}
    assert re.search(r"PartitionFilters: \[[^\]]*collection_month", _explained(receipts, capsys))

    # Without broadcasts, as at scale: both joins and the aggregate use the buckets.
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        keys = receipts.select("cnrecibo")
        plan = _explained(close.chosen_coverage(stored.receipt_covers, keys), capsys)
        assert "Bucketed: true" in plan and plan.count("Exchange") == 1  # that of the receipts
        assert _explained(close.chosen_coverage(source.receipt_covers, keys), capsys).count("Exchange") == 2
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
