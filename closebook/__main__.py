"""Run one job from the command line.

    python -m closebook month_end_premium_close /data/close --f1 2026-01-01 --f2 2026-01-31 --out /data/reports/close
    python -m closebook regulatory_filing_run /data/close --filings /data/filings
    python -m closebook close_run /data/close --f1 2026-01-01 --f2 2026-01-31 --out /data/reports
    python -m closebook land /data/close --f1 2026-01-01 --f2 2026-01-31 --out /data/landed
    python -m closebook month_end_premium_close /data/landed --landed --f1 2026-01-01 --f2 2026-01-31
    python -m closebook update_registry /data/close --out /data/registry
    python -m closebook update_treaties /data/close --out /data/treaties
    python -m closebook intake /data/uploads --out /data/sheets

Without `--out` the first rows are printed. `--out` stores the result as
Parquet (overwriting that folder); `--filings` writes the regulator's files.
`close_run` stores every close report of the period under `--out`. `land` stores
the period's receipts, quarantined receipts and journal lines there, with the tables that a
close joins to them; jobs read that folder with `--landed`. And
`update_registry` the next version of the document registry, and `update_treaties` that of the
registry of reinsurance contracts. `intake` stores
uploaded trial-balance sheets, incomplete ones apart. A history by month replaces
only the months that it holds, and the filings come with a table of the cells that
could not be read. Instead of a folder, jobs take the `jdbc:` URL of a database;
`--properties` names a JSON file with its user, password and driver.
"""

from __future__ import annotations

import argparse
import inspect
import json
import os

from closebook import jobs, rules
from closebook.plans import filing, intake
from closebook.plans.close_run import run_month_end_close
from closebook.session import build_session
from closebook.sinks import files, landed
from closebook.sinks.registry_store import RegistryStore
from closebook.sinks.treaty_store import TreatyStore
from closebook.sources import sheets
from closebook.sources.jdbc import DatabaseTables
from closebook.sources.tables import open_tables


# Commands that store several tables.
COMMANDS = ("close_run", "land", "update_registry", "update_treaties", "intake")


def _job_names() -> list[str]:
    return sorted(n for n, f in vars(jobs).items() if inspect.isfunction(f) and not n.startswith("_") and f.__module__ == jobs.__name__)


def land(spark, folder: str, out: str, f1=rules.DEFAULT_F1, f2=rules.DEFAULT_F2) -> None:
    """Store the period's receipts and journal lines, and what a close joins to them, under `out`."""
    landed.land(open_tables(spark, folder), out, f1, f2)


def update_registry(spark, folder: str, out: str) -> int:
    """Apply the folder's uploads and changes to the registry stored under `out`; return the new version."""
    t = open_tables(spark, folder)
    return RegistryStore(spark, out).apply(t.document_uploads, t.document_changes, initial=t.product_documents)


def main(argv: list[str] | None = None) -> None:
    """Parse the command line, run the job and print or store its result."""
    parser = argparse.ArgumentParser(prog="closebook", description="Run a close job over a folder of Parquet tables.")
    parser.add_argument("job", choices=[*COMMANDS, *_job_names()])
    parser.add_argument("folder", help="folder holding <table>.parquet inputs, or a jdbc: URL")
    parser.add_argument("--properties", help="JSON file with the database's connection properties")
    parser.add_argument("--landed", action="store_true", help="the folder was stored by `land`; read only the period's partitions")
    parser.add_argument("--f1", help="first day of the close period (yyyy-mm-dd)")
    parser.add_argument("--f2", help="last day of the close period (yyyy-mm-dd)")
    parser.add_argument("--out", help="store the result here as Parquet")
    parser.add_argument("--filings", help="write one file per sheet here (regulatory_filing_run only)")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default: the cluster's")
    parser.add_argument("--rows", type=int, default=20, help="rows to print when not storing")
    args = parser.parse_args(argv)

    spark = build_session(args.master)
    period = {k: v for k, v in (("f1", args.f1), ("f2", args.f2)) if v}
    if args.job in COMMANDS and not args.out:
        parser.error(f"{args.job} needs --out")
    source = args.folder
    if source.startswith("jdbc:"):
        properties = {}
        if args.properties:
            with open(args.properties, encoding="utf-8") as f:
                properties = json.load(f)
        source = DatabaseTables(spark, source, properties)
    if args.landed:
        source = landed.LandedTables(spark, source)
    if args.job == "intake":
        intake.store_intake(sheets.read_uploaded_sheets(spark, source), args.out).show(args.rows, truncate=False)
        return
    if args.job == "land":
        land(spark, source, args.out, **period)
        return
    if args.job == "update_registry":
        print(f"version {update_registry(spark, source, args.out)}")
        return
    if args.job == "update_treaties":
        print(f"version {TreatyStore(spark, args.out).apply(open_tables(spark, source).treaty_changes)}")
        return
    if args.job == "close_run":
        for name, path in run_month_end_close(spark, source, args.out, **period).items():
            print(f"{name}\t{path}")
        return
    fn = getattr(jobs, args.job)
    kwargs = {k: v for k, v in (("f1", args.f1), ("f2", args.f2)) if v and k in inspect.signature(fn).parameters}
    result = fn(spark, source, **kwargs)
    if args.filings:
        for path in files.write_filings(result, args.filings):
            print(path)
        unread = filing.trial_balance_quarantine(open_tables(spark, source).trial_balance_rows)
        unread.write.mode("overwrite").parquet(os.path.join(args.filings, "quarantine"))
    elif args.out and "f1" in inspect.signature(fn).parameters:
        first, last = (kwargs.get(k, inspect.signature(fn).parameters[k].default) for k in ("f1", "f2"))
        files.write_period_report(result, args.out, first, last)  # other periods stay
    elif args.out and "month" in result.columns:
        files.write_monthly_history(result, args.out)
    elif args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
