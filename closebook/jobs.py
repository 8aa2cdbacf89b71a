"""Named jobs: each reads the input tables of a folder and returns its result.

Every function takes a Spark session and the folder holding the Parquet
tables (`<folder>/<table>.parquet`), plus the job's own parameters with
their defaults. The DataFrame-level functions they call live in
`closebook.plans` and take DataFrames, so the same logic runs over CSV or workbook inputs. In place of the folder, jobs
also take `sources.jdbc.DatabaseTables`, which reads the tables from a database.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from closebook import rules
from closebook.plans import claims, close, close_run, filing, intake, landing, ledger, motor, premiums, profiling, registry, reinsurance, reserves, results, treaties
from closebook.session import scratch_path
from closebook.sources import sheets
from closebook.sources.tables import Tables, open_tables
from closebook.streaming import ledger_stream, registry_stream


def _close_inputs(t: Tables):
    return (t.policy_receipts, t.business_lines, t.receipt_covers, t.line_mapping, t.ledger_entries, t.ledger_accounts)


# --- month-end close -------------------------------------------------------


def technical_receipt_detail(spark: SparkSession, folder: str, f1=rules.DEFAULT_F1, f2=rules.DEFAULT_F2) -> DataFrame:
    """Collected receipts of the period with raw line, chosen coverage, motor-split line and standard line."""
    t = open_tables(spark, folder)
    return close.technical_receipt_detail(t.policy_receipts, t.business_lines, t.receipt_covers, t.line_mapping, f1, f2)


def receipt_detail(spark: SparkSession, folder: str, f1=rules.DEFAULT_F1, f2=rules.DEFAULT_F2) -> DataFrame:
    """The close's receipt report: collected receipts of the period with their line name, keys trimmed."""
    t = open_tables(spark, folder)
    return close.receipt_detail(t.policy_receipts, t.business_lines, f1, f2)


def motor_by_coverage(spark: SparkSession, folder: str, f1=rules.DEFAULT_F1, f2=rules.DEFAULT_F2) -> DataFrame:
    """Motor receipts of the period split into own damage and liability by their chosen tariff coverage."""
    t = open_tables(spark, folder)
    return close.motor_by_coverage(t.policy_receipts, t.business_lines, t.receipt_covers, f1, f2)


def coverage_pick_per_receipt(spark: SparkSession, folder: str) -> DataFrame:
    """One deterministic tariff coverage per receipt (smallest trimmed code), with row and code counts."""
    return close.coverage_pick(open_tables(spark, folder).receipt_covers)


def standardize_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every policy line and premium or commission account with its standard line of business."""
    t = open_tables(spark, folder)
    return close.standardize_lines(t.business_lines, t.ledger_accounts, t.line_mapping)


def line_mapping_check(spark: SparkSession, folder: str) -> DataFrame:
    """Validation of the line dictionary: repeated rows and conflicting raw names."""
    return close.line_mapping_check(open_tables(spark, folder).line_mapping)


def technical_premiums_by_line(spark: SparkSession, folder: str, f1=rules.DEFAULT_F1, f2=rules.DEFAULT_F2) -> DataFrame:
    """Policy-system premium and commission collected in the period, per standard line."""
    return close.technical_premiums_by_line(technical_receipt_detail(spark, folder, f1, f2))


def accounting_premiums_by_line(spark: SparkSession, folder: str, f1=rules.DEFAULT_F1, f2=rules.DEFAULT_F2) -> DataFrame:
    """Ledger premium and commission posted in the period, per standard line."""
    t = open_tables(spark, folder)
    return close.accounting_premiums_by_line(t.ledger_entries, t.ledger_accounts, t.line_mapping, f1, f2)


def month_end_premium_close(spark: SparkSession, folder: str, f1=rules.DEFAULT_F1, f2=rules.DEFAULT_F2) -> DataFrame:
    """The month-end reconciliation of premium and commission per standard line, with totals."""
    return close.month_end_premium_close(*_close_inputs(open_tables(spark, folder)), f1, f2)


def month_end_close_run(spark: SparkSession, folder: str, f1=rules.DEFAULT_F1, f2=rules.DEFAULT_F2, out: str | None = None) -> DataFrame:
    """Store every report of the period under `out`; return each one's rows and control total."""
    paths = close_run.run_month_end_close(spark, folder, out or scratch_path(spark, "close"), f1, f2, with_filings=False)
    return close_run.stored_control(spark, paths["control"], f1, f2)


def premium_close_display(spark: SparkSession, folder: str, f1=rules.DEFAULT_F1, f2=rules.DEFAULT_F2) -> DataFrame:
    """The reconciliation formatted for review: currency text and a variance band per difference."""
    return close.premium_close_display(month_end_premium_close(spark, folder, f1, f2))


def reconciliation_drilldown(
    spark: SparkSession, folder: str, line: str | None = "Incendio", f1=rules.DEFAULT_F1, f2=rules.DEFAULT_F2
) -> DataFrame:
    """Receipts and journal lines behind one standard line of the reconciliation."""
    return close.reconciliation_drilldown(*_close_inputs(open_tables(spark, folder)), line, f1, f2)


def premium_close_by_month(
    spark: SparkSession, folder: str, first_month=rules.HISTORY_FIRST_MONTH, last_month=rules.HISTORY_LAST_MONTH
) -> DataFrame:
    """The reconciliation for every month of the history, in one pass."""
    return close.premium_close_by_month(*_close_inputs(open_tables(spark, folder)), first_month, last_month)


def legacy_premium_close(spark: SparkSession, folder: str, f1=rules.DEFAULT_F1, f2=rules.DEFAULT_F2) -> DataFrame:
    """The reconciliation as the previous close system computed it, for parallel runs."""
    return close.legacy_premium_close(*_close_inputs(open_tables(spark, folder)), f1, f2)


def unmapped_line_names(spark: SparkSession, folder: str, f1=rules.DEFAULT_F1, f2=rules.DEFAULT_F2) -> DataFrame:
    """Raw line names on either side that the dictionary does not map, with their premium."""
    return close.unmapped_line_names(*_close_inputs(open_tables(spark, folder)), f1, f2)


def monthly_technical_premiums(spark: SparkSession, folder: str) -> DataFrame:
    """Collected premium and commission per collection month and standard line, all history."""
    t = open_tables(spark, folder)
    return close.monthly_technical_premiums(t.policy_receipts, t.business_lines, t.receipt_covers, t.line_mapping)


# --- ledger ----------------------------------------------------------------


def ledger_detail_export(spark: SparkSession, folder: str, f1=rules.DEFAULT_F1, f2=rules.DEFAULT_F2) -> DataFrame:
    """The period's journal lines with account name, balance and receipt number (the ledger extract)."""
    t = open_tables(spark, folder)
    return ledger.ledger_detail_export(t.ledger_entries, t.ledger_accounts, f1, f2)


def ledger_premium_detail(spark: SparkSession, folder: str, f1=rules.DEFAULT_F1, f2=rules.DEFAULT_F2) -> DataFrame:
    """The period's journal lines on premium accounts, with receipt number and standard line."""
    t = open_tables(spark, folder)
    return ledger.ledger_premium_detail(t.ledger_entries, t.ledger_accounts, t.line_mapping, f1, f2)


def ledger_commission_detail(spark: SparkSession, folder: str, f1=rules.DEFAULT_F1, f2=rules.DEFAULT_F2) -> DataFrame:
    """The period's journal lines on commission accounts of insurance lines."""
    t = open_tables(spark, folder)
    return ledger.ledger_commission_detail(t.ledger_entries, t.ledger_accounts, t.line_mapping, f1, f2)


def extract_receipt_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Receipt number written in each distinct journal-line description, with line counts."""
    return ledger.extract_receipt_numbers(open_tables(spark, folder).ledger_entries)


def receipt_level_reconciliation(spark: SparkSession, folder: str, f1=rules.DEFAULT_F1, f2=rules.DEFAULT_F2) -> DataFrame:
    """Each receipt's premium in the policy system against the ledger lines that name it."""
    t = open_tables(spark, folder)
    return ledger.receipt_level_reconciliation(t.policy_receipts, t.ledger_entries, t.ledger_accounts, f1, f2)


def unmatched_ledger_receipts(spark: SparkSession, folder: str, f1=rules.DEFAULT_F1, f2=rules.DEFAULT_F2) -> DataFrame:
    """Ledger premium lines without a receipt number or naming no receipt collected in the period."""
    t = open_tables(spark, folder)
    return ledger.unmatched_ledger_receipts(t.policy_receipts, t.ledger_entries, t.ledger_accounts, f1, f2)


def account_open_close(spark: SparkSession, folder: str, d_open="2026-01-02", d_close="2026-01-30") -> DataFrame:
    """Net movement per account on an opening and a closing day."""
    t = open_tables(spark, folder)
    return ledger.account_open_close(t.ledger_entries, t.ledger_accounts, d_open, d_close)


def ledger_daily_movement(spark: SparkSession, folder: str) -> DataFrame:
    """Daily debit, credit and net per account, with a running net."""
    return ledger.ledger_daily_movement(open_tables(spark, folder).ledger_entries)


# --- reinsurance and reserves ----------------------------------------------


def quota_share_cession(spark: SparkSession, folder: str, f1=rules.DEFAULT_F1, f2=rules.DEFAULT_F2, rates: dict | None = None) -> DataFrame:
    """Treaty rate, ceded and retained premium per collected receipt; `rates` by standard line replace the treaty's."""
    return reinsurance.quota_share_cession(technical_receipt_detail(spark, folder, f1, f2), rates)


def reinsurance_bordereau(spark: SparkSession, folder: str, f1=rules.DEFAULT_F1, f2=rules.DEFAULT_F2) -> DataFrame:
    """Gross, recorded ceded and computed ceded premium per standard line, with totals."""
    return reinsurance.reinsurance_bordereau(technical_receipt_detail(spark, folder, f1, f2))


def bordereau_by_month(spark: SparkSession, folder: str, first_month=None, last_month=None) -> DataFrame:
    """Gross, recorded and computed ceded premium per month and standard line, over all months of the data."""
    t = open_tables(spark, folder)
    return reinsurance.bordereau_history(t.policy_receipts, t.business_lines, t.receipt_covers, t.line_mapping, first_month, last_month)


def cession_variance_by_receipt(spark: SparkSession, folder: str, f1=rules.DEFAULT_F1, f2=rules.DEFAULT_F2) -> DataFrame:
    """Recorded against computed cession per receipt, banded at one cent."""
    return reinsurance.cession_variance_by_receipt(technical_receipt_detail(spark, folder, f1, f2))


def unearned_premium_reserve(spark: SparkSession, folder: str, f1=rules.DEFAULT_F1, f2=rules.DEFAULT_F2, valuation=None) -> DataFrame:
    """Daily pro-rata unearned-premium reserve per collected receipt at the valuation date."""
    cessions = reinsurance.cession_detail(technical_receipt_detail(spark, folder, f1, f2))
    return reserves.unearned_premium_reserve(cessions, valuation, f2)


def unearned_premium_by_line(spark: SparkSession, folder: str, f1=rules.DEFAULT_F1, f2=rules.DEFAULT_F2, valuation=None) -> DataFrame:
    """The unearned-premium reserve report per standard line, with totals."""
    return reserves.unearned_premium_by_line(unearned_premium_reserve(spark, folder, f1, f2, valuation))


def reserve_by_month_end(
    spark: SparkSession, folder: str, first_month=rules.HISTORY_FIRST_MONTH, last_month=rules.HISTORY_LAST_MONTH
) -> DataFrame:
    """Premium and reserve per standard line for every month, each valued at its last day."""
    t = open_tables(spark, folder)
    return reserves.reserve_by_month_end(t.policy_receipts, t.business_lines, t.receipt_covers, t.line_mapping, first_month, last_month)


# --- regulatory filing -----------------------------------------------------


def normalize_trial_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Uploaded sheet rows with amounts read leniently, absolute values and the computed balance."""
    return filing.normalize_trial_balance(open_tables(spark, folder).trial_balance_rows)


def reportable_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Sheet rows on the regulator's account list that have an opening balance."""
    t = open_tables(spark, folder)
    return filing.reportable_accounts(t.trial_balance_rows, t.filing_keys)


def period_result(spark: SparkSession, folder: str) -> DataFrame:
    """Income, expense and the period result of every sheet."""
    t = open_tables(spark, folder)
    return filing.period_result(t.trial_balance_rows, t.filing_keys)


def closing_entries(spark: SparkSession, folder: str) -> DataFrame:
    """The two balancing closing entries of every sheet."""
    t = open_tables(spark, folder)
    return filing.closing_entries(t.trial_balance_rows, t.filing_keys)


def regulatory_filing_run(spark: SparkSession, folder: str) -> DataFrame:
    """The regulator's filing of every sheet: reportable rows in list order, then the closing rows."""
    t = open_tables(spark, folder)
    return filing.regulatory_filing_run(t.trial_balance_rows, t.filing_keys)


def account_class_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Signed class totals of every filing (assets, liabilities and equity, expense, income)."""
    return filing.account_class_totals(regulatory_filing_run(spark, folder))


def balance_control(spark: SparkSession, folder: str) -> DataFrame:
    """The control table of every filing: balance-sheet and result differences."""
    return filing.balance_control(account_class_totals(spark, folder))


def filings_all_entities_control(spark: SparkSession, folder: str) -> DataFrame:
    """One control line per sheet: rows read, dropped and reported, result and control."""
    t = open_tables(spark, folder)
    return filing.filings_all_entities_control(t.trial_balance_rows, t.filing_keys)


def filing_page(spark: SparkSession, folder: str, page: int = 1) -> DataFrame:
    """One ten-row page of every filing."""
    return filing.filing_page(regulatory_filing_run(spark, folder), page)


# --- document registry -----------------------------------------------------


def registry_set_status(spark: SparkSession, folder: str) -> DataFrame:
    """The registry with each document's latest state from the change feed."""
    t = open_tables(spark, folder)
    return registry.registry_set_status(t.product_documents, t.document_changes)


def registry_delete(spark: SparkSession, folder: str) -> DataFrame:
    """The registry without documents the change feed deletes."""
    t = open_tables(spark, folder)
    return registry.registry_delete(t.product_documents, t.document_changes)


def registry_append(spark: SparkSession, folder: str) -> DataFrame:
    """The registry with a batch of uploads registered under new ids."""
    t = open_tables(spark, folder)
    return registry.registry_append(t.product_documents, t.document_uploads)


def registry_snapshot_apply(spark: SparkSession, folder: str) -> DataFrame:
    """The next registry snapshot from the current one, the uploads and the change feed."""
    t = open_tables(spark, folder)
    return registry.next_snapshot(t.product_documents, t.document_uploads, t.document_changes)


def registry_search(spark: SparkSession, folder: str, term: str = "rcv") -> DataFrame:
    """Registry documents whose visible fields contain a term, ignoring case."""
    return registry.registry_search(open_tables(spark, folder).product_documents, term)


def registry_row_count(spark: SparkSession, folder: str) -> DataFrame:
    """Registry documents per approval state."""
    return registry.registry_row_count(open_tables(spark, folder).product_documents)


def registry_as_of(spark: SparkSession, folder: str, t="2026-02-01 00:00:00") -> DataFrame:
    """The registry as it stood at a past moment."""
    tb = open_tables(spark, folder)
    return registry.registry_as_of(tb.product_documents, tb.document_changes, t)


def overdue_documents(spark: SparkSession, folder: str, as_of="2026-03-31") -> DataFrame:
    """Documents past their deadline and not approved, with days overdue."""
    t = open_tables(spark, folder)
    return registry.overdue_documents(t.product_documents, t.document_changes, as_of)


def workflow_stage(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's node on the approval workflow diagram."""
    return registry.workflow_stage(open_tables(spark, folder).product_documents)


def workflow_transition_check(spark: SparkSession, folder: str) -> DataFrame:
    """Every logged state change checked against the workflow graph."""
    return registry.workflow_transition_check(open_tables(spark, folder).document_changes)


def workflow_reachability(spark: SparkSession, folder: str) -> DataFrame:
    """States reachable from each state over observed transitions, with the fewest steps."""
    return registry.workflow_reachability(open_tables(spark, folder).document_changes)


def document_state_durations(spark: SparkSession, folder: str) -> DataFrame:
    """How long each document stayed in each state."""
    return registry.document_state_durations(open_tables(spark, folder).document_changes)


def attachment_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Uploaded files with stored name, size, SHA-256 and an empty-file flag."""
    return registry.attachment_table(open_tables(spark, folder).document_uploads)


def attachment_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Each registered document's stored file, if any."""
    t = open_tables(spark, folder)
    appended = registry.registry_append(t.product_documents, t.document_uploads)
    return registry.attachment_lookup(appended, registry.attachment_table(t.document_uploads))


# --- motor classifications and coverage lookups ----------------------------


def policy_coverage_lookup(spark: SparkSession, folder: str, year: int = 2026, month: int = 1) -> DataFrame:
    """One described policy coverage per receipt for a policy year and month."""
    return motor.policy_coverage_lookup(open_tables(spark, folder).policy_covers, year, month)


def first_cover_per_policy(spark: SparkSession, folder: str) -> DataFrame:
    """Each policy's first coverage row in source order."""
    return motor.first_cover_per_policy(open_tables(spark, folder).policy_covers)


def motor_by_policy(
    spark: SparkSession, folder: str, f1=rules.DEFAULT_F1, f2=rules.DEFAULT_F2, year: int = 2026, month: int = 1
) -> DataFrame:
    """Motor receipts classified by their policy's first coverage row."""
    t = open_tables(spark, folder)
    return motor.motor_by_policy(t.policy_receipts, t.business_lines, t.policy_covers, f1, f2, year, month)


def motor_by_plan(spark: SparkSession, folder: str, f1=rules.DEFAULT_F1, f2=rules.DEFAULT_F2) -> DataFrame:
    """Receipts of the basic liability plans, motor rows as liability."""
    t = open_tables(spark, folder)
    return motor.motor_by_plan(t.policy_receipts, t.business_lines, f1, f2)


# --- landing ---------------------------------------------------------------


def receipts_landing(spark: SparkSession, folder: str, f1=rules.DEFAULT_F1, f2=rules.DEFAULT_F2) -> DataFrame:
    """The period's receipt extract typed, trimmed and flagged for quarantine."""
    return landing.receipts_landing(open_tables(spark, folder).policy_receipts, f1, f2)


def ledger_landing(spark: SparkSession, folder: str, f1=rules.DEFAULT_F1, f2=rules.DEFAULT_F2) -> DataFrame:
    """The period's journal lines typed, with unknown accounts and late registrations flagged."""
    t = open_tables(spark, folder)
    return landing.ledger_landing(t.ledger_entries, t.ledger_accounts, f1, f2)


# --- profiling -------------------------------------------------------------


def profile_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Size, null cells, repeated rows and column types of the receipt extract."""
    return profiling.profile_overview(open_tables(spark, folder).policy_receipts)


def profile_variables(spark: SparkSession, folder: str) -> DataFrame:
    """Per-column statistics of the receipt extract."""
    return profiling.profile_variables(open_tables(spark, folder).policy_receipts)


def profile_missing(spark: SparkSession, folder: str, bins: int = 10) -> DataFrame:
    """Null share per column in ten row bands of the receipt extract."""
    return profiling.profile_missing(open_tables(spark, folder).policy_receipts, "cnrecibo", bins)


def profile_variables_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate per-column statistics of the numeric receipt columns, for very large extracts."""
    return profiling.profile_variables_approx(open_tables(spark, folder).policy_receipts)


def ledger_amount_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 99th percentile of journal-line amounts per account."""
    return profiling.ledger_amount_quantiles_approx(open_tables(spark, folder).ledger_entries)


def distinct_policies_by_line_approx(spark: SparkSession, folder: str, f1=rules.DEFAULT_F1, f2=rules.DEFAULT_F2) -> DataFrame:
    """Approximate distinct policies and policyholders per standard line in the period."""
    t = open_tables(spark, folder)
    detail = close.technical_receipt_detail(
        t.policy_receipts, t.business_lines, t.receipt_covers, t.line_mapping, f1, f2, extra=("ctenedor",)
    )
    return profiling.distinct_policies_by_line_approx(detail)


# --- streams and file sources ----------------------------------------------


def ledger_premium_stream(spark: SparkSession, folder: str, files_per_trigger: int = 1) -> DataFrame:
    """Run the ledger stream over the folder's journal-line files to completion; return its result."""
    t = open_tables(spark, folder)
    root = scratch_path(spark, "ledger-premium-stream")
    q = ledger_stream.start_ledger_premium_stream(
        spark, folder, t.ledger_accounts, t.line_mapping, f"{root}/checkpoint", f"{root}/output",
        path_glob="ledger_entries*.parquet", files_per_trigger=files_per_trigger,
    )
    q.awaitTermination()
    return ledger_stream.latest_batch(spark, f"{root}/output")


def registry_refresh_stream(spark: SparkSession, folder: str, files_per_trigger: int = 1) -> DataFrame:
    """Run the registry refresh over the folder's change-feed files to completion; return the snapshot."""
    t = open_tables(spark, folder)
    root = scratch_path(spark, "registry-refresh")
    q = registry_stream.start_registry_refresh(
        spark, t.product_documents, folder, f"{root}/checkpoint", f"{root}/output",
        path_glob="document_changes*.parquet", files_per_trigger=files_per_trigger,
    )
    q.awaitTermination()
    return ledger_stream.latest_batch(spark, f"{root}/output")


def csv_trial_balance_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Trial-balance sheets delivered as `.csv` files in `folder`, as raw text rows."""
    return sheets.read_csv_sheets(spark, folder).drop("source_file")


def trial_balance_intake(spark: SparkSession, folder: str) -> DataFrame:
    """One row per uploaded `.csv` sheet in `folder`: accepted or not, the columns it lacks, and its row counts."""
    return intake.intake_control(sheets.read_uploaded_sheets(spark, folder))


def workbook_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Trial-balance workbooks (`.xlsx`) in `folder`, first sheet, as raw text rows."""
    return sheets.read_workbooks(spark, folder)


# --- claims, refunds and coverages ------------------------------------------


def claims_reserve_by_line(spark: SparkSession, folder: str, valuation=rules.DEFAULT_F2) -> DataFrame:
    """Outstanding-claims reserve per standard line at a close date, with totals."""
    t = open_tables(spark, folder)
    return claims.claims_reserve_by_line(t.claims, t.business_lines, t.line_mapping, valuation)


def loss_ratio_by_line(spark: SparkSession, folder: str, f1=rules.DEFAULT_F1, f2=rules.DEFAULT_F2) -> DataFrame:
    """Technical result of the period per standard line: earned premium, cost of claims and their ratio."""
    t = open_tables(spark, folder)
    return results.loss_ratio_by_line(t.policy_receipts, t.business_lines, t.receipt_covers, t.line_mapping, t.claims, f1, f2)


def ibnr_reserve_by_line(spark: SparkSession, folder: str, valuation=rules.DEFAULT_F2) -> DataFrame:
    """Reserve for claims incurred but not yet reported, per standard line and month of occurrence."""
    t = open_tables(spark, folder)
    return results.ibnr_reserve_by_line(t.claims, t.business_lines, t.line_mapping, valuation)


def reinsurer_accounts(spark: SparkSession, folder: str, f1=rules.DEFAULT_F1, f2=rules.DEFAULT_F2) -> DataFrame:
    """Account with each reinsurer per line: premium ceded, claims recovered and the balance due."""
    t = open_tables(spark, folder)
    detail = technical_receipt_detail(spark, folder, f1, f2)
    return claims.reinsurer_accounts(detail, t.claims, t.business_lines, t.line_mapping, t.treaty_rates, f1, f2)


def premium_refunds_by_line(spark: SparkSession, folder: str, f1=rules.DEFAULT_F1, f2=rules.DEFAULT_F2) -> DataFrame:
    """Premium refunded through credit notes per standard line, netted against collected premium."""
    return premiums.premium_refunds_by_line(technical_receipt_detail(spark, folder, f1, f2))


def premium_by_coverage(spark: SparkSession, folder: str, f1=rules.DEFAULT_F1, f2=rules.DEFAULT_F2) -> DataFrame:
    """Premium collected per tariff coverage, with codes that the coverage master lacks."""
    t = open_tables(spark, folder)
    return premiums.premium_by_coverage(t.policy_receipts, t.receipt_covers, t.coverages, f1, f2)


def close_restatement_by_line(spark: SparkSession, folder: str, f1=rules.DEFAULT_F1, f2=rules.DEFAULT_F2, reported=premiums.DEFAULT_REPORTED) -> DataFrame:
    """How journal lines registered after the close was reported changed its ledger figures, per line."""
    t = open_tables(spark, folder)
    return premiums.close_restatement_by_line(t.ledger_entries, t.ledger_accounts, t.line_mapping, f1, f2, reported)


def treaty_registry_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """The registry of reinsurance contracts, from its feed of new contracts, states and deletions."""
    return treaties.treaty_registry_snapshot(open_tables(spark, folder).treaty_changes)
