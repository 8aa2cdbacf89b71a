"""Every job against the DuckDB statement of its result, on sf0.01 and on the odd-rows copy."""

from __future__ import annotations

import pytest

import oracle
from closebook import jobs
from closebook.operators.dictionary import ConflictingDictionaryError, mapping_check
from closebook.plans import claims, close, close_run, filing, landing, ledger, motor, premiums, profiling, registry, reinsurance, reserves, results, treaties
from closebook.sources.tables import Tables
from closebook.streaming import ledger_stream, registry_stream

PAIRS = [
    (jobs.technical_receipt_detail, close.TECHNICAL_RECEIPT_DETAIL_SQL),
    (jobs.receipt_detail, close.RECEIPT_DETAIL_SQL),
    (jobs.motor_by_coverage, close.MOTOR_BY_COVERAGE_SQL),
    (jobs.coverage_pick_per_receipt, close.COVERAGE_PICK_SQL),
    (jobs.standardize_lines, close.STANDARDIZE_LINES_SQL),
    (jobs.line_mapping_check, close.LINE_MAPPING_CHECK_SQL),
    (jobs.technical_premiums_by_line, close.TECHNICAL_PREMIUMS_BY_LINE_SQL),
    (jobs.accounting_premiums_by_line, close.ACCOUNTING_PREMIUMS_BY_LINE_SQL),
    (jobs.month_end_premium_close, close.MONTH_END_PREMIUM_CLOSE_SQL),
    (jobs.month_end_close_run, close_run.MONTH_END_CLOSE_RUN_SQL),
    (jobs.premium_close_display, close.PREMIUM_CLOSE_DISPLAY_SQL),
    (jobs.reconciliation_drilldown, close.RECONCILIATION_DRILLDOWN_SQL),
    (jobs.premium_close_by_month, close.PREMIUM_CLOSE_BY_MONTH_SQL),
    (jobs.legacy_premium_close, close.LEGACY_PREMIUM_CLOSE_SQL),
    (jobs.unmapped_line_names, close.UNMAPPED_LINE_NAMES_SQL),
    (jobs.monthly_technical_premiums, close.MONTHLY_TECHNICAL_PREMIUMS_SQL),
    (jobs.ledger_detail_export, ledger.LEDGER_DETAIL_EXPORT_SQL),
    (jobs.ledger_premium_detail, ledger.LEDGER_PREMIUM_DETAIL_SQL),
    (jobs.ledger_commission_detail, ledger.LEDGER_COMMISSION_DETAIL_SQL),
    (jobs.extract_receipt_numbers, ledger.EXTRACT_RECEIPT_NUMBERS_SQL),
    (jobs.receipt_level_reconciliation, ledger.RECEIPT_LEVEL_RECONCILIATION_SQL),
    (jobs.unmatched_ledger_receipts, ledger.UNMATCHED_LEDGER_RECEIPTS_SQL),
    (jobs.account_open_close, ledger.ACCOUNT_OPEN_CLOSE_SQL),
    (jobs.ledger_daily_movement, ledger.LEDGER_DAILY_MOVEMENT_SQL),
    (jobs.ledger_premium_stream, ledger_stream.LEDGER_PREMIUM_STREAM_SQL),
    (jobs.receipts_landing, landing.RECEIPTS_LANDING_SQL),
    (jobs.ledger_landing, landing.LEDGER_LANDING_SQL),
    (jobs.quota_share_cession, reinsurance.QUOTA_SHARE_CESSION_SQL),
    (jobs.reinsurance_bordereau, reinsurance.REINSURANCE_BORDEREAU_SQL),
    (jobs.bordereau_by_month, reinsurance.BORDEREAU_BY_MONTH_SQL),
    (jobs.cession_variance_by_receipt, reinsurance.CESSION_VARIANCE_BY_RECEIPT_SQL),
    (jobs.unearned_premium_reserve, reserves.UNEARNED_PREMIUM_RESERVE_SQL),
    (jobs.unearned_premium_by_line, reserves.UNEARNED_PREMIUM_BY_LINE_SQL),
    (jobs.reserve_by_month_end, reserves.RESERVE_BY_MONTH_END_SQL),
    (jobs.policy_coverage_lookup, motor.POLICY_COVERAGE_LOOKUP_SQL),
    (jobs.first_cover_per_policy, motor.FIRST_COVER_PER_POLICY_SQL),
    (jobs.motor_by_policy, motor.MOTOR_BY_POLICY_SQL),
    (jobs.motor_by_plan, motor.MOTOR_BY_PLAN_SQL),
    (jobs.normalize_trial_balance, filing.NORMALIZE_TRIAL_BALANCE_SQL),
    (jobs.reportable_accounts, filing.REPORTABLE_ACCOUNTS_SQL),
    (jobs.period_result, filing.PERIOD_RESULT_SQL),
    (jobs.closing_entries, filing.CLOSING_ENTRIES_SQL),
    (jobs.regulatory_filing_run, filing.REGULATORY_FILING_RUN_SQL),
    (jobs.account_class_totals, filing.ACCOUNT_CLASS_TOTALS_SQL),
    (jobs.balance_control, filing.BALANCE_CONTROL_SQL),
    (jobs.filings_all_entities_control, filing.FILINGS_ALL_ENTITIES_CONTROL_SQL),
    (jobs.filing_page, filing.FILING_PAGE_SQL),
    (jobs.profile_overview, profiling.PROFILE_OVERVIEW_SQL),
    (jobs.profile_variables, profiling.PROFILE_VARIABLES_SQL),
    (jobs.profile_missing, profiling.PROFILE_MISSING_SQL),
    (jobs.registry_set_status, registry.REGISTRY_SET_STATUS_SQL),
    (jobs.registry_delete, registry.REGISTRY_DELETE_SQL),
    (jobs.registry_append, registry.REGISTRY_APPEND_SQL),
    (jobs.registry_snapshot_apply, registry.REGISTRY_SNAPSHOT_APPLY_SQL),
    (jobs.registry_refresh_stream, registry_stream.REGISTRY_REFRESH_STREAM_SQL),
    (jobs.registry_search, registry.REGISTRY_SEARCH_SQL),
    (jobs.registry_row_count, registry.REGISTRY_ROW_COUNT_SQL),
    (jobs.registry_as_of, registry.REGISTRY_AS_OF_SQL),
    (jobs.overdue_documents, registry.OVERDUE_DOCUMENTS_SQL),
    (jobs.attachment_ingest, registry.ATTACHMENT_INGEST_SQL),
    (jobs.attachment_lookup, registry.ATTACHMENT_LOOKUP_SQL),
    (jobs.workflow_stage, registry.WORKFLOW_STAGE_SQL),
    (jobs.workflow_transition_check, registry.WORKFLOW_TRANSITION_CHECK_SQL),
    (jobs.workflow_reachability, registry.WORKFLOW_REACHABILITY_SQL),
    (jobs.document_state_durations, registry.DOCUMENT_STATE_DURATIONS_SQL),
    (jobs.claims_reserve_by_line, claims.CLAIMS_RESERVE_BY_LINE_SQL),
    (jobs.reinsurer_accounts, claims.REINSURER_ACCOUNTS_SQL),
    (jobs.loss_ratio_by_line, results.LOSS_RATIO_BY_LINE_SQL),
    (jobs.ibnr_reserve_by_line, results.IBNR_RESERVE_BY_LINE_SQL),
    (jobs.premium_refunds_by_line, premiums.PREMIUM_REFUNDS_BY_LINE_SQL),
    (jobs.premium_by_coverage, premiums.PREMIUM_BY_COVERAGE_SQL),
    (jobs.close_restatement_by_line, premiums.CLOSE_RESTATEMENT_BY_LINE_SQL),
    (jobs.treaty_registry_snapshot, treaties.TREATY_REGISTRY_SNAPSHOT_SQL),
]

IDS = [fn.__name__ for fn, _ in PAIRS]


@pytest.mark.parametrize("job,sql", PAIRS, ids=IDS)
def test_matches_expected_sql_sf001(spark, sf001, job, sql):
    oracle.compare(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", PAIRS, ids=IDS)
def test_matches_expected_sql_on_odd_rows(spark, odd, job, sql):
    try:
        df = job(spark, odd)
    except ConflictingDictionaryError:
        conflicts = mapping_check(Tables(spark, odd).line_mapping).where("conflicting").count()
        assert conflicts > 0
        return
    oracle.compare(df, odd, sql)
