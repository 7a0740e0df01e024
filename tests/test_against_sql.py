"""Compare SQL-expressible queries with DuckDB, on sample data and on edge-case data split into small tasks."""

import pytest

from arqueo.plans.atm import duckdb_sql as atm_sql
from arqueo.plans.atm import queries as atm
from arqueo.plans.balances import duckdb_sql as balances_sql
from arqueo.plans.balances import queries as balances
from arqueo.plans.clients import duckdb_sql as clients_sql
from arqueo.plans.clients import queries as clients
from arqueo.plans.deliveries import duckdb_sql as deliveries_sql
from arqueo.plans.deliveries import queries as deliveries
from arqueo.plans.insights import duckdb_sql as insights_sql
from arqueo.plans.insights import queries as insights
from arqueo.plans.ledger import queries as ledger
from arqueo.plans.messages import duckdb_sql as messages_sql
from arqueo.plans.messages import queries as messages
from arqueo.plans.migration import duckdb_sql as migration_sql
from arqueo.plans.migration import queries as migration
from arqueo.plans.serving import duckdb_sql as serving_sql
from arqueo.plans.serving import queries as serving
from arqueo.streaming import duckdb_sql as streaming_sql
from arqueo.streaming import queries as streaming
from tests.compare import assert_matches_sql

REFERENCE_SQL_BY_QUERY = {
    migration.daily_transactions_job: migration_sql.DAILY_SUMMARY_SQL,
    migration.monthly_interest_job: migration_sql.RELOADED_ACCOUNTS_SQL,
    migration.annual_statements_job: migration_sql.STATEMENTS_SQL,
    migration.migration_run_all: migration_sql.CONTROL_TOTALS_SQL,
    migration.migration_restart: migration_sql.RESTARTED_STEPS_SQL,
    migration.migration_run_metrics: migration_sql.RUN_METRICS_SQL,
    migration.transactions_validated: migration_sql.TRANSACTIONS_SQL,
    migration.interest_calculated: migration_sql.INTEREST_SQL,
    migration.movements_validated: migration_sql.MOVEMENTS_SQL,
    migration.interest_duplicates: migration_sql.DUPLICATES_SQL,
    migration.reject_log: migration_sql.REJECT_LOG_SQL,
    migration.reject_tally: migration_sql.REJECT_COUNTS_SQL,
    migration.legacy_date_profile: migration_sql.DATE_PROFILE_SQL,
    migration.legacy_amount_profile: migration_sql.AMOUNT_PROFILE_SQL,
    migration.type_normalisation_audit: migration_sql.TYPE_SPELLINGS_SQL,
    migration.status_tally: migration_sql.STATUS_SHARES_SQL,
    migration.interest_rate_audit: migration_sql.RATE_AUDIT_SQL,
    migration.account_holder_conflicts: migration_sql.HOLDER_CONFLICTS_SQL,
    migration.account_reload_diff: migration_sql.RELOAD_DIFF_SQL,
    migration.unknown_account_references: migration_sql.UNKNOWN_ACCOUNTS_SQL,
    deliveries.delivery_lines_parsed: deliveries_sql.SPLIT_LINES_SQL,
    deliveries.delivery_ingest_job: deliveries_sql.FILE_VERDICTS_SQL,
    deliveries.transactions_delivery_upsert: deliveries_sql.MERGED_TRANSACTIONS_SQL,
    deliveries.daily_summary_refresh: deliveries_sql.CHANGED_DAYS_SQL,
    deliveries.annual_statements_refresh: deliveries_sql.CHANGED_STATEMENTS_SQL,
    deliveries.interest_delivery_merge: deliveries_sql.MERGED_INTEREST_SQL,
    clients.rut_validation: clients_sql.RUT_VERDICTS_SQL,
    clients.client_request_screening: clients_sql.FIELD_FAULTS_SQL,
    clients.client_registration_job: clients_sql.REGISTRATIONS_SQL,
    clients.client_profile_history: clients_sql.PROFILE_VERSIONS_SQL,
    balances.movement_running_balance: balances_sql.RUNNING_BALANCE_SQL,
    balances.account_daily_balances: balances_sql.DAILY_BALANCES_SQL,
    balances.stored_balance_audit: balances_sql.BALANCE_JUMPS_SQL,
    balances.biller_settlement: balances_sql.BILLER_TOTALS_SQL,
    balances.account_rebuild_with_replay: balances_sql.REPLAYED_ACCOUNTS_SQL,
    balances.interest_compound_projection: balances_sql.COMPOUND_INTEREST_SQL,
    serving.account_list_pages: serving_sql.ACCOUNT_PAGES_SQL,
    serving.atm_balance_view: serving_sql.CASH_AVAILABLE_SQL,
    serving.client_accounts: serving_sql.CLIENT_POSITIONS_SQL,
    serving.client_account_pages: serving_sql.HOLDING_PAGES_SQL,
    serving.client_name_search: serving_sql.NAME_MATCHES_SQL,
    serving.movement_pages: serving_sql.MOVEMENT_PAGES_SQL,
    serving.latest_movements: serving_sql.LATEST_MOVEMENTS_SQL,
    serving.annual_statement_history: serving_sql.STATEMENT_HISTORY_SQL,
    serving.interest_pages: serving_sql.INTEREST_PAGES_SQL,
    serving.account_interest_summary: serving_sql.INTEREST_SUMMARY_SQL,
    serving.daily_summary_range: serving_sql.SUMMARY_PAGES_SQL,
    serving.account_payment_history: serving_sql.PAYMENT_HISTORY_SQL,
    serving.web_dashboard_export: serving_sql.DASHBOARDS_SQL,
    atm.atm_reconciliation_job: atm_sql.RECONCILED_REFERENCES_SQL,
    atm.atm_terminal_daily_report: atm_sql.TERMINAL_DAYS_SQL,
    atm.atm_enquiry_answers: atm_sql.ANSWERED_ENQUIRIES_SQL,
    messages.message_decode: messages_sql.DECODED_MESSAGES_SQL,
    messages.recent_message_feeds: messages_sql.RECENT_FEEDS_SQL,
    messages.account_notification_inbox: messages_sql.INBOXES_SQL,
    messages.lost_event_audit: messages_sql.UNDELIVERED_EVENTS_SQL,
    messages.alert_coverage_audit: messages_sql.ALERT_COVERAGE_SQL,
    messages.alert_review_queue: messages_sql.REVIEW_QUEUE_SQL,
    insights.transfer_groups: insights_sql.LINKED_GROUPS_SQL,
    insights.flagged_funds_trace: insights_sql.FLAGGED_REACH_SQL,
    streaming.notification_stream_job: streaming_sql.NOTIFICATIONS_SQL,
    streaming.alert_stream_job: streaming_sql.RECORDED_ALERTS_SQL,
    streaming.accounting_totals_stream: streaming_sql.ACCOUNTING_TOTALS_SQL,
    streaming.latest_balance_stream: streaming_sql.REPORTED_BALANCES_SQL,
    streaming.withdrawal_burst_stream: streaming_sql.WITHDRAWAL_BURSTS_SQL,
    streaming.topic_fanout_stream: streaming_sql.SUBSCRIBER_COUNTS_SQL,
    streaming.atm_unconfirmed_stream: streaming_sql.UNCONFIRMED_REQUESTS_SQL,
    streaming.delivery_folder_stream: streaming_sql.DELIVERED_DAYS_SQL,
}

parametrize_queries = pytest.mark.parametrize(
    "query", REFERENCE_SQL_BY_QUERY, ids=lambda query: query.__name__
)


@parametrize_queries
def test_matches_duckdb_on_sample_data(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), REFERENCE_SQL_BY_QUERY[query], data_dir)


@parametrize_queries
def test_matches_duckdb_on_edge_case_data(spark, odd_dir, small_tasks, query):
    assert_matches_sql(query(spark, odd_dir), REFERENCE_SQL_BY_QUERY[query], odd_dir)
