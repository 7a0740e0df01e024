"""Read views for the banking channels, computed from the tables in a data directory."""

from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from arqueo.operators.parallel import run_concurrently
from arqueo.plans.migration.movements import annual_statements
from arqueo.plans.migration.queries import (
    interest_calculated,
    movements_validated,
    transactions_validated,
)
from arqueo.plans.migration.tables import GENERATED_AT, MOVEMENTS, TRANSACTIONS
from arqueo.plans.migration.transactions import daily_summary
from arqueo.plans.serving import accounts, documents, histories, lookups
from arqueo.plans.serving.histories import DateRange
from arqueo.sources.indexes import Index
from arqueo.sources.scratch import new_scratch_folder, stage
from arqueo.sources.tables import ACCOUNTS, CLIENTS, PAYMENTS, WITHDRAWALS
from arqueo.sources.warehouse import Warehouse

_NAME_SEARCHES = ("mir", " ÑOR ", "ón t", "%", "")
_SUMMARY_REQUESTS = {
    "closed": DateRange(date(2025, 1, 1), date(2025, 6, 30)),
    "open": DateRange(date(2025, 1, 1)),
}


def account_list_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paginate all accounts, with their effective status and balance."""
    return accounts.paginate_accounts(ACCOUNTS.read(spark, data_dir))


def atm_balance_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's balance and current maximum ATM withdrawal."""
    return accounts.compute_available_cash(ACCOUNTS.read(spark, data_dir))


def client_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client's accounts and overall position."""
    return accounts.build_client_positions(
        CLIENTS.read(spark, data_dir), ACCOUNTS.read(spark, data_dir)
    )


def client_account_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each known client's accounts as page documents, with no limit on accounts per client."""
    pages = accounts.paginate_holdings(ACCOUNTS.read(spark, data_dir))
    return pages.join(CLIENTS.read(spark, data_dir), "cliente_id", "left_semi")


def client_name_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run five substring searches on client names; the empty string matches every client."""
    return accounts.search_clients(CLIENTS.read(spark, data_dir), _NAME_SEARCHES)


def movement_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paginate each account's movements, newest first, both across all years and within each year."""
    return histories.paginate_movements(movements_validated(spark, data_dir))


def latest_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten latest movements for each known account."""
    latest = histories.get_latest_movements(
        movements_validated(spark, data_dir), histories.LATEST_MOVEMENTS_LIMIT
    )
    return _filter_known_accounts(latest, data_dir).select(
        "cuenta_id",
        "position",
        "linea",
        "fecha",
        "tipo_movimiento",
        "monto",
        "descripcion",
        "estado",
    )


def annual_statement_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each known account's statements, ranked newest first, with the year-over-year change."""
    statements = annual_statements(movements_validated(spark, data_dir))
    return histories.build_statement_history(
        _filter_known_accounts(statements, data_dir)
    )


def interest_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each known account's interest rows as page documents."""
    return _filter_known_accounts(
        histories.build_interest_pages(interest_calculated(spark, data_dir)), data_dir
    )


def account_interest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the calculated interest per account."""
    return histories.summarise_interest(interest_calculated(spark, data_dir))


def daily_summary_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paginate the daily summary for the first half of 2025 and for an open-ended range."""
    return histories.paginate_daily_summary(
        daily_summary(transactions_validated(spark, data_dir)), _SUMMARY_REQUESTS
    )


def account_payment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's incoming and outgoing payments, ranked newest first."""
    return histories.build_payment_history(PAYMENTS.read(spark, data_dir))


def mobile_summary_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each account's compact mobile document as JSON and return the exported documents."""
    summaries = documents.build_mobile_summaries(
        ACCOUNTS.read(spark, data_dir), movements_validated(spark, data_dir)
    )
    return documents.export_documents(
        summaries, new_scratch_folder(spark, "mobile").path
    )


def web_dashboard_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each account's web dashboard as JSON and return the documents without their generation timestamp."""
    movements = stage(
        movements_validated(spark, data_dir).drop("fecha_original", "tipo_original")
    )
    dashboards = documents.dashboards(
        ACCOUNTS.read(spark, data_dir), movements, interest_calculated(spark, data_dir)
    )
    return documents.export_documents(
        dashboards, new_scratch_folder(spark, "dashboards").path
    ).drop("documento", GENERATED_AT)


def _filter_known_accounts(df: DataFrame, data_dir: str) -> DataFrame:
    return df.join(ACCOUNTS.read(df.sparkSession, data_dir), "cuenta_id", "left_semi")
