"""Point queries for a single account, client or payment against the jobs' output tables.

Large tables are queried through their indexes; other key filters are pushed down to the Parquet scans.
Pagination runs as a top-k within each task before the results are merged. Intended for support and
audit work; channels that need every account should read the exports.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from arqueo.operators.paging import PAGE_SIZE, Page, get_page
from arqueo.plans.clients.tables import STORED_CLIENTS
from arqueo.plans.messages.tables import NOTIFICATIONS, RECORDED_ALERTS
from arqueo.plans.migration.tables import DAILY_SUMMARY, INTEREST, STATEMENTS
from arqueo.plans.serving import lookups
from arqueo.plans.serving.accounts import (
    get_account_details,
    compute_available_cash,
    name_contains,
)
from arqueo.plans.serving.documents import dashboards, build_mobile_summaries
from arqueo.plans.serving.histories import (
    LATEST_MOVEMENTS_LIMIT,
    MOVEMENT_ORDER,
    SUMMARY_PAGE_SIZE,
    DateRange,
)
from arqueo.sources.tables import ARRIVAL_ORDER, CLIENTS, STORED_ACCOUNTS, Table
from arqueo.sources.warehouse import Warehouse


class NotFound(LookupError):
    """The requested record does not exist in the warehouse."""


class Enquiries:
    """Read-only warehouse queries. An unknown key raises ``NotFound``; a known key may return no rows."""

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        self._read = warehouse.read

    def accounts(self, page: int = 0, size: int = PAGE_SIZE) -> Page:
        """Return a page of accounts, ordered by account number."""
        return get_page(
            get_account_details(self._read(STORED_ACCOUNTS)), ["cuenta_id"], page, size
        )

    def account(self, account_id: int) -> DataFrame:
        """Return an account's holder, status and balance."""
        return get_account_details(self._account(account_id))

    def cash(self, account_id: int) -> DataFrame:
        """Return an account's balance and current maximum ATM withdrawal."""
        return compute_available_cash(self._account(account_id))

    def movements(
        self,
        account_id: int,
        year: int | None = None,
        page: int = 0,
        size: int = PAGE_SIZE,
    ) -> Page:
        """Return a page of an account's movements, newest first, optionally filtered by year."""
        self._account(account_id)
        return get_page(
            _filter_by_year(self._movements(account_id), year),
            MOVEMENT_ORDER,
            page,
            size,
            descending=True,
        )

    def latest(self, account_id: int, size: int = LATEST_MOVEMENTS_LIMIT) -> DataFrame:
        """Return an account's latest movements, capped at ten."""
        self._account(account_id)
        newest_first = self._movements(account_id).orderBy(
            *MOVEMENT_ORDER, ascending=False
        )
        return newest_first.limit(min(size, LATEST_MOVEMENTS_LIMIT))

    def statements(self, account_id: int, year: int | None = None) -> DataFrame:
        """Return an account's annual statements, newest first, or only the statement for ``year``."""
        df = _filter_by_year(self._of(STATEMENTS, account_id), year).orderBy(
            desc("anio")
        )
        return (
            df
            if year is None
            else _require_found(df, f"statement of {year} for account {account_id}")
        )

    def interest(self, account_id: int, page: int = 0, size: int = PAGE_SIZE) -> Page:
        """Return a page of an account's interest rows, in load order."""
        return get_page(self._of(INTEREST, account_id), ["linea"], page, size)

    def dashboard(
        self,
        account_id: int,
        year: int | None = None,
        page: int = 0,
        size: int = PAGE_SIZE,
    ) -> DataFrame:
        """Return an account's web dashboard, with one page of its movements."""
        interest = self._read(INTEREST).filter(col("cuenta_id") == account_id)
        return dashboards(
            self._account(account_id),
            self._movements(account_id),
            interest,
            year,
            page,
            size,
        )

    def mobile(self, account_id: int) -> DataFrame:
        """Return an account's summary for the mobile app."""
        return build_mobile_summaries(
            self._account(account_id), self._movements(account_id)
        )

    def transactions(self, day: date, page: int = 0, size: int = PAGE_SIZE) -> Page:
        """Return a page of the transactions on ``day``, ordered by id."""
        return get_page(
            lookups.TRANSACTIONS_BY_DATE.find(self._warehouse, day), ["id"], page, size
        )

    def days(
        self,
        start: date | None = None,
        end: date | None = None,
        page: int = 0,
        size: int = SUMMARY_PAGE_SIZE,
    ) -> Page:
        """Return a page of the daily summary, newest first. The date filter applies only if both bounds are set."""
        df = self._read(DAILY_SUMMARY).filter(
            DateRange(start, end).includes(col("fecha"))
        )
        return get_page(df, ["fecha"], page, size, descending=True)

    def payment(self, reference: str) -> DataFrame:
        """Look up a payment by reference."""
        return _require_found(
            lookups.PAYMENT_BY_REFERENCE.find(self._warehouse, reference),
            f"payment {reference}",
        )

    def withdrawal(self, reference: str) -> DataFrame:
        """Look up a cash withdrawal by reference."""
        return _require_found(
            lookups.WITHDRAWAL_BY_REFERENCE.find(self._warehouse, reference),
            f"withdrawal {reference}",
        )

    def payments(self, account_id: int, page: int = 0, size: int = PAGE_SIZE) -> Page:
        """Return a page of an account's incoming and outgoing payments, newest first."""
        df = lookups.PAYMENTS_BY_ACCOUNT.find(self._warehouse, account_id)
        return get_page(df, ["creado_en", "pago_id"], page, size, descending=True)

    def clients(self, name: str = "", page: int = 0, size: int = PAGE_SIZE) -> Page:
        """Return a page of clients whose name contains ``name`` (case-insensitive), ordered by name."""
        return get_page(
            self._clients().filter(name_contains(name)),
            ["nombre", "cliente_id"],
            page,
            size,
        )

    def client(self, client_id: int) -> DataFrame:
        """Return a client's profile and status."""
        return _require_found(
            self._clients().filter(col("cliente_id") == client_id),
            f"client {client_id}",
        )

    def holdings(self, client_id: int, page: int = 0, size: int = PAGE_SIZE) -> Page:
        """Return a page of a client's accounts, ordered by account number."""
        client_accounts = self._read(STORED_ACCOUNTS).filter(
            col("cliente_id") == client_id
        )
        return get_page(get_account_details(client_accounts), ["cuenta_id"], page, size)

    def notifications(
        self, account_id: int | None = None, page: int = 0, size: int = PAGE_SIZE
    ) -> Page:
        """Return a page of notifications, newest first, optionally filtered by account."""
        df = self._read(NOTIFICATIONS)
        filtered = (
            df if account_id is None else df.filter(col("cuenta_id") == account_id)
        )
        return get_page(filtered, ARRIVAL_ORDER, page, size, descending=True)

    def alerts(self, page: int = 0, size: int = PAGE_SIZE) -> Page:
        """Return a page of recorded security alerts, newest first."""
        return get_page(
            self._read(RECORDED_ALERTS), ARRIVAL_ORDER, page, size, descending=True
        )

    def _account(self, account_id: int) -> DataFrame:
        return _require_found(
            self._read(STORED_ACCOUNTS).filter(col("cuenta_id") == account_id),
            f"account {account_id}",
        )

    def _of(self, table: Table, account_id: int) -> DataFrame:
        """Filter ``table`` to an account after checking that it exists, since legacy files contain orphan rows."""
        self._account(account_id)
        return self._read(table).filter(col("cuenta_id") == account_id)

    def _movements(self, account_id: int) -> DataFrame:
        return lookups.MOVEMENTS_BY_ACCOUNT.find(self._warehouse, account_id)

    def _clients(self) -> DataFrame:
        return self._read(STORED_CLIENTS).select(*CLIENTS.schema.names)


def _filter_by_year(df: DataFrame, year: int | None) -> DataFrame:
    return df if year is None else df.filter(col("anio") == year)


def _require_found(df: DataFrame, description: str) -> DataFrame:
    if df.isEmpty():
        raise NotFound(f"there is no {description}")
    return df
