"""CLI command handlers. Each handler's docstring is used as its help text."""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct, to_json

from arqueo.catalogue import all_queries
from arqueo.functions.dates import JSON_TIMESTAMP_OPTIONS
from arqueo.plans.atm import reconciliation
from arqueo.plans.balances.legs import build_legs
from arqueo.plans.balances.rebuild import rebuild_with_replay, read_rebuilt_accounts
from arqueo.plans.clients.jobs import Registry
from arqueo.plans.deliveries.intake import DeliveryLoader
from arqueo.plans.deliveries.merge import apply_deliveries
from arqueo.plans.deliveries.tables import RECEIVED_FILES
from arqueo.plans.ledger.contested import find_key_conflicts
from arqueo.plans.ledger.jobs import Ledger
from arqueo.plans.ledger.settlement import Books
from arqueo.plans.ledger.tables import OUTBOX, STORED_PAYMENTS, STORED_WITHDRAWALS
from arqueo.plans.messages import redelivery
from arqueo.plans.migration.controls import compute_control_totals
from arqueo.plans.migration.jobs import Migration
from arqueo.plans.migration.layouts import JOBS, layouts
from arqueo.plans.migration.tables import INTEREST, MOVEMENTS
from arqueo.plans.serving import documents, lookups
from arqueo.plans.serving.enquiries import Enquiries
from arqueo.settings import ErrorCaps, LedgerSettings, MigrationSettings
from arqueo.sources.files import Folder, get_stream_options
from arqueo.sources.tables import (
    ACCOUNTS,
    ATM_LOG,
    CLIENT_REQUESTS,
    CLIENTS,
    MESSAGES,
    REQUESTS,
    STORED_ACCOUNTS,
)
from arqueo.sources.text_files import scan_lines
from arqueo.sources.warehouse import Warehouse
from arqueo.streaming.cash import BurstDetector, ConfirmationMonitor
from arqueo.streaming.continuous import ClientChangeStream, DeliveryStream, LedgerStream
from arqueo.streaming.deduplication import BoundedStateDeduplicator
from arqueo.streaming.figures import Accounting, BalanceTracker
from arqueo.streaming.subscriber import Subscriber
from arqueo.streaming.topics import AlertRecorder, Notifier

ALL_JOBS = "todos"
TOPIC_SUBSCRIBERS = {
    "notifications": Notifier,
    "alerts": AlertRecorder,
    "balances": BalanceTracker,
    "bursts": BurstDetector,
    "dedupe": BoundedStateDeduplicator,
}
STREAMS = (
    *TOPIC_SUBSCRIBERS,
    "accounting",
    "ledger",
    "clients",
    "deliveries",
    "confirmations",
)


class UsageError(Exception):
    """Raised when a conditionally required option is missing."""


def migrate(spark: SparkSession, options: Namespace) -> None:
    """Load the legacy files and print control totals."""
    warehouse = Warehouse(spark, options.warehouse)
    jobs = JOBS if options.job == ALL_JOBS else [options.job]
    if not options.data and not all(getattr(options, job) for job in jobs):
        raise UsageError("give --data, or a CSV path for each job")
    if options.data and ACCOUNTS.files(spark, options.data).exists():
        warehouse.seed(STORED_ACCOUNTS, ACCOUNTS.read(spark, options.data))

    def read_input(job: str) -> DataFrame:
        layout = layouts()[job]
        csv_path = getattr(options, job)
        return (
            layout.read_csv(spark, csv_path)
            if csv_path
            else layout.source.read(spark, options.data)
        )

    migration = Migration(warehouse, _build_migration_settings(options), options.run_id)
    print(f"run {migration.history.run_id}", flush=True)
    failures = migration.run_all(jobs, read_input)
    migration.history.steps().drop("run_id", "error").orderBy("job", "step").show()
    compute_control_totals(warehouse).show()
    if failures:
        raise ExceptionGroup(
            f"failed jobs: {', '.join(failures)}", list(failures.values())
        )


def ingest(spark: SparkSession, options: Namespace) -> None:
    """Load newly delivered CSV files and bring the detail and summary tables up to date."""
    warehouse = Warehouse(spark, options.warehouse)
    DeliveryLoader(
        warehouse, settings=_build_migration_settings(options)
    ).ingest_folder(options.folder)
    apply_deliveries(warehouse)
    _show_counts(warehouse.read(RECEIVED_FILES), "layout", "status")


def rebuild(spark: SparkSession, options: Namespace) -> None:
    """Rebuild the migrated accounts from their interest rows, and replay the stored operations on top."""
    warehouse = Warehouse(spark, options.warehouse)
    legs_df = build_legs(
        warehouse.read(STORED_PAYMENTS), warehouse.read(STORED_WITHDRAWALS)
    )
    rebuild_with_replay(warehouse, warehouse.read(INTEREST), legs_df)
    _show_counts(read_rebuilt_accounts(warehouse), "rebuilt")


def clients(spark: SparkSession, options: Namespace) -> None:
    """Apply client registrations, then profile and status changes."""
    registry = _open_registry(Warehouse(spark, options.warehouse), options)
    requests_df = CLIENT_REQUESTS.read(spark, options.data)
    registry.register(requests_df)
    registry.merge_changes(requests_df)
    _show_counts(registry.outcomes(), "operacion", "resultado")


def settle(spark: SparkSession, options: Namespace) -> None:
    """Settle the requests on accounts and publish their events and alerts."""
    ledger = _open_ledger(Warehouse(spark, options.warehouse), options)
    ledger.post(REQUESTS.read(spark, options.data))
    _show_counts(ledger.outcomes(), "operacion", "resultado")


def contested(spark: SparkSession, options: Namespace) -> None:
    """Write a report of key conflicts on references and tax numbers, and how each was resolved."""
    find_key_conflicts(
        Warehouse(spark, options.warehouse), options.since
    ).write.parquet(options.output)


def reconcile(spark: SparkSession, options: Namespace) -> None:
    """Reconcile the ATM audit log with the withdrawals in the warehouse."""
    warehouse = Warehouse(spark, options.warehouse)
    audit_log_df = ATM_LOG.read(spark, options.data)
    _show_counts(
        reconciliation.reconcile(
            warehouse, audit_log_df, warehouse.read(STORED_WITHDRAWALS)
        ),
        "verdict",
    )


def redeliver(spark: SparkSession, options: Namespace) -> None:
    """Republish events for stored operations that are missing from the received messages."""
    warehouse = Warehouse(spark, options.warehouse)
    event_count = redelivery.redeliver(
        warehouse,
        _open_ledger(warehouse, options).books(),
        MESSAGES.read(spark, options.data),
    )
    print(f"{event_count} events published")


def stream(spark: SparkSession, options: Namespace) -> None:
    """Run a streaming job, resuming from its checkpoint."""
    subscriber, source_df = _build_subscription(
        Warehouse(spark, options.warehouse), options
    )
    subscriber.start(source_df, options.every).awaitTermination()


def export(spark: SparkSession, options: Namespace) -> None:
    """Write one JSON document per account for the mobile app or the web dashboard."""
    read_table = Warehouse(spark, options.warehouse).read
    if options.channel == "mobile":
        documents_df = documents.build_mobile_summaries(
            read_table(STORED_ACCOUNTS), read_table(MOVEMENTS)
        )
    else:
        documents_df = documents.dashboards(
            read_table(STORED_ACCOUNTS), read_table(MOVEMENTS), read_table(INTEREST)
        )
    documents.export_documents(documents_df, options.output)


def arrange(spark: SparkSession, options: Namespace) -> None:
    """Index the large tables for lookups by date, account or reference."""
    for name, is_new in lookups.build_indexes(
        Warehouse(spark, options.warehouse)
    ).items():
        print(f"{name:32}{'arranged' if is_new else 'nothing to do'}")


def show(spark: SparkSession, options: Namespace) -> None:
    """Print one record or one page from the warehouse as JSON Lines."""
    query_method = getattr(
        Enquiries(Warehouse(spark, options.warehouse)), options.enquiry
    )
    result = query_method(
        **{name: getattr(options, name) for name in options.parameters}
    )
    df = result if isinstance(result, DataFrame) else result.rows
    for (line,) in df.select(to_json(struct("*"), JSON_TIMESTAMP_OPTIONS)).collect():
        print(line)
    if df is not result:
        print(f"page {result.number}; {result.total} rows in {result.pages} pages")


def queries(spark: SparkSession, options: Namespace) -> None:
    """List the built-in queries."""
    for name, function in all_queries().items():
        print(f"{name:32}{function.__doc__}")


def query(spark: SparkSession, options: Namespace) -> None:
    """Run a built-in query on a folder of input tables."""
    result_df = all_queries()[options.name](spark, options.data)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(truncate=40)


def _build_subscription(
    warehouse: Warehouse, options: Namespace
) -> tuple[Subscriber, DataFrame]:
    spark = warehouse.spark

    def get_source_folder() -> Folder:
        return Folder(spark, _get_required_option(options, "folder"))

    def read_topic_stream() -> DataFrame:
        return (
            MESSAGES.read_stream(get_source_folder())
            if options.folder
            else warehouse.read_stream(OUTBOX)
        )

    match options.name:
        case "ledger":
            return LedgerStream(_open_ledger(warehouse, options)), REQUESTS.read_stream(
                get_source_folder()
            )
        case "clients":
            return ClientChangeStream(
                _open_registry(warehouse, options)
            ), CLIENT_REQUESTS.read_stream(get_source_folder())
        case "deliveries":
            loader = DeliveryLoader(
                warehouse, settings=_build_migration_settings(options)
            )
            reader = spark.readStream.options(**get_stream_options(spark))
            return DeliveryStream(loader, get_source_folder().path), scan_lines(
                reader, get_source_folder().path
            )
        case "confirmations":
            return ConfirmationMonitor(warehouse), ATM_LOG.read_stream(
                get_source_folder()
            )
        case "accounting":
            lookup_dfs = (
                table.read(spark, _get_required_option(options, "data"))
                for table in (ACCOUNTS, CLIENTS)
            )
            return Accounting(warehouse, *lookup_dfs), read_topic_stream()
        case name:
            return TOPIC_SUBSCRIBERS[name](warehouse), read_topic_stream()


def _open_ledger(warehouse: Warehouse, options: Namespace) -> Ledger:
    settings = LedgerSettings(alert_threshold=options.alert_threshold)
    return Ledger(warehouse, settings=settings).open_books(
        Books.read(warehouse.spark, _get_required_option(options, "data"))
    )


def _open_registry(warehouse: Warehouse, options: Namespace) -> Registry:
    return Registry(warehouse).start_with(
        CLIENTS.read(warehouse.spark, _get_required_option(options, "data"))
    )


def _build_migration_settings(options: Namespace) -> MigrationSettings:
    return MigrationSettings(caps=ErrorCaps(options.max_invalid, options.max_malformed))


def _get_required_option(options: Namespace, name: str) -> str:
    if getattr(options, name) is None:
        raise UsageError(f"this needs --{name}")
    return getattr(options, name)


def _show_counts(df: DataFrame, *group_cols: str) -> None:
    df.groupBy(*group_cols).count().orderBy(*group_cols).show(100, truncate=False)
