"""Streaming jobs that run over a directory of input tables.

Each job replays its input in several batches into a fresh warehouse. The stream is stopped after every
batch and restarted from its checkpoint, and the result is read back from its output.
"""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit

from arqueo.operators.parallel import run_concurrently
from arqueo.plans.clients.jobs import Registry
from arqueo.plans.deliveries.intake import DeliveryLoader
from arqueo.plans.deliveries.lines import layout_name
from arqueo.plans.ledger.vocabulary import PAYMENT_OPERATIONS
from arqueo.plans.messages.tables import NOTIFICATIONS, RECORDED_ALERTS
from arqueo.plans.migration.layouts import TRANSACTIONS_JOB
from arqueo.plans.migration.tables import DAILY_SUMMARY, GENERATED_AT
from arqueo.sources.tables import (
    ACCOUNTS,
    ARRIVAL_ORDER,
    ATM_LOG,
    CLIENT_REQUESTS,
    CLIENTS,
    DELIVERED_LINES,
    MESSAGES,
    REQUEST_ORDER,
    REQUESTS,
    Table,
)
from arqueo.sources.warehouse import Warehouse
from arqueo.streaming.cash import BurstDetector, ConfirmationMonitor
from arqueo.streaming.continuous import ClientChangeStream, DeliveryStream, LedgerStream
from arqueo.streaming.deduplication import BoundedStateDeduplicator
from arqueo.streaming.figures import (
    ACCOUNTING_TOTALS,
    REPORTED_BALANCES,
    Accounting,
    BalanceTracker,
)
from arqueo.streaming.replay import replay, replay_files
from arqueo.streaming.subscriber import Subscriber
from arqueo.streaming.topics import AlertRecorder, EventArchive, Notifier


def notification_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exactly one customer notification per event on the transaction topic."""
    return (
        _replay_to_subscriber(Notifier(Warehouse.fresh(spark)), data_dir)
        .read(NOTIFICATIONS)
        .drop("mensaje_id")
    )


def alert_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the security alerts from the alert topic, each recorded exactly once."""
    return (
        _replay_to_subscriber(AlertRecorder(Warehouse.fresh(spark)), data_dir)
        .read(RECORDED_ALERTS)
        .drop("mensaje_id")
    )


def accounting_totals_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily totals of deduplicated events by event type and client segment."""
    accounting = Accounting(
        Warehouse.fresh(spark),
        ACCOUNTS.read(spark, data_dir),
        CLIENTS.read(spark, data_dir),
    )
    return _replay_to_subscriber(accounting, data_dir).read(ACCOUNTING_TOTALS)


def latest_balance_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest reported balance per account, handling late and duplicate events."""
    return _replay_to_subscriber(BalanceTracker(Warehouse.fresh(spark)), data_dir).read(
        REPORTED_BALANCES
    )


def withdrawal_burst_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts of three or more cash withdrawals in quick succession on one account."""
    detector = BurstDetector(Warehouse.fresh(spark))
    _replay_to_subscriber(detector, data_dir)
    return detector.bursts()


def bounded_memory_dedup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate with one hour of state retention, and return each event's first arrival time and output count."""
    deduplicated_df = _replay_to_subscriber(
        BoundedStateDeduplicator(Warehouse.fresh(spark)), data_dir
    ).read(BoundedStateDeduplicator.PASSED)
    return deduplicated_df.groupBy("evento_id").agg(
        F.min("recibido_en").alias("first_received"), count("*").alias("passed")
    )


def topic_fanout_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored events by type for three subscribers, one of which stops after the first batch and catches up last."""
    warehouse = Warehouse.fresh(spark)
    *healthy_archives, interrupted_archive = archives = [
        EventArchive(warehouse, name)
        for name in ("notificaciones", "antifraude", "contabilidad")
    ]
    with replay(MESSAGES, MESSAGES.scan(spark, data_dir), ARRIVAL_ORDER) as feed:
        for batch_index in feed.releases():
            active_archives = healthy_archives if batch_index else archives
            run_concurrently(
                spark,
                *(partial(archive.catch_up, feed.stream) for archive in active_archives)
            )
        interrupted_archive.catch_up(feed.stream)
    event_dfs = (
        archive.events().withColumn("subscriber", lit(archive.name))
        for archive in archives
    )
    return (
        reduce(DataFrame.union, event_dfs)
        .groupBy("subscriber", "tipo")
        .agg(
            count("*").alias("deliveries"),
            count_distinct("evento_id").alias("event_ids"),
        )
    )


def atm_unconfirmed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return withdrawal requests that were not confirmed within one minute."""
    monitor = ConfirmationMonitor(Warehouse.fresh(spark))
    _replay_to_subscriber(monitor, data_dir, ATM_LOG, ("linea_id",))
    return monitor.unconfirmed()


def delivery_folder_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest transaction files as they arrive in a watched directory and return the daily summary."""
    loader = DeliveryLoader(Warehouse.fresh(spark), [TRANSACTIONS_JOB])
    with replay_files(
        DELIVERED_LINES.read(spark, data_dir).filter(layout_name() == TRANSACTIONS_JOB)
    ) as feed:
        feed.deliver_to(DeliveryStream(loader, feed.watched.path))
    return loader.warehouse.read(DAILY_SUMMARY).drop(GENERATED_AT)


def _replay_to_subscriber(
    subscriber: Subscriber,
    data_dir: str,
    table: Table = MESSAGES,
    order_by: tuple[str, ...] = ARRIVAL_ORDER,
) -> Warehouse:
    """Replay a table to the subscriber and return the warehouse it wrote to."""
    with replay(
        table, table.scan(subscriber.warehouse.spark, data_dir), order_by
    ) as feed:
        feed.deliver_to(subscriber)
    return subscriber.warehouse
