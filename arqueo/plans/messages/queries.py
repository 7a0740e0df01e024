"""Views and audits of received messages, computed from the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from arqueo.plans.messages import audits
from arqueo.plans.messages.decoding import decode_messages, build_decoding_report
from arqueo.plans.messages.notifications import (
    build_inboxes,
    build_notifications,
    build_recent_feeds,
)
from arqueo.plans.messages.redelivery import redeliver
from arqueo.plans.messages.topics import ALERTS, EVENTS
from arqueo.settings import LedgerSettings
from arqueo.sources.scratch import stage
from arqueo.sources.tables import (
    ACCOUNTS,
    ARRIVAL_ORDER,
    CLIENTS,
    MESSAGES,
    PAYMENTS,
    WITHDRAWALS,
)
from arqueo.sources.warehouse import Warehouse


def message_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode both topics into typed tables, quarantine invalid messages and return each message's status."""
    warehouse = Warehouse.fresh(spark)
    decode_messages(warehouse, MESSAGES.read(spark, data_dir))
    return build_decoding_report(warehouse)


def recent_message_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 200 notifications and the latest 200 alerts."""
    return build_recent_feeds(
        MESSAGES.read(spark, data_dir), {"notificaciones": EVENTS, "alertas": ALERTS}
    )


def account_notification_inbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's latest notifications and total notification count."""
    return build_inboxes(
        build_notifications(
            stage(EVENTS.first_deliveries(MESSAGES.read(spark, data_dir)))
        )
    )


def lost_event_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored operations whose customer was never notified, and report the cause."""
    expected_events = audits.build_expected_events(
        PAYMENTS.read(spark, data_dir), WITHDRAWALS.read(spark, data_dir)
    )
    return audits.find_undelivered_events(
        expected_events, EVENTS.first_deliveries(MESSAGES.read(spark, data_dir))
    ).drop("operation_id")


def alert_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile large stored payments with their alerts in both directions."""
    alerts = ALERTS.first_deliveries(MESSAGES.read(spark, data_dir))
    return audits.audit_alert_coverage(
        PAYMENTS.read(spark, data_dir), alerts, LedgerSettings().alert_threshold
    )


def alert_review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank accounts for security review by their alerts, including each account's status and owner."""
    alerts = ALERTS.first_deliveries(MESSAGES.read(spark, data_dir))
    return audits.build_review_queue(
        alerts, ACCOUNTS.read(spark, data_dir), CLIENTS.read(spark, data_dir)
    )
