"""Graph, approximate aggregation and ML queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from arqueo.plans.insights import anomalies, movement_models, networks, sketches
from arqueo.plans.migration.queries import movements_validated
from arqueo.settings import LedgerSettings
from arqueo.sources.tables import ACCOUNTS, PAYMENTS, WITHDRAWALS

_THRESHOLD = LedgerSettings().alert_threshold


def transfer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts into the connected components of the transfer graph."""
    return networks.find_connected_components(
        networks.get_transfers(PAYMENTS.read(spark, data_dir))
    )


def flagged_funds_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every account that funds from an unusually large transfer could have reached."""
    return networks.trace_large_transfers(
        networks.get_transfers(PAYMENTS.read(spark, data_dir)), _THRESHOLD
    )


def payment_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate amount percentiles per payment type and month, for tuning the alert threshold."""
    return sketches.estimate_amount_percentiles(
        PAYMENTS.read(spark, data_dir), _THRESHOLD
    )


def active_accounts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct accounts with movements per month, per year and overall."""
    return sketches.active_accounts(movements_validated(spark, data_dir))


def busiest_accounts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the accounts with a large estimated share of all movements."""
    return sketches.estimate_busiest_accounts(movements_validated(spark, data_dir))


def movement_type_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict types for the unclassified movements excluded from statements, and for a held-out year."""
    return movement_models.predict_movement_types(movements_validated(spark, data_dir))


def account_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts by their proportions of deposits, withdrawals, purchases and payments."""
    return movement_models.cluster_accounts(movements_validated(spark, data_dir))


def payment_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each payment and withdrawal against its account's baseline."""
    operations = anomalies.get_account_operations(
        PAYMENTS.read(spark, data_dir), WITHDRAWALS.read(spark, data_dir)
    )
    return anomalies.compute_anomaly_scores(
        operations, ACCOUNTS.read(spark, data_dir), _THRESHOLD
    )
