"""Upsert deliveries into the transaction detail table and refresh its daily summary.

Both steps derive their backlog from the batch IDs, so either can be rerun or resumed at any time.
If the migration is rerun, all deliveries are reapplied on top of it.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnotnull, isnull, struct, unix_date, when

from arqueo.operators.joins import shuffle_if_large
from arqueo.plans.deliveries.append import (
    append_interest,
    append_movements,
    refresh_statements,
)
from arqueo.plans.deliveries.tables import STAGING_TABLES, LINEAGE_COLUMNS
from arqueo.plans.migration.layouts import TRANSACTIONS_JOB
from arqueo.plans.migration.tables import (
    DAILY_SUMMARY,
    GENERATED_AT,
    TRANSACTIONS,
    with_generated_at,
)
from arqueo.plans.migration.transactions import daily_summary, get_latest_per_id
from arqueo.sources.warehouse import Warehouse


def apply_deliveries(warehouse: Warehouse) -> None:
    """Update the detail and summary tables of all layouts from the ingested files."""
    for step in (
        merge_deliveries,
        refresh_summary,
        append_movements,
        refresh_statements,
        append_interest,
    ):
        step(warehouse)


def merge_deliveries(warehouse: Warehouse) -> None:
    """Upsert new transactions by ID, keeping the highest file name and line number regardless of arrival order."""
    backlog = warehouse.backlog(STAGING_TABLES[TRANSACTIONS_JOB], TRANSACTIONS)
    if backlog is None:
        return
    existing = (
        warehouse.read(TRANSACTIONS)
        .filter("archivo IS NOT NULL")
        .select("id", struct(*LINEAGE_COLUMNS).alias("stored"))
    )
    is_newer = isnull("stored") | (struct(*LINEAGE_COLUMNS) > col("stored"))
    # Use a sort-merge join: both sides grow with the deliveries, even if their compressed files look small.
    upserts = (
        get_latest_per_id(backlog, *LINEAGE_COLUMNS)
        .join(existing.hint("merge"), "id", "left")
        .filter(is_newer)
    )
    warehouse.add(TRANSACTIONS, upserts, warehouse.new_batch())


def refresh_summary(warehouse: Warehouse) -> None:
    """Recompute the summary for the old and new dates of transactions upserted since the last refresh."""
    if not warehouse.is_ahead(TRANSACTIONS, DAILY_SUMMARY):
        return
    last_batch_id = warehouse.last_batch(DAILY_SUMMARY)
    transactions = warehouse.read(TRANSACTIONS)
    if last_batch_id is None or warehouse.replaced_since(TRANSACTIONS, last_batch_id):
        summary = with_generated_at(daily_summary(transactions))
    else:
        upserts = warehouse.read(TRANSACTIONS, since=last_batch_id).select(
            "id", "fecha"
        )
        upserted_ids = shuffle_if_large(upserts.select("id"), upserts.count())
        previous_versions = warehouse.read(TRANSACTIONS, before=last_batch_id).join(
            upserted_ids, "id", "left_semi"
        )
        # Distinct dates are few enough to collect. Filtering on literals lets the scan skip pages for other dates.
        affected_days = (
            upserts.select("fecha")
            .union(previous_versions.select("fecha"))
            .distinct()
            .select(unix_date("fecha"))
            .collect()
        )
        date_literals = ", ".join(
            f"date_from_unix_date({day})" for (day,) in affected_days
        )
        is_affected = expr(f"fecha IN ({date_literals})" if affected_days else "false")
        recomputed = with_generated_at(daily_summary(transactions.filter(is_affected)))
        summary = (
            warehouse.read(DAILY_SUMMARY).filter(~is_affected).unionByName(recomputed)
        )
    warehouse.replace(DAILY_SUMMARY, summary, warehouse.new_batch())


def classify_merge_actions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Label each merged transaction as ``KEPT``, ``UPDATED`` or ``INSERTED``."""
    action = (
        when(isnull("archivo"), "KEPT")
        .when(isnotnull("existed"), "UPDATED")
        .otherwise("INSERTED")
    )
    existing_ids = shuffle_if_large(
        before.selectExpr("id", "true AS existed"), before.count()
    )
    return after.join(existing_ids, "id", "left").select(
        "id", "fecha", "monto", "tipo", "estado", "archivo", action.alias("action")
    )


def diff_daily_summaries(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the added, removed and changed days with their new metrics and previous count and total."""
    metrics = struct(
        *(name for name in after.columns if name not in ("fecha", GENERATED_AT))
    )
    old = before.select("fecha", metrics.alias("old"))
    new = after.select("fecha", metrics.alias("new"))
    return (
        old.join(new, "fecha", "full")
        .filter("NOT (old <=> new)")
        .selectExpr(
            "fecha",
            "CASE WHEN old IS NULL THEN 'ADDED' WHEN new IS NULL THEN 'REMOVED' ELSE 'CHANGED' END AS change",
            "new.*",
            "old.total_transacciones AS previous_count",
            "old.monto_total AS previous_total",
        )
    )
