"""Delivery jobs over a directory of tables. Jobs write to a fresh warehouse."""

from pyspark.sql import DataFrame, SparkSession

from arqueo.operators.parallel import run_concurrently
from arqueo.plans.deliveries.append import (
    append_interest,
    append_movements,
    refresh_statements,
    find_statement_changes,
)
from arqueo.plans.deliveries.intake import DeliveryLoader
from arqueo.plans.deliveries.lines import split_lines
from arqueo.plans.deliveries.merge import (
    classify_merge_actions,
    merge_deliveries,
    refresh_summary,
    diff_daily_summaries,
)
from arqueo.plans.deliveries.tables import RECEIVED_FILES
from arqueo.plans.migration.layouts import (
    INTEREST_JOB,
    STATEMENTS_JOB,
    TRANSACTIONS_JOB,
    layouts,
)
from arqueo.plans.migration.queries import (
    interest_calculated,
    movements_validated,
    transactions_validated,
)
from arqueo.plans.migration.tables import (
    DAILY_SUMMARY,
    INTEREST,
    MOVEMENTS,
    STATEMENTS,
    TRANSACTIONS,
)
from arqueo.sources.scratch import new_scratch_folder
from arqueo.sources.tables import DELIVERED_LINES, Table
from arqueo.sources.text_files import write_deliveries
from arqueo.sources.warehouse import Warehouse


def delivery_lines_parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split delivered CSV lines into string fields and flag malformed lines."""
    return split_lines(DELIVERED_LINES.read(spark, data_dir), layouts())


def delivery_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the deliveries to a landing directory and ingest it; return each file's line counts and status."""
    landing_dir = new_scratch_folder(spark, "inbox")
    warehouse = Warehouse.fresh(spark)
    try:
        write_deliveries(DELIVERED_LINES.scan(spark, data_dir), landing_dir.path)
        DeliveryLoader(warehouse).ingest_folder(landing_dir.path, line_separator="\n")
    finally:
        landing_dir.remove()
    return warehouse.read(RECEIVED_FILES)


def transactions_delivery_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the delivered transactions into the migrated table; return each row with its merge action."""
    warehouse = _create_warehouse_with_backlog(
        TRANSACTIONS,
        transactions_validated(spark, data_dir),
        TRANSACTIONS_JOB,
        data_dir,
    )
    before = warehouse.read(TRANSACTIONS)
    merge_deliveries(warehouse)
    return classify_merge_actions(before, warehouse.read(TRANSACTIONS))


def daily_summary_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the stored daily summary from the deliveries; return the days that changed."""
    warehouse = _create_warehouse_with_backlog(
        TRANSACTIONS,
        transactions_validated(spark, data_dir),
        TRANSACTIONS_JOB,
        data_dir,
    )
    refresh_summary(warehouse)
    before = warehouse.read(DAILY_SUMMARY)
    merge_deliveries(warehouse)
    refresh_summary(warehouse)
    return diff_daily_summaries(before, warehouse.read(DAILY_SUMMARY))


def annual_statements_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the delivered movements and refresh the stored statements; return the statements that changed."""
    warehouse = _create_warehouse_with_backlog(
        MOVEMENTS, movements_validated(spark, data_dir), STATEMENTS_JOB, data_dir
    )
    refresh_statements(warehouse)
    before = warehouse.read(STATEMENTS)
    append_movements(warehouse)
    refresh_statements(warehouse)
    return find_statement_changes(
        before, warehouse.read_batch(STATEMENTS, warehouse.last_batch(STATEMENTS))
    )


def interest_delivery_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append delivered interest rows, deduplicated against stored and earlier rows; return the full detail table."""
    warehouse = _create_warehouse_with_backlog(
        INTEREST, interest_calculated(spark, data_dir), INTEREST_JOB, data_dir
    )
    append_interest(warehouse)
    return warehouse.read(INTEREST)


def _create_warehouse_with_backlog(
    detail_table: Table, migrated_rows: DataFrame, layout_name: str, data_dir: str
) -> Warehouse:
    """Create a warehouse with a migrated detail table and the layout's deliveries ingested but not yet merged."""
    spark = migrated_rows.sparkSession
    warehouse = Warehouse.fresh(spark)
    run_concurrently(
        spark,
        lambda: warehouse.seed(detail_table, migrated_rows),
        lambda: DeliveryLoader(warehouse, [layout_name]).ingest(
            DELIVERED_LINES.read(spark, data_dir)
        ),
    )
    return warehouse
