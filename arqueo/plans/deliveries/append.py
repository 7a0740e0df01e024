"""Append delivered movements and interest rows to their detail tables, and refresh the statements.

These rows have no source ID, so they get sequential IDs after the highest stored one, by file and line.
As in ``merge``, each step derives its backlog from the batch IDs and is idempotent.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from arqueo.functions.numbers import null_to_zero
from arqueo.operators.joins import null_safe_join
from arqueo.operators.running import row_number, with_running_measures
from arqueo.plans.deliveries.tables import (
    STAGING_TABLES,
    LINEAGE_COLUMNS,
    DUPLICATE_INTEREST,
)
from arqueo.plans.migration.interest import DEDUP_KEY, find_duplicates
from arqueo.plans.migration.layouts import INTEREST_JOB, STATEMENTS_JOB
from arqueo.plans.migration.movements import annual_statements
from arqueo.plans.migration.tables import (
    GENERATED_AT,
    INTEREST,
    MOVEMENTS,
    STATEMENTS,
    with_generated_at,
)
from arqueo.sources.scratch import scratch_scope, stage
from arqueo.sources.warehouse import Warehouse


def append_movements(warehouse: Warehouse) -> None:
    """Append the newly delivered movements. Duplicates are kept, as in the migration."""
    backlog = warehouse.backlog(STAGING_TABLES[STATEMENTS_JOB], MOVEMENTS)
    if backlog is not None:
        warehouse.add(
            MOVEMENTS,
            _assign_line_ids(backlog, warehouse.read(MOVEMENTS)),
            warehouse.new_batch(),
        )


def refresh_statements(warehouse: Warehouse) -> None:
    """Update statements with new movements. All metrics are additive, so incremental runs skip older movements."""
    if not warehouse.is_ahead(MOVEMENTS, STATEMENTS):
        return
    last_batch_id = warehouse.last_batch(STATEMENTS)
    if last_batch_id is None or warehouse.replaced_since(MOVEMENTS, last_batch_id):
        statements = annual_statements(warehouse.read(MOVEMENTS))
        warehouse.replace(
            STATEMENTS, with_generated_at(statements), warehouse.new_batch()
        )
        return
    increments = annual_statements(warehouse.read(MOVEMENTS, since=last_batch_id))
    existing = (
        warehouse.read(STATEMENTS)
        .drop(GENERATED_AT)
        .join(increments, list(STATEMENTS.key), "left_semi")
    )
    sum_exprs = (
        F.sum(name).alias(name)
        for name in increments.columns
        if name not in STATEMENTS.key
    )
    updated = existing.unionByName(increments).groupBy(*STATEMENTS.key).agg(*sum_exprs)
    warehouse.add(STATEMENTS, with_generated_at(updated), warehouse.new_batch())


def append_interest(warehouse: Warehouse) -> None:
    """Append newly delivered interest rows, routing duplicates of stored or earlier rows to ``DUPLICATE_INTEREST``."""
    backlog = warehouse.backlog(STAGING_TABLES[INTEREST_JOB], INTEREST)
    existing = warehouse.read(INTEREST)
    if backlog is None:
        return
    with scratch_scope():
        incoming = stage(_assign_line_ids(backlog, existing))
        incoming_keys = incoming.select(*DEDUP_KEY).distinct()
        existing_matches = null_safe_join(
            existing, incoming_keys, DEDUP_KEY, "left_semi"
        )
        duplicates = stage(
            find_duplicates(
                existing_matches.unionByName(incoming, allowMissingColumns=True),
                *LINEAGE_COLUMNS
            )
        )
        rows_by_table = {
            DUPLICATE_INTEREST: duplicates,
            INTEREST: incoming.join(duplicates, "linea", "left_anti"),
        }
        warehouse.add_all(rows_by_table, warehouse.new_batch())


def find_statement_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return statements that gained movements, with their previous count and net balance (null if new)."""
    previous = before.selectExpr(
        *STATEMENTS.key,
        "cantidad_movimientos AS previous_count",
        "saldo_neto AS previous_net"
    )
    joined = after.drop(GENERATED_AT).join(previous, list(STATEMENTS.key), "left")
    return joined.filter("NOT (cantidad_movimientos <=> previous_count)")


def _assign_line_ids(backlog: DataFrame, existing: DataFrame) -> DataFrame:
    max_line_id = existing.agg(null_to_zero(F.max("linea"))).scalar()
    return with_running_measures(
        backlog, [], LINEAGE_COLUMNS, linea=row_number()
    ).withColumn("linea", max_line_id + col("linea"))
