"""Reconciliation of the ATM audit log against the bank's stored withdrawals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    isnull,
    min_by,
    struct,
    when,
)

from arqueo.functions.numbers import null_to_zero
from arqueo.operators.parallel import run_concurrently
from arqueo.operators.ranking import first_per_key
from arqueo.plans.atm.audit_log import (
    CONFIRMED,
    LOG_ORDER,
    REQUESTED,
    parse_log,
    get_well_formed_lines,
)
from arqueo.sources.scratch import stage
from arqueo.sources.tables import ATM_LOG, Table
from arqueo.sources.warehouse import Warehouse

MATCHED = "MATCHED"

DISCREPANCIES = Table(
    "conciliacion_atm",
    "referencia string, cuenta_id bigint, monto decimal(18,2), requests bigint, confirmations bigint, verdict string",
)
MALFORMED_LINES = Table("auditoria_atm_descartada", ATM_LOG.ddl)


def reconcile_references(parsed_log: DataFrame, withdrawals: DataFrame) -> DataFrame:
    """Return one reconciliation result for each reference in the log or the stored withdrawals."""
    match_fields = struct("cuenta_id", "monto")
    logged_df = (
        get_well_formed_lines(parsed_log.filter("referencia IS NOT NULL"))
        .groupBy("referencia")
        .agg(
            count_if(col("kind") == REQUESTED).alias("requests"),
            count_if(col("kind") == CONFIRMED).alias("confirmations"),
            min_by(match_fields, struct(*LOG_ORDER)).alias("earliest"),
            F.min(match_fields).alias("lowest"),
            F.max(match_fields).alias("highest"),
        )
    )
    stored_df = first_per_key(
        withdrawals, ["referencia"], ["ocurrido_en", "operacion_id"]
    ).select("referencia", match_fields.alias("stored"))
    is_confirmed = col("confirmations") > 0
    match_status = (
        when(
            isnull("stored"),
            when(is_confirmed, "CONFIRMED_NOT_STORED").otherwise("NOT_APPLIED"),
        )
        .when(expr("lowest <> stored OR highest <> stored"), "MISMATCH")
        .when(is_confirmed, MATCHED)
        .otherwise("DEBITED_UNCONFIRMED")
    )
    return logged_df.join(stored_df, "referencia", "full").select(
        "referencia",
        *(
            coalesce(f"stored.{name}", f"earliest.{name}").alias(name)
            for name in ("cuenta_id", "monto")
        ),
        *(null_to_zero(name).alias(name) for name in ("requests", "confirmations")),
        match_status.alias("verdict"),
    )


def reconcile(
    warehouse: Warehouse, raw_log: DataFrame, withdrawals: DataFrame
) -> DataFrame:
    """Overwrite the discrepancy and malformed-line tables, and return all reconciliation results."""
    parsed_log = parse_log(raw_log)
    batch_id = warehouse.new_batch()
    results, _ = run_concurrently(
        warehouse.spark,
        lambda: stage(reconcile_references(parsed_log, withdrawals)),
        lambda: warehouse.replace(
            MALFORMED_LINES, parsed_log.filter("kind IS NULL").distinct(), batch_id
        ),
    )
    warehouse.replace(
        DISCREPANCIES, results.filter(col("verdict") != MATCHED), batch_id
    )
    return results
