"""Control totals for reconciling the output tables, and a dry run that counts input rows by outcome."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit

from arqueo.functions.numbers import TOTAL, total
from arqueo.operators.parallel import run_concurrently
from arqueo.plans.migration.history import StepCounts
from arqueo.plans.migration.interest import DEDUP_KEY
from arqueo.plans.migration.layouts import INTEREST_JOB, TRANSACTIONS_JOB, Layout
from arqueo.plans.migration.rejects import malformed_text, read_reject_log
from arqueo.plans.migration.tables import (
    DAILY_SUMMARY,
    INTEREST,
    MOVEMENTS,
    STATEMENTS,
    TRANSACTIONS,
)
from arqueo.plans.migration.vocabulary import ANOMALY, UNCLASSIFIED
from arqueo.settings import FIRST_ONLINE_ACCOUNT
from arqueo.sources.tables import STORED_ACCOUNTS
from arqueo.sources.warehouse import Warehouse

# Key columns used to deduplicate valid rows in each job's detail table.
_KEY_COLUMNS_BY_JOB = {TRANSACTIONS_JOB: ("id",), INTEREST_JOB: DEDUP_KEY}


class TotalsMismatchError(Exception):
    """Raised when a summary table does not reconcile with its detail table."""


def compute_control_totals(warehouse: Warehouse) -> DataFrame:
    """Compute a row count, sum and control metric per output table. Identical runs produce identical totals."""
    read = warehouse.read
    account_count = count_distinct("cuenta_id")
    migrated_accounts = read(STORED_ACCOUNTS).filter(
        col("cuenta_id") < FIRST_ONLINE_ACCOUNT
    )

    def summarize(
        table_name: str, df: DataFrame, amount_sum: Column, control_metric: Column
    ) -> DataFrame:
        metrics = df.agg(
            count("*").alias("filas"),
            amount_sum.alias("suma"),
            control_metric.alias("control"),
        )
        return metrics.selectExpr(
            f"'{table_name}' AS tabla",
            "filas",
            "suma",
            "coalesce(control, 0) AS control",
        )

    return reduce(
        DataFrame.union,
        (
            summarize(
                TRANSACTIONS.name,
                read(TRANSACTIONS),
                total("monto"),
                count_if(col("estado") == ANOMALY),
            ),
            summarize(
                DAILY_SUMMARY.name,
                read(DAILY_SUMMARY),
                total("monto_total"),
                F.sum("cantidad_anomalias"),
            ),
            summarize(
                INTEREST.name, read(INTEREST), total("interes_mensual"), account_count
            ),
            summarize(
                "cuentas_migradas",
                migrated_accounts,
                total("saldo_final"),
                F.sum("registros_procesados"),
            ),
            summarize(MOVEMENTS.name, read(MOVEMENTS), total("monto"), account_count),
            summarize(
                STATEMENTS.name, read(STATEMENTS), total("saldo_neto"), account_count
            ),
            summarize(
                "errores_batch",
                read_reject_log(warehouse),
                lit(None).cast(TOTAL),
                count_distinct("motivo"),
            ),
        ),
    )


def verify_summary(warehouse: Warehouse, job: str) -> None:
    """Raise ``TotalsMismatchError`` if the job's summary and detail disagree on record count or total amount."""
    read = warehouse.read
    if job == TRANSACTIONS_JOB:
        detail = read(TRANSACTIONS).selectExpr("1", "monto")
        summary = read(DAILY_SUMMARY).selectExpr("total_transacciones", "monto_total")
    elif job == INTEREST_JOB:
        is_migrated = col("cuenta_id") < FIRST_ONLINE_ACCOUNT
        detail = read(INTEREST).filter(is_migrated).selectExpr("1", "interes_mensual")
        summary = (
            read(STORED_ACCOUNTS)
            .filter(is_migrated)
            .selectExpr("registros_procesados", "interes_total")
        )
    else:
        detail = read(MOVEMENTS).selectExpr(
            "1", f"IF(tipo_movimiento = '{UNCLASSIFIED}', NULL, monto)"
        )
        summary = read(STATEMENTS).selectExpr(
            "cantidad_movimientos",
            "total_depositos + total_retiros + total_compras + total_pagos",
        )
    signed_df = detail.toDF("filas", "suma").union(
        summary.toDF("filas", "suma").selectExpr("-filas", "-suma")
    )
    count_diff, amount_diff = signed_df.agg(F.sum("filas"), F.sum("suma")).first()
    if count_diff or amount_diff:
        raise TotalsMismatchError(
            f"{job}: the detail exceeds the summary by {count_diff} rows and {amount_diff} pesos"
        )


def dry_run(layout: Layout, raw: DataFrame) -> StepCounts:
    """Count the rows of ``raw`` by load outcome without writing any tables."""
    valid_df = layout.clean(layout.parse(raw))
    key_columns = _KEY_COLUMNS_BY_JOB.get(layout.job)
    record_counts = (
        valid_df.groupBy(*key_columns).count()
        if key_columns
        else valid_df.selectExpr("1 AS count")
    )
    (rows_read, malformed), (valid, written) = run_concurrently(
        raw.sparkSession,
        raw.agg(count("*"), count(malformed_text(raw))).first,
        record_counts.selectExpr("coalesce(sum(count), 0)", "count(*)").first,
    )
    return StepCounts(
        rows_read, written, malformed, rows_read - malformed - valid, valid - written
    )
