"""Reconciliation of stored operations against delivered messages, and the security review queue."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from arqueo.functions.numbers import total
from arqueo.operators.joins import lookup
from arqueo.operators.ranking import first_per_key
from arqueo.operators.running import row_number, with_running_measures
from arqueo.plans.ledger.references import stored_reference_or_name
from arqueo.plans.ledger.vocabulary import (
    DEPOSIT,
    PAYMENT_OPERATIONS,
    TRANSFER,
    WITHDRAWAL,
    effective_status,
)
from arqueo.plans.messages.topics import (
    HIGH_SEVERITY,
    TRANSFER_RECEIVED,
    TRANSFER_SENT,
    UNUSUAL_AMOUNT,
    amount_alert_id,
    transfer_event_ids,
)
from arqueo.sources.scratch import stage


def build_expected_events(payments: DataFrame, withdrawals: DataFrame) -> DataFrame:
    """Build the events that should have been published for the stored operations."""
    payment_type = col("tipo")
    reference = col("referencia")
    sent_id, received_id = transfer_event_ids(reference)
    account_id = when(payment_type == DEPOSIT, col("cuenta_destino")).otherwise(
        col("cuenta_origen")
    )
    event_structs = when(
        payment_type == TRANSFER,
        array(
            _event_struct(sent_id, lit(TRANSFER_SENT), col("cuenta_origen")),
            _event_struct(received_id, lit(TRANSFER_RECEIVED), col("cuenta_destino")),
        ),
    ).otherwise(array(_event_struct(reference, payment_type, account_id)))
    payment_events = payments.filter(payment_type.isin(*PAYMENT_OPERATIONS)).select(
        inline(event_structs),
        "monto",
        col("creado_en").alias("ocurrido_en"),
        col("pago_id").alias("operation_id"),
    )
    withdrawal_columns = (
        stored_reference_or_name(),
        lit(WITHDRAWAL),
        "cuenta_id",
        "monto",
        "ocurrido_en",
        "operacion_id",
    )
    return payment_events.union(withdrawals.select(*withdrawal_columns))


def find_undelivered_events(
    expected: DataFrame, first_deliveries: DataFrame
) -> DataFrame:
    """Find expected events that were never delivered, or whose id was first used by an event of another type."""
    delivered = first_deliveries.selectExpr(
        "evento_id", "tipo AS delivered_type", "true AS delivered"
    )
    cause = when(isnull("delivered"), "LOST").when(
        col("delivered_type") != col("tipo"), "SHADOWED"
    )
    undelivered = (
        lookup(expected, delivered, ["evento_id"])
        .withColumn("cause", cause)
        .filter("cause IS NOT NULL")
    )
    return first_per_key(
        undelivered, ["evento_id", "tipo"], ["ocurrido_en", "operation_id"]
    ).select(*expected.columns, "cause")


def audit_alert_coverage(
    payments: DataFrame, alerts: DataFrame, threshold: int
) -> DataFrame:
    """Reconcile expected and received unusual-amount alerts, returning a ``verdict`` for each."""
    large_payments = payments.filter(col("monto") >= threshold).withColumn(
        "alerta_id", amount_alert_id(col("referencia"))
    )
    expected = first_per_key(
        large_payments, ["alerta_id"], ["creado_en", "pago_id"]
    ).select("alerta_id", "pago_id", "monto")
    received = alerts.filter(col("tipo") == UNUSUAL_AMOUNT).selectExpr(
        "alerta_id", "monto AS alerted", "recibido_en"
    )
    verdict = (
        when(isnull("recibido_en"), "MISSING")
        .when(isnull("pago_id"), "UNEXPECTED")
        .when(col("alerted") == col("monto"), "COVERED")
        .otherwise("AMOUNT_DIFFERS")
    )
    return expected.join(received, "alerta_id", "full").select(
        "alerta_id", verdict.alias("verdict"), "pago_id", "monto", "recibido_en"
    )


def build_review_queue(
    alerts: DataFrame, accounts: DataFrame, clients: DataFrame
) -> DataFrame:
    """Rank the accounts with alerts by high-severity alert count, then by total amount, both descending."""
    alert_stats = (
        alerts.filter("cuenta_id IS NOT NULL")
        .groupBy("cuenta_id")
        .agg(
            count("*").alias("alerts"),
            count_if(col("severidad") == HIGH_SEVERITY).alias("high_alerts"),
            total("monto").alias("total_monto"),
            F.max("detectada_en").alias("last_detected"),
        )
    )
    sort_key = expr(
        "struct(-high_alerts AS severity, -total_monto AS money, cuenta_id)"
    )
    ranked = with_running_measures(
        stage(alert_stats.withColumn("urgency", sort_key)),
        [],
        ["urgency"],
        priority=row_number(),
    )
    enriched = ranked.join(
        accounts.select("cuenta_id", effective_status().alias("estado"), "cliente_id"),
        "cuenta_id",
        "left",
    )
    return lookup(
        enriched,
        clients.select("cliente_id", "rut"),
        ["cliente_id"],
        spread_nulls_by="cuenta_id",
    ).selectExpr(
        "cuenta_id",
        "priority",
        *alert_stats.columns[1:],
        "estado",
        "IF(rut IS NULL, NULL, cliente_id) AS cliente_id",
        "rut",
    )


def _event_struct(event_id: Column, event_type: Column, account_id: Column) -> Column:
    return struct(
        event_id.alias("evento_id"),
        event_type.alias("tipo"),
        account_id.alias("cuenta_id"),
    )
