"""Daily reports on settled requests."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, when

from arqueo.functions.numbers import TOTAL, total
from arqueo.plans.ledger.postings import applied, net_inflow
from arqueo.plans.ledger.vocabulary import (
    BILL_PAYMENT,
    DEPOSIT,
    OPENING,
    TRANSFER,
    WITHDRAWAL,
    is_operation,
)

_FLOWS = {
    "deposits": DEPOSIT,
    "opening_deposits": OPENING,
    "bill_payments": BILL_PAYMENT,
    "withdrawals": WITHDRAWAL,
    "transfers": TRANSFER,
}


def build_trial_balance(outcomes: DataFrame, starting_accounts: DataFrame) -> DataFrame:
    """Return daily amounts by operation type, with opening and closing balances summed over all accounts."""
    daily_totals = (
        applied(outcomes)
        .groupBy(col("recibida_en").cast("date").alias("fecha"))
        .agg(
            *(
                total(when(is_operation(operation), col("monto"))).alias(name)
                for name, operation in _FLOWS.items()
            ),
            total(net_inflow()).alias("net"),
        )
    )
    # The unpartitioned window is safe because there is only one row per calendar day.
    closing = starting_accounts.agg(total("saldo_final")).scalar() + F.sum("net").over(
        Window.orderBy("fecha")
    )
    return daily_totals.withColumn("closing_total", closing.cast(TOTAL)).select(
        "fecha",
        (col("closing_total") - col("net")).cast(TOTAL).alias("opening_total"),
        *_FLOWS,
        "closing_total",
    )


def build_rejection_report(outcomes: DataFrame) -> DataFrame:
    """Aggregate requests, distinct accounts and requested amounts by day, operation type and result code.

    ``share`` is the result code's fraction of that day's requests for the operation type.
    """
    request_date = col("recibida_en").cast("date").alias("fecha")
    counts = outcomes.groupBy(request_date, "operacion", "resultado").agg(
        count("*").alias("requests"),
        count_distinct("cuenta_id").alias("accounts"),
        total("monto").alias("total_monto"),
    )
    daily_operation_window = Window.partitionBy("fecha", "operacion")
    return counts.withColumn(
        "share", col("requests") / F.sum("requests").over(daily_operation_window)
    )
