"""Account balances over time and amounts owed to billers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, desc, expr, trunc, when

from arqueo.functions.numbers import MONEY, TOTAL, null_to_zero, total
from arqueo.functions.text import normalised, null_to_empty
from arqueo.operators.running import (
    previous_non_null,
    with_running_measures,
    with_sliced_running_measures,
    cumulative_sum,
)
from arqueo.operators.slicing import hot_key_slice_id, with_slices
from arqueo.plans.balances.legs import LEG_ORDER
from arqueo.plans.ledger.vocabulary import BILL_PAYMENT
from arqueo.plans.migration.movements import INFLOW_TYPE, OUTFLOW_TYPES
from arqueo.sources.scratch import stage


def compute_running_balance(movements: DataFrame) -> DataFrame:
    """Return each movement's signed amount and running account balance, starting at zero with no yearly reset."""
    movement_type = col("tipo_movimiento")
    amount = col("monto")
    delta = (
        when(movement_type == INFLOW_TYPE, amount)
        .when(movement_type.isin(*OUTFLOW_TYPES), -amount)
        .otherwise(0)
        .cast(MONEY)
    )
    signed_movements = stage(
        movements.select("linea", "cuenta_id", "fecha", delta.alias("delta"))
    )
    balances = with_running_measures(
        signed_movements,
        ["cuenta_id"],
        ["fecha", "linea"],
        saldo=cumulative_sum(col("delta")),
    )
    return balances.withColumn("saldo", col("saldo").cast(TOTAL))


def compute_daily_balances(legs: DataFrame, accounts: DataFrame) -> DataFrame:
    """Compute opening and closing balances per account and active day, backwards from the current balance."""
    daily_totals = legs.groupBy(
        "cuenta_id", col("happened_at").cast("date").alias("fecha")
    ).agg(
        count("*").alias("legs"),
        total(expr("IF(is_credit, delta, NULL)")).alias("credits"),
        total(expr("IF(is_credit, NULL, -delta)")).alias("debits"),
    )
    # Each window partition has one row per day, regardless of how many legs the account has.
    net = col("credits") - col("debits")
    opening = null_to_zero("saldo_final") - F.sum(net).over(
        Window.partitionBy("cuenta_id").orderBy(desc("fecha"))
    )
    return (
        daily_totals.join(accounts.select("cuenta_id", "saldo_final"), "cuenta_id")
        .withColumn("opening", opening.cast(TOTAL))
        .select(
            *daily_totals.columns,
            "opening",
            (col("opening") + net).cast(TOTAL).alias("closing"),
        )
    )


def find_balance_discrepancies(legs: DataFrame) -> DataFrame:
    """Return legs whose stored balance differs from the previous stored balance plus the deltas since.

    In a consistent account, the offset between the stored balance and the cumulative sum of deltas
    is constant, so any change in that offset is a discrepancy.
    """
    sliced_legs = with_slices(legs, hot_key_slice_id(legs, ["cuenta_id"], LEG_ORDER))
    running_totals = with_sliced_running_measures(
        sliced_legs, ["cuenta_id"], LEG_ORDER, moved=cumulative_sum(col("delta"))
    )
    offsets = running_totals.filter("stated IS NOT NULL").withColumn(
        "offset", col("stated") - col("moved")
    )
    lagged_offsets = with_sliced_running_measures(
        offsets,
        ["cuenta_id"],
        LEG_ORDER,
        earlier_offset=previous_non_null(col("offset")),
    )
    return lagged_offsets.filter("offset <> earlier_offset").selectExpr(
        "source",
        "operation_id",
        "cuenta_id",
        "happened_at",
        f"CAST(earlier_offset + moved AS {TOTAL}) AS expected",
        "stated",
        f"CAST(offset - earlier_offset AS {TOTAL}) AS gap",
    )


def compute_biller_totals(payments: DataFrame) -> DataFrame:
    """Compute daily and month-to-date bill payment totals per biller, ignoring case and accents in biller names."""
    daily_totals = (
        payments.filter(col("tipo") == BILL_PAYMENT)
        .groupBy(
            normalised(null_to_empty("glosa")).alias("biller"),
            col("creado_en").cast("date").alias("fecha"),
        )
        .agg(
            count("*").alias("payments"),
            count_distinct("cuenta_origen").alias("payers"),
            total("monto").alias("total_monto"),
        )
    )
    month_window = Window.partitionBy("biller", trunc("fecha", "month")).orderBy(
        "fecha"
    )
    return daily_totals.withColumn(
        "month_to_date", F.sum("total_monto").over(month_window).cast(TOTAL)
    )
