"""Anomaly scoring of stored operations against per-account baselines.

Baselines are leave-one-out: they exclude the operation being scored. They are smoothed toward a
peer-group prior until the account has enough history, so new accounts are not biased toward low
or high scores. All baselines are built from sums, so hot accounts need no special skew handling.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    expm1,
    expr,
    get,
    greatest,
    hour,
    lit,
    log,
    log1p,
    var_pop,
    when,
)

from arqueo.functions.numbers import MONEY
from arqueo.functions.text import null_to_empty
from arqueo.operators.joins import lookup
from arqueo.sources.scratch import stage, stage_with_metrics
from arqueo.sources.tables import PAYMENTS, WITHDRAWALS

# Weight of the peer-group prior, as a pseudo-count of the account's own operations.
_PEER_WEIGHT = 4
# Floor on the standard deviation of log amounts, so a small change to a fixed payment such as rent is not flagged.
_MIN_STDDEV = 0.25
_HOURS_PER_SHIFT = 6
_SHIFTS = range(24 // _HOURS_PER_SHIFT)
# Scores are surprisal in nats; this threshold corresponds to about one operation in 3,000.
SUSPICIOUS_SCORE = 8.0


def get_account_operations(payments: DataFrame, withdrawals: DataFrame) -> DataFrame:
    """Union payments and withdrawals, attributing each to its origin account, or its destination if that is null."""
    payment_operations = payments.selectExpr(
        f"'{PAYMENTS.name}' AS source",
        "pago_id AS operation_id",
        "coalesce(cuenta_origen, cuenta_destino) AS cuenta_id",
        "tipo",
        "creado_en AS happened_at",
        "monto",
        "IF(cuenta_origen IS NULL, NULL, cuenta_destino) AS payee",
    )
    return payment_operations.union(
        withdrawals.selectExpr(
            f"'{WITHDRAWALS.name}'",
            "operacion_id",
            "cuenta_id",
            "tipo",
            "ocurrido_en",
            "monto",
            "NULL",
        )
    )


def compute_anomaly_scores(
    operations: DataFrame, accounts: DataFrame, threshold: int
) -> DataFrame:
    """Compute each operation's surprisal for amount, time of day and payee, and sum them into ``score``.

    ``missed_by_threshold`` flags suspicious operations whose amount is below the fixed alert threshold.
    """
    account_types = accounts.select("cuenta_id", col("tipo").alias("peer_group"))
    features, metrics = stage_with_metrics(
        lookup(
            operations, account_types, ["cuenta_id"], spread_nulls_by="operation_id"
        ).withColumns(
            {
                "peer_group": null_to_empty("peer_group"),
                "account": coalesce("cuenta_id", lit(-1)),
                "size": log1p(F.abs("monto")),
                "shift": (hour("happened_at") / _HOURS_PER_SHIFT).cast("int"),
            }
        ),
        shift_shares=array(
            *(avg((col("shift") == shift).cast("int")) for shift in _SHIFTS)
        ),
    )
    # Stage the peer statistics so Spark knows their size and can broadcast them when they are small.
    peer_stats = stage(
        features.groupBy("peer_group", "tipo").agg(
            avg("size").alias("peer_mean"), var_pop("size").alias("peer_var")
        )
    )
    amount_stats = features.groupBy("account", "tipo").agg(
        count("*").alias("n"),
        F.sum("size").alias("sum"),
        F.sum(col("size") ** 2).alias("squares"),
    )
    payee_counts = (
        features.filter("payee IS NOT NULL")
        .groupBy("account", "payee")
        .agg(count("*").alias("visits"))
    )
    payee_stats = payee_counts.groupBy("account").agg(
        F.sum("visits").alias("transfers"), count("*").alias("payees")
    )
    shift_counts = (
        features.groupBy("account").pivot("shift", list(_SHIFTS)).count().fillna(0)
    )
    account_stats = shift_counts.select(
        "account", array(*shift_counts.columns[1:]).alias("by_shift")
    ).join(payee_stats, "account", "left")

    enriched = lookup(
        features, amount_stats.join(account_stats, "account"), ["account", "tipo"]
    )
    enriched = lookup(
        enriched, payee_counts, ["account", "payee"], spread_nulls_by="operation_id"
    )
    enriched = lookup(enriched, peer_stats, ["peer_group", "tipo"])

    baseline_log_amount, amount_score = _amount_baseline_and_score()
    leave_one_out_count = expr(
        "aggregate(by_shift, -1L, (total, count) -> total + count)"
    )
    shift_prior = get(lit(list(metrics["shift_shares"])).cast("array<double>"), "shift")
    shift_prob = (get("by_shift", "shift") - 1 + _PEER_WEIGHT * shift_prior) / (
        leave_one_out_count + _PEER_WEIGHT
    )
    new_payee_prob = col("payees") / (col("transfers") + 1)
    score_components = {
        "amount_surprise": amount_score,
        "time_surprise": greatest(-log(shift_prob * len(_SHIFTS)), lit(0.0)),
        "payee_surprise": when(col("visits") == 1, -log(new_payee_prob)).otherwise(0.0),
    }
    score = sum(map(col, score_components))
    return enriched.withColumns(score_components).select(
        *operations.columns[:-1],
        expm1(baseline_log_amount).try_cast(MONEY).alias("usual_monto"),
        *score_components,
        score.alias("score"),
        ((score >= SUSPICIOUS_SCORE) & (col("monto") < threshold)).alias(
            "missed_by_threshold"
        ),
    )


def _amount_baseline_and_score() -> tuple[Column, Column]:
    """Return the baseline log amount per account and type, and the Gaussian surprisal of amounts above it."""
    log_amount = col("size")
    peer_mean = col("peer_mean")
    weight = col("n") - 1 + _PEER_WEIGHT
    mean = (col("sum") - log_amount + _PEER_WEIGHT * peer_mean) / weight
    mean_square = (
        col("squares") - log_amount**2 + _PEER_WEIGHT * (col("peer_var") + peer_mean**2)
    ) / weight
    variance = greatest(mean_square - mean**2, lit(_MIN_STDDEV**2))
    return mean, greatest(log_amount - mean, lit(0.0)) ** 2 / (2 * variance)
