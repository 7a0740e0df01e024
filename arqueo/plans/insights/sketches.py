"""Single-pass approximate aggregations that shuffle fixed-size, mergeable sketches instead of rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    count,
    count_if,
    date_format,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    trunc,
)

from arqueo.functions.numbers import MONEY, from_cents, to_cents

# Sketch sizes. Errors are about 0.0002 for ranks, 1% for distinct counts and 0.0002 of all rows for frequencies.
_KLL_K = 16_384
_HLL_LG_K = 14
_MAX_TRACKED_ACCOUNTS = 10_000


def estimate_amount_percentiles(
    payments: DataFrame, threshold: int, percentiles: Sequence[int] = (50, 90, 95, 99)
) -> DataFrame:
    """Estimate amount percentiles and count the payments of at least ``threshold``, per payment type and month.

    The KLL sketch stores integer cents, so every estimate is an actual payment amount.
    """
    monthly_sketches = payments.groupBy(
        "tipo", trunc(col("creado_en").cast("date"), "month").alias("month")
    ).agg(
        kll_sketch_agg_bigint(to_cents(col("monto")), _KLL_K).alias("sketch"),
        count("*").alias("payments"),
        count_if(col("monto") >= threshold).alias("at_threshold"),
    )
    cents = kll_sketch_get_quantile_bigint(
        "sketch", lit([percentile / 100 for percentile in percentiles])
    )
    estimates = arrays_zip(
        lit(list(percentiles)).alias("percentile"), cents.alias("cents")
    )
    return monthly_sketches.select("*", inline(estimates)).select(
        "tipo",
        "month",
        "percentile",
        from_cents(col("cents")).cast(MONEY).alias("monto"),
        "payments",
        "at_threshold",
    )


def active_accounts(movements: DataFrame) -> DataFrame:
    """Count movements and estimate distinct accounts per month, per year and overall from monthly HLL sketches."""
    monthly_sketches = movements.groupBy(trunc("fecha", "month").alias("month")).agg(
        count("*").alias("movements"),
        hll_sketch_agg("cuenta_id", _HLL_LG_K).alias("sketch"),
    )
    periods = array(
        date_format("month", "yyyy-MM"), date_format("month", "yyyy"), lit("all")
    )
    return (
        monthly_sketches.withColumn("period", explode(periods))
        .groupBy("period")
        .agg(
            F.sum("movements").alias("movements"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("accounts"),
        )
    )


def estimate_busiest_accounts(
    movements: DataFrame, min_share: float = 0.0015
) -> DataFrame:
    """Return accounts with at least an estimated ``min_share`` of all movements. At most ``1 / min_share`` qualify."""
    top_k = expr(
        f"approx_top_k(cuenta_id, {int(1.5 / min_share)}, {_MAX_TRACKED_ACCOUNTS})"
    )
    return (
        movements.agg(top_k.alias("top"), count("*").alias("total_movements"))
        .select(inline("top").alias("cuenta_id", "movements"), "total_movements")
        .filter(col("movements") >= min_share * col("total_movements"))
    )
