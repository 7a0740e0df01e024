"""Daily cash demand forecasting per terminal.

A terminal's forecast is its mean daily cash dispensed times a weekday seasonality factor. The factors
are pooled across all terminals, because a few weeks of history for a single terminal are mostly noise.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, inline, lit

from arqueo.functions.numbers import TOTAL, null_to_zero
from arqueo.sources.scratch import stage_with_metrics

# Shrink each weekday factor towards 1 by adding this many average days as pseudo-observations.
_PRIOR_DAYS = 1.0


def backtest_cash_forecast(
    terminal_days: DataFrame, horizon_days: int = 14
) -> DataFrame:
    """Hold out the last ``horizon_days`` and return each terminal's forecast and actual cash for those days."""
    daily_cash, date_range = stage_with_metrics(
        terminal_days.select("terminal", "fecha", "cash_paid"),
        first=F.min("fecha"),
        last=F.max("fecha"),
    )
    test_dates = (
        [date_range["last"] - timedelta(offset) for offset in range(horizon_days)]
        if date_range["last"]
        else []
    )
    training_days = (
        (date_range["last"] - date_range["first"]).days + 1 - horizon_days
        if test_dates
        else 0
    )
    training_df = daily_cash.filter(col("fecha") < lit(min(test_dates, default=None)))

    cash_by_weekday = dict(
        training_df.groupBy(F.weekday("fecha"))
        .agg(F.sum("cash_paid").cast("double"))
        .collect()
    )
    daily_mean = sum(cash_by_weekday.values()) / max(training_days, 1)

    def estimate_factor(weekday: int) -> float:
        observed_days = len(
            range((weekday - date_range["first"].weekday()) % 7, training_days, 7)
        )
        relative_cash = (
            cash_by_weekday.get(weekday, 0.0) / daily_mean
            if daily_mean
            else observed_days
        )
        return (relative_cash + _PRIOR_DAYS) / (observed_days + _PRIOR_DAYS)

    date_factors = arrays_zip(
        lit(test_dates).cast("array<date>").alias("fecha"),
        lit([estimate_factor(day.weekday()) for day in test_dates])
        .cast("array<double>")
        .alias("factor"),
    )
    terminal_means = training_df.groupBy("terminal").agg(
        (F.sum("cash_paid").cast("double") / max(training_days, 1)).alias("level")
    )
    return (
        terminal_means.select("*", inline(date_factors))
        .join(daily_cash, ["terminal", "fecha"], "left")
        .select(
            "terminal",
            "fecha",
            null_to_zero("cash_paid").cast(TOTAL).alias("actual"),
            (col("level") * col("factor")).alias("forecast"),
        )
    )
