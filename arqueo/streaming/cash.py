"""Subscribers that monitor cash withdrawals.

Spark's session windows and stream-stream joins require a watermark and drop data that arrives after it.
These subscribers store per-period aggregates instead, so they accept arbitrarily late data, and a hot
account or reference adds one row per period rather than one per event. Each batch reads only the
aggregates near its own periods, letting the scan skip older batches, and appends only the changed rows.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    floor,
    lit,
    log2,
)

from arqueo.functions.dates import periods_since_year_one
from arqueo.functions.numbers import total
from arqueo.operators.joins import lookup
from arqueo.plans.atm.audit_log import CONFIRMED, REQUESTED, parse_log
from arqueo.plans.ledger.vocabulary import WITHDRAWAL
from arqueo.sources.tables import Table
from arqueo.sources.warehouse import Warehouse
from arqueo.streaming.deduplication import DeduplicatingSubscriber
from arqueo.streaming.subscriber import BatchSubscriber

_BURST_SCHEMA = "cuenta_id bigint, started timestamp_ntz, ended timestamp_ntz, withdrawals bigint, total_monto decimal(28,2)"

# Requests that were unconfirmed on arrival, and the subset that was confirmed in a later batch.
UNCONFIRMED_WITHDRAWALS = Table(
    "retiros_sin_confirmar",
    """linea_id bigint, registrado_en timestamp_ntz, terminal string, cuenta_id bigint, monto decimal(18,2),
    referencia string, period bigint""",
)
LATE_CONFIRMED_WITHDRAWALS = Table(
    "retiros_confirmados_despues", UNCONFIRMED_WITHDRAWALS.ddl
)

# Bursts of any length. An extended burst is appended as a new version whose time range contains those it supersedes.
BURST_VERSIONS = Table(
    "versiones_de_rafagas", f"{_BURST_SCHEMA}, first_period bigint, last_period bigint"
)
_CONFIRMATION_PERIODS = Table(
    "confirmaciones_por_periodo",
    "referencia string, period bigint, earliest timestamp_ntz, latest timestamp_ntz",
)


class BurstDetector(DeduplicatingSubscriber):
    """Detects bursts of at least ``min_withdrawals`` on one account, each less than ``gap`` after the previous one."""

    name = "rafagas_de_retiros"
    fields = ("tipo", "cuenta_id", "monto", "ocurrido_en")

    def __init__(
        self,
        warehouse: Warehouse,
        gap: timedelta = timedelta(minutes=10),
        min_withdrawals: int = 3,
    ):
        super().__init__(warehouse)
        self.gap = gap
        self.shortest = min_withdrawals

    def store(self, batch_df: DataFrame, batch_number: int) -> None:
        withdrawals_df = batch_df.filter(col("tipo") == WITHDRAWAL).dropna(
            subset=["cuenta_id", "ocurrido_en"]
        )
        events_df = withdrawals_df.selectExpr(
            "cuenta_id",
            "ocurrido_en AS started",
            "ocurrido_en AS ended",
            "1 AS withdrawals",
            "monto AS total_monto",
        ).withColumn("period", self._period("started"))
        updated_bursts_df = self._grown_runs(
            self._runs_near(events_df, batch_number), events_df
        )
        period_columns = {
            "first_period": self._period("started"),
            "last_period": self._period("ended"),
        }
        self.warehouse.add(
            BURST_VERSIONS, updated_bursts_df.withColumns(period_columns), batch_number
        )

    def bursts(self) -> DataFrame:
        """Return the latest version of each burst that meets the minimum withdrawal count."""
        versions_df = self.warehouse.read(BURST_VERSIONS).drop(
            "first_period", "last_period"
        )
        return _drop_nested_bursts(
            versions_df.filter(col("withdrawals") >= self.shortest)
        )

    def _runs_near(self, events_df: DataFrame, batch_number: int) -> DataFrame:
        """Return the bursts from earlier batches that this batch's withdrawals could extend."""
        versions_df = self.warehouse.read(BURST_VERSIONS, before=batch_number)
        candidates_df = versions_df.filter(
            _period_overlap_filter(events_df, "first_period", "last_period")
        )
        return _drop_nested_bursts(
            candidates_df.join(
                events_df.select("cuenta_id").distinct(), "cuenta_id", "left_semi"
            )
        )

    def _grown_runs(self, bursts_df: DataFrame, events_df: DataFrame) -> DataFrame:
        """Sessionize the new withdrawals and return the bursts that they create, extend or merge."""
        # Periods are as long as the gap, so withdrawals in the same period always belong to the same burst.
        intervals_df = _merge_bursts(events_df, "period").unionByName(
            bursts_df, allowMissingColumns=True
        )
        account_window = Window.partitionBy("cuenta_id").orderBy("started")
        is_new_session = col("started") - _max_previous_end(account_window) >= lit(
            self.gap
        )
        sessionized_df = intervals_df.withColumn(
            "run", count_if(is_new_session).over(account_window)
        )
        return _merge_bursts(
            sessionized_df, "run", count("period").alias("new_parts")
        ).filter("new_parts > 0")

    def _period(self, timestamp_column: str) -> Column:
        return periods_since_year_one(timestamp_column, self.gap)


class ConfirmationMonitor(BatchSubscriber):
    """Tracks withdrawal requests that are not confirmed within ``timeout``. Log lines may arrive out of order."""

    name = "retiros_sin_confirmar"

    def __init__(
        self, warehouse: Warehouse, timeout: timedelta = timedelta(seconds=60)
    ):
        super().__init__(warehouse)
        self.patience = timeout

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return (
            parse_log(stream_df)
            .filter(col("kind").isin(REQUESTED, CONFIRMED))
            .drop("texto")
        )

    def store(self, batch_df: DataFrame, batch_number: int) -> None:
        logged_at = col("registrado_en")
        period = periods_since_year_one(logged_at, self.patience).alias("period")
        grouped_confirmations = batch_df.filter(col("kind") == CONFIRMED).groupBy(
            "referencia", period
        )
        bounds_df = grouped_confirmations.agg(
            F.min(logged_at).alias("earliest"), F.max(logged_at).alias("latest")
        )
        self.warehouse.add(_CONFIRMATION_PERIODS, bounds_df, batch_number)

        new_confirmations_df = self.warehouse.read_batch(
            _CONFIRMATION_PERIODS, batch_number
        )
        requests_df = batch_df.filter(col("kind") == REQUESTED).select(
            *UNCONFIRMED_WITHDRAWALS.schema.names[:-1], period
        )
        period_filter = _period_overlap_filter(
            batch_df.select(period), "period", "period"
        )
        confirmations_df = self.warehouse.read(
            _CONFIRMATION_PERIODS, before=batch_number + 1
        ).filter(period_filter)
        pending_df = self.warehouse.read(
            UNCONFIRMED_WITHDRAWALS, before=batch_number
        ).filter(period_filter)
        changes = {
            UNCONFIRMED_WITHDRAWALS: self._judged(requests_df, confirmations_df)
            .filter("NOT answered")
            .distinct(),
            LATE_CONFIRMED_WITHDRAWALS: self._judged(
                pending_df, new_confirmations_df
            ).filter("answered"),
        }
        self.warehouse.add_all(changes, batch_number)

    def unconfirmed(self) -> DataFrame:
        """Return the requests that are still unconfirmed. Redelivered log lines are deduplicated."""
        return (
            self.warehouse.read(UNCONFIRMED_WITHDRAWALS)
            .subtract(self.warehouse.read(LATE_CONFIRMED_WITHDRAWALS))
            .drop("period")
        )

    def _judged(self, requests_df: DataFrame, confirmations_df: DataFrame) -> DataFrame:
        """Add an ``answered`` flag, based on the last confirmation in the request's period or the first in the next."""
        bounds_df = (
            confirmations_df.selectExpr(
                "referencia",
                "stack(2, period, latest, NULL, period - 1, NULL, earliest) AS (period, own, next)",
            )
            .groupBy("referencia", "period")
            .agg(F.max("own").alias("own"), F.min("next").alias("next"))
        )
        is_confirmed = expr("own >= registrado_en") | (
            expr("next - registrado_en") <= lit(self.patience)
        )
        joined_df = lookup(requests_df, bounds_df, ["referencia", "period"])
        return joined_df.select(
            *requests_df.columns, coalesce(is_confirmed, lit(False)).alias("answered")
        )


def _period_overlap_filter(df: DataFrame, start_column: str, end_column: str) -> Column:
    """Build a predicate for period ranges that may overlap or be adjacent to a ``period`` in ``df``.

    The bounds are literals, to allow predicate pushdown. Periods are bucketed by lateness into at most
    64 ranges, so that a single late event does not force a scan of every period since.
    """
    lateness_bucket = floor(log2(df.agg(F.max("period")).scalar() - col("period") + 1))
    bucketed_df = df.select("period", lateness_bucket.alias("lateness")).dropna()
    ranges = (
        bucketed_df.groupBy("lateness")
        .agg(F.min("period") - 1, F.max("period") + 1)
        .collect()
    )
    return expr(
        " OR ".join(
            f"{end_column} >= {low}L AND {start_column} <= {high}L"
            for _, low, high in ranges
        )
        or "false"
    )


def _merge_bursts(
    bursts_df: DataFrame, group_column: str, *extra_aggs: Column
) -> DataFrame:
    return bursts_df.groupBy("cuenta_id", group_column).agg(
        F.min("started").alias("started"),
        F.max("ended").alias("ended"),
        F.sum("withdrawals").alias("withdrawals"),
        total("total_monto").alias("total_monto"),
        *extra_aggs,
    )


def _drop_nested_bursts(bursts_df: DataFrame) -> DataFrame:
    """Drop bursts that are contained in a larger burst on the same account."""
    covered_until = _max_previous_end(
        Window.partitionBy("cuenta_id").orderBy("started", desc("withdrawals"))
    )
    coverage_df = bursts_df.withColumn("covered_until", covered_until)
    return coverage_df.filter("covered_until IS NULL OR covered_until < ended").drop(
        "covered_until"
    )


def _max_previous_end(window: WindowSpec) -> Column:
    return F.max("ended").over(window.rowsBetween(Window.unboundedPreceding, -1))
