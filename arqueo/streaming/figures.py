"""Subscribers that maintain running aggregates from the event topic. Late events are never dropped."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct

from arqueo.functions.numbers import total
from arqueo.operators.joins import lookup
from arqueo.sources.tables import Table
from arqueo.sources.warehouse import Warehouse
from arqueo.streaming.deduplication import DeduplicatingSubscriber

ACCOUNTING_TOTALS = Table(
    "totales_contables",
    "fecha date, tipo string, segmento string, event_count bigint, total_monto decimal(28,2), late_events bigint",
    key=("fecha", "tipo", "segmento"),
)
REPORTED_BALANCES = Table(
    "saldos_informados",
    "cuenta_id bigint, saldo decimal(18,2), evento_id string, ocurrido_en timestamp_ntz, event_count bigint",
    key=("cuenta_id",),
)


class Accounting(DeduplicatingSubscriber):
    """Aggregates totals by event date, event type and the account owner's segment."""

    name = "totales_contables"
    fields = ("tipo", "cuenta_id", "monto", "ocurrido_en")

    def __init__(
        self, warehouse: Warehouse, accounts_df: DataFrame, clients_df: DataFrame
    ):
        super().__init__(warehouse)
        segments_df = accounts_df.select("cuenta_id", "cliente_id").join(
            clients_df.select("cliente_id", "segmento"), "cliente_id"
        )
        self._segments = segments_df.drop("cliente_id")

    def store(self, batch_df: DataFrame, batch_number: int) -> None:
        event_date = col("ocurrido_en").cast("date")
        events_df = lookup(
            batch_df.filter(event_date.isNotNull()),
            self._segments,
            ["cuenta_id"],
            spread_nulls_by="evento_id",
        )
        partials_df = events_df.select(
            event_date.alias("fecha"),
            "tipo",
            coalesce("segmento", lit("SIN_CLIENTE")).alias("segmento"),
            lit(1).alias("event_count"),
            col("monto").alias("total_monto"),
            (col("recibido_en").cast("date") > event_date)
            .cast("int")
            .alias("late_events"),
        )
        count_aggs = (
            F.sum(name).alias(name) for name in ("event_count", "late_events")
        )
        self.accumulate(
            ACCOUNTING_TOTALS,
            partials_df,
            batch_number,
            total("total_monto").alias("total_monto"),
            *count_aggs
        )


class BalanceTracker(DeduplicatingSubscriber):
    """Tracks each account's latest reported balance by event time. An older event never overwrites a newer one."""

    name = "saldos_informados"
    fields = ("cuenta_id", "saldo_resultante", "ocurrido_en")

    def store(self, batch_df: DataFrame, batch_number: int) -> None:
        partials_df = batch_df.dropna(subset=self.fields).selectExpr(
            "cuenta_id",
            "saldo_resultante AS saldo",
            "evento_id",
            "ocurrido_en",
            "1 AS event_count",
        )
        latest_event = F.max(struct("ocurrido_en", "evento_id", "saldo"))
        latest_aggs = (
            latest_event[name].alias(name)
            for name in ("saldo", "evento_id", "ocurrido_en")
        )
        self.accumulate(
            REPORTED_BALANCES,
            partials_df,
            batch_number,
            *latest_aggs,
            F.sum("event_count").alias("event_count")
        )
