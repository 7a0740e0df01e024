"""Subscribers that persist messages from the transaction and alert topics."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from arqueo.plans.messages.notifications import build_notifications
from arqueo.plans.messages.tables import NOTIFICATIONS, RECORDED_ALERTS
from arqueo.plans.messages.topics import ALERTS, EVENTS
from arqueo.sources.warehouse import Warehouse
from arqueo.streaming.deduplication import DeduplicatingSubscriber
from arqueo.streaming.subscriber import Subscriber


class Notifier(DeduplicatingSubscriber):
    """Appends one customer notification per event."""

    name = "notificador"
    fields = ("tipo", "cuenta_id", "monto", "saldo_resultante", "canal")

    def store(self, batch_df: DataFrame, batch_number: int) -> None:
        self.warehouse.add(NOTIFICATIONS, build_notifications(batch_df), batch_number)


class AlertRecorder(DeduplicatingSubscriber):
    """Appends each security alert once."""

    name = "registro_alertas"
    topic = ALERTS
    fields = ("tipo", "severidad", "cuenta_id", "monto", "detalle", "detectada_en")

    def store(self, batch_df: DataFrame, batch_number: int) -> None:
        self.warehouse.add(RECORDED_ALERTS, batch_df, batch_number)


class EventArchive(Subscriber):
    """Archives every delivered event, including duplicates, using Spark's exactly-once file sink."""

    def __init__(self, warehouse: Warehouse, name: str):
        super().__init__(warehouse)
        self.name = name
        self._table = EVENTS.table(f"suscriptores/{name}")
        self._folder = warehouse.root / self._table.name

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return (
            EVENTS.deliveries(stream_df)
            .writeStream.format("parquet")
            .option("path", self._folder.path)
        )

    def events(self) -> DataFrame:
        spark = self.warehouse.spark
        if not self._folder.exists():
            return self._table.empty(spark)
        return spark.read.schema(self._table.ddl).parquet(self._folder.path)
