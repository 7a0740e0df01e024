"""Deduplicate messages by id for topics with at-least-once delivery."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct

from arqueo.operators.ranking import first_per_key
from arqueo.plans.messages.topics import EVENTS, Topic
from arqueo.sources.tables import ARRIVAL_ORDER, Table
from arqueo.sources.warehouse import Warehouse
from arqueo.streaming.subscriber import BatchSubscriber


class DeduplicatingSubscriber(BatchSubscriber):
    """A subscriber that processes only the first delivery of each id, however late duplicates arrive.

    The streaming state holds only a delivery count per id, which is unioned with the deliveries. An id is
    new when its count in the batch equals its cumulative count. Its earliest delivery is then selected
    within the batch, whereas ``dropDuplicates`` would keep an arbitrary one.
    """

    output_mode = "update"
    topic: Topic = EVENTS
    fields: tuple[str, ...]

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        deliveries_df = self.topic.deliveries(stream_df)
        id_column = self.topic.id_column
        counts_df = deliveries_df.groupBy(id_column).agg(count("*").alias("ever"))
        payloads_df = deliveries_df.select(
            id_column, struct(*ARRIVAL_ORDER, *self.fields).alias("delivery")
        )
        return counts_df.unionByName(payloads_df, allowMissingColumns=True)

    def materialise(self, batch_df: DataFrame) -> DataFrame:
        is_new = (count("delivery") == F.max("ever")).alias("is_new")
        deduplicated_df = (
            batch_df.groupBy(self.topic.id_column)
            .agg(F.min("delivery").alias("first"), is_new)
            .filter("is_new")
        )
        return super().materialise(
            deduplicated_df.select(self.topic.id_column, "first.*")
        )


class BoundedStateDeduplicator(BatchSubscriber):
    """Deduplicates and forwards events, expiring ids after ``retention``, measured in arrival time.

    State stays bounded on an unbounded topic. The trade-off is that a duplicate arriving after the
    retention period may be forwarded again.
    """

    name = "deduplicador"
    PASSED = EVENTS.table("eventos_transmitidos")
    # Single-row watermark table: ids of events received before this time have expired.
    _HORIZONS = Table("horizontes_del_deduplicador", "horizon timestamp_ntz")

    def __init__(self, warehouse: Warehouse, retention: timedelta = timedelta(hours=1)):
        super().__init__(warehouse)
        self.memory = retention

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return EVENTS.deliveries(stream_df)

    def store(self, batch_df: DataFrame, batch_number: int) -> None:
        deduplicated_df = first_per_key(batch_df, ["evento_id"], ARRIVAL_ORDER)
        self.warehouse.add(
            self.PASSED,
            deduplicated_df.join(
                self.remembered(batch_number), "evento_id", "left_anti"
            ),
            batch_number,
        )
        cutoffs_df = batch_df.select(
            (col("recibido_en") - lit(self.memory)).alias("horizon")
        )
        watermark_df = cutoffs_df.union(
            self.warehouse.read(self._HORIZONS, before=batch_number)
        ).agg(F.max("horizon"))
        self.warehouse.replace(
            self._HORIZONS, watermark_df.toDF("horizon"), batch_number
        )

    def remembered(self, before: int | None = None) -> DataFrame:
        """Return the unexpired ids of forwarded events. The watermark filter lets the scan skip older files."""
        forwarded_df = self.warehouse.read(self.PASSED, before=before)
        watermark_df = self.warehouse.read(self._HORIZONS, before=before).dropna()
        for (watermark,) in watermark_df.selectExpr(
            "CAST(horizon AS string)"
        ).collect():
            forwarded_df = forwarded_df.filter(
                f"recibido_en IS NULL OR recibido_en >= TIMESTAMP_NTZ '{watermark}'"
            )
        return forwarded_df.select("evento_id")
