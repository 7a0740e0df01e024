"""Decoding of raw messages into typed tables, with a quarantine for invalid messages."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from arqueo.operators.parallel import run_concurrently
from arqueo.plans.messages.tables import DECODED_TABLES, QUARANTINED_MESSAGES
from arqueo.plans.messages.topics import ALERTS, EVENTS
from arqueo.sources.scratch import scratch_scope, stage
from arqueo.sources.warehouse import Warehouse


def decode_messages(warehouse: Warehouse, messages: DataFrame) -> None:
    """Overwrite the event and alert tables, and quarantine all other messages with their raw body and the reason."""
    unknown = messages.filter(~EVENTS.carries() & ~ALERTS.carries()).withColumn(
        "status", lit("UNKNOWN_TYPE")
    )
    parsed = EVENTS.inspect(messages).unionByName(
        ALERTS.inspect(messages), allowMissingColumns=True
    )
    is_valid = col("status").isin(EVENTS.status, ALERTS.status)
    with scratch_scope():
        staged = stage(parsed.withColumn("cuerpo", when(~is_valid, col("cuerpo"))))
        outputs = {
            table: staged.filter(col("status") == topic.status)
            for topic, table in DECODED_TABLES.items()
        }
        outputs[QUARANTINED_MESSAGES] = (
            staged.filter(~is_valid).select(*unknown.columns).union(unknown)
        )
        batch_id = warehouse.new_batch()
        writes = (
            partial(warehouse.replace, table, df, batch_id)
            for table, df in outputs.items()
        )
        run_concurrently(warehouse.spark, *writes)


def build_decoding_report(warehouse: Warehouse) -> DataFrame:
    """Return the status of every stored message and, for valid ones, the fields common to both topics."""
    events, alerts = (
        warehouse.read(table).selectExpr(
            "mensaje_id",
            f"'{topic.status}' AS status",
            f"{topic.id_column} AS id",
            "tipo",
            "cuenta_id",
            "monto",
            f"{topic.time_column} AS happened_at",
        )
        for topic, table in DECODED_TABLES.items()
    )
    quarantined = warehouse.read(QUARANTINED_MESSAGES).select("mensaje_id", "status")
    return events.union(alerts).unionByName(quarantined, allowMissingColumns=True)
