"""Message schemas, encoding and decoding for the event and alert topics."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, isnull, lit, struct, to_json, when

from arqueo.functions.dates import JSON_TIMESTAMP_OPTIONS
from arqueo.functions.json_fields import (
    AMOUNT,
    INTEGER,
    LOCAL_TIME,
    TEXT,
    JsonField,
    with_json_fields,
)
from arqueo.operators.ranking import first_per_key
from arqueo.sources.tables import ARRIVAL_ORDER, Table

TRANSFER_SENT = "TRANSFERENCIA_ENVIADA"
TRANSFER_RECEIVED = "TRANSFERENCIA_RECIBIDA"
UNUSUAL_AMOUNT = "MONTO_INUSUAL"
HIGH_SEVERITY = "ALTA"
# Event source channels.
CASH_MACHINE = "ATM"
BRANCH = "SUCURSAL"
PAYMENT_SERVICE = "PAGOS"


@dataclass(frozen=True)
class Topic:
    """A topic with its type header and payload schema. The first field must be the id and the last the timestamp."""

    name: str
    header: str
    status: str
    fields: tuple[JsonField, ...]

    @property
    def id_column(self) -> str:
        return self.fields[0].column

    @property
    def time_column(self) -> str:
        return self.fields[-1].column

    @property
    def columns(self) -> list[str]:
        """The column names of a decoded message."""
        return [*(field.column for field in self.fields), *ARRIVAL_ORDER]

    def table(self, name: str) -> Table:
        """Return a table definition for this topic's decoded messages."""
        payload_ddl = ", ".join(
            f"{field.column} {field.json_type.sql_type}" for field in self.fields
        )
        return Table(
            name, f"{payload_ddl}, recibido_en timestamp_ntz, mensaje_id bigint"
        )

    def carries(self) -> Column:
        """Return a null-safe predicate matching messages with this topic and type header."""
        return col("topico").eqNullSafe(self.name) & col("clase").eqNullSafe(
            self.header
        )

    def encode(self, df: DataFrame, message_id: Column) -> DataFrame:
        """Serialize rows with this topic's columns into messages with a JSON body."""
        payload = struct(
            *(col(field.column).alias(field.json_name) for field in self.fields)
        )
        return df.select(
            message_id.alias("mensaje_id"),
            col(self.time_column).alias("recibido_en"),
            lit(self.name).alias("topico"),
            lit(self.header).alias("clase"),
            to_json(payload, JSON_TIMESTAMP_OPTIONS).alias("cuerpo"),
        )

    def inspect(self, messages: DataFrame) -> DataFrame:
        """Parse this topic's messages and add ``status``: ``self.status`` if valid, else ``UNREADABLE`` or ``NO_ID``."""
        status = (
            when(~col("readable"), "UNREADABLE")
            .when(isnull(self.id_column), "NO_ID")
            .otherwise(self.status)
        )
        decoded = with_json_fields(
            messages.filter(self.carries()), col("cuerpo"), self.fields
        )
        return decoded.withColumn("status", status).drop("readable")

    def deliveries(self, messages: DataFrame) -> DataFrame:
        """Decode this topic's valid messages, including redeliveries. Also supports streaming DataFrames."""
        return (
            self.inspect(messages)
            .filter(col("status") == self.status)
            .select(*self.columns)
        )

    def first_deliveries(self, messages: DataFrame) -> DataFrame:
        """Decode valid messages and deduplicate them by id, keeping the earliest delivery."""
        return first_per_key(self.deliveries(messages), [self.id_column], ARRIVAL_ORDER)


EVENTS = Topic(
    "transaccion",
    "eventoTransaccion",
    "EVENT",
    (
        JsonField("eventoId", "evento_id", TEXT),
        JsonField("tipo", "tipo", TEXT),
        JsonField("cuentaId", "cuenta_id", INTEGER),
        JsonField("monto", "monto", AMOUNT),
        JsonField("saldoResultante", "saldo_resultante", AMOUNT),
        JsonField("referencia", "referencia", TEXT),
        JsonField("canal", "canal", TEXT),
        JsonField("ocurridoEn", "ocurrido_en", LOCAL_TIME),
    ),
)
ALERTS = Topic(
    "alertas",
    "alertaSeguridad",
    "ALERT",
    (
        JsonField("alertaId", "alerta_id", TEXT),
        JsonField("tipo", "tipo", TEXT),
        JsonField("severidad", "severidad", TEXT),
        JsonField("cuentaId", "cuenta_id", INTEGER),
        JsonField("monto", "monto", AMOUNT),
        JsonField("detalle", "detalle", TEXT),
        JsonField("detectadaEn", "detectada_en", LOCAL_TIME),
    ),
)


def transfer_event_ids(reference: Column) -> tuple[Column, Column]:
    """Return the ids of a transfer's origin and destination events."""
    return concat(reference, lit("-O")), concat(reference, lit("-D"))


def amount_alert_id(reference: Column) -> Column:
    """Return the alert id for a large payment."""
    return concat(lit("ALR-"), reference)
