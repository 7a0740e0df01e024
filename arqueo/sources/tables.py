"""The bank's input tables. Schemas are declared, never inferred."""

import re
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import islice
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from arqueo.sources.files import Folder, get_stream_options

# Spark never splits a file below this size, although far less compressed text justifies its own task.
_SMALLEST_SPLIT_BYTES = 4 << 20
_TEXT_BYTES_PER_TASK = 128 << 10


@dataclass(frozen=True)
class Table:
    """A table's name and schema.

    Tables with a ``key`` are upserted: later rows replace earlier ones. Raw text tables are
    repartitioned on ``spread_by``, columns that identify a row, to distribute parsing evenly.
    Each stored file is ``sorted_by`` the columns that readers filter on, to enable Parquet page skipping.
    """

    name: str
    ddl: str
    key: tuple[str, ...] = ()
    spread_by: tuple[str, ...] = ()
    sorted_by: tuple[str, ...] = ()

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.ddl)

    def scan(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read ``<data_dir>/<name>.parquet``, which may be a single file or a folder."""
        return spark.read.schema(self.ddl).parquet(self.files(spark, data_dir).path)

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Scan the table, repartitioning raw text only if there are far fewer input splits than cores."""
        df = self.scan(spark, data_dir)
        num_partitions = (
            _estimate_parsing_tasks(self.files(spark, data_dir))
            if self.spread_by
            else None
        )
        return df.repartition(num_partitions, *self.spread_by) if num_partitions else df

    def files(self, spark: SparkSession, data_dir: str) -> Folder:
        return Folder(spark, f"{data_dir}/{self.name}.parquet")

    def read_stream(self, folder: Folder) -> DataFrame:
        """Stream existing and new Parquet files from ``folder`` and its subfolders."""
        return (
            folder.spark.readStream.schema(self.ddl)
            .options(**get_stream_options(folder.spark))
            .parquet(folder.path)
        )

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with this schema that the optimizer can prune from any plan."""
        null_exprs = (
            f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
            for field in self.schema
        )
        return spark.sql(f"SELECT {', '.join(null_exprs)} WHERE false")

    def with_wide(self, *amount_columns: str) -> "Table":
        """Return a copy with ``amount_columns`` widened to ``decimal(28,2)`` so they can hold sums."""
        ddl = re.sub(
            rf"\b({'|'.join(amount_columns)}) decimal\(18,2\)",
            r"\1 decimal(28,2)",
            self.ddl,
        )
        return replace(self, ddl=ddl)


def _estimate_parsing_tasks(folder: Folder) -> int | None:
    """Estimate the task count for parsing the files, or return ``None`` if it is under twice the split count."""
    num_cores = folder.spark.sparkContext.defaultParallelism
    file_sizes = list(islice(folder.file_sizes(), num_cores))
    num_splits = sum(ceil(size / _SMALLEST_SPLIT_BYTES) for size in file_sizes)
    num_tasks = min(num_cores, sum(file_sizes) // _TEXT_BYTES_PER_TASK)
    return num_tasks if num_tasks >= 2 * num_splits > 0 else None


LEGACY_TRANSACTIONS = Table(
    "transacciones_csv",
    "linea bigint, id string, fecha string, monto string, tipo string",
    spread_by=("linea",),
)
LEGACY_INTEREST = Table(
    "intereses_csv",
    "linea bigint, cuenta_id string, nombre string, saldo string, edad string, tipo string",
    spread_by=("linea",),
)
LEGACY_MOVEMENTS = Table(
    "movimientos_csv",
    "linea bigint, cuenta_id string, fecha string, transaccion string, monto string, descripcion string",
    spread_by=("linea",),
)
DELIVERED_LINES = Table(
    "entregas",
    "archivo string, numero bigint, texto string",
    spread_by=("archivo", "numero"),
)
CLIENTS = Table(
    "clientes",
    """cliente_id bigint, rut string, nombre string, email string, telefono string, direccion string,
    fecha_nacimiento date, segmento string, estado string, creado_en timestamp_ntz, actualizado_en timestamp_ntz""",
)
ACCOUNTS = Table(
    "cuentas",
    """cuenta_id bigint, cliente_id bigint, nombre string, tipo string, estado string, saldo_final decimal(18,2),
    registros_procesados bigint, interes_total decimal(18,2), abierta_en timestamp_ntz, cerrada_en timestamp_ntz,
    actualizado_en timestamp_ntz""",
)
PAYMENTS = Table(
    "pagos",
    """pago_id bigint, referencia string, tipo string, cuenta_origen bigint, cuenta_destino bigint,
    monto decimal(18,2), glosa string, saldo_resultante decimal(18,2), creado_en timestamp_ntz""",
)
WITHDRAWALS = Table(
    "operaciones_atm",
    """operacion_id bigint, referencia string, tipo string, cuenta_id bigint, monto decimal(18,2),
    saldo_anterior decimal(18,2), saldo_resultante decimal(18,2), ocurrido_en timestamp_ntz""",
)
REQUESTS = Table(
    "solicitudes",
    """solicitud_id bigint, recibida_en timestamp_ntz, operacion string, cuenta_id bigint, cuenta_destino bigint,
    cliente_id bigint, monto decimal(18,2), referencia string, glosa string, terminal string, tipo string,
    estado string""",
)
CLIENT_REQUESTS = Table(
    "solicitudes_cliente",
    """solicitud_id bigint, recibida_en timestamp_ntz, operacion string, cliente_id bigint, rut string,
    nombre string, email string, telefono string, direccion string, fecha_nacimiento date, segmento string,
    estado string""",
)
MESSAGES = Table(
    "mensajes",
    "mensaje_id bigint, recibido_en timestamp_ntz, topico string, clase string, cuerpo string",
    spread_by=("mensaje_id",),
)
ATM_LOG = Table(
    "auditoria_atm",
    "linea_id bigint, registrado_en timestamp_ntz, texto string",
    spread_by=("linea_id",),
)

# Sort keys for the order in which requests are applied and the order in which subscribers receive messages.
REQUEST_ORDER = ("recibida_en", "solicitud_id")
ARRIVAL_ORDER = ("recibido_en", "mensaje_id")

# The warehouse's account table. Balances are sums, so they need higher precision than in the input.
STORED_ACCOUNTS = replace(
    ACCOUNTS.with_wide("saldo_final", "interes_total"),
    key=("cuenta_id",),
    sorted_by=("cuenta_id",),
)
