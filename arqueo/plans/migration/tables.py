"""Output table definitions for the migration."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import localtimestamp

from arqueo.sources.tables import Table

# Audit column recording when a summary row was last computed. A refresh updates it only for recomputed rows.
GENERATED_AT = "generado_en"

TRANSACTION_COLUMNS = """id bigint, fecha date, fecha_original string, monto decimal(15,2), tipo string,
    tipo_original string, estado string, observaciones string"""
INTEREST_COLUMNS = """cuenta_id bigint, nombre string, tipo_cuenta string, edad int, saldo_inicial decimal(18,2),
    tasa_anual decimal(6,3), interes_mensual decimal(18,2), saldo_final decimal(28,2), estado string,
    observaciones string"""
MOVEMENT_COLUMNS = """cuenta_id bigint, anio int, fecha date, fecha_original string, tipo_movimiento string,
    tipo_original string, monto decimal(18,2), descripcion string, estado string, observaciones string"""

# ``archivo`` and ``numero`` hold a row's source file and line number; they are null for migrated rows.
TRANSACTIONS = Table(
    "transacciones",
    f"{TRANSACTION_COLUMNS}, archivo string, numero bigint",
    key=("id",),
    sorted_by=("fecha",),
)
DAILY_SUMMARY = Table(
    "resumen_diario",
    f"""fecha date, total_transacciones bigint, monto_total decimal(28,2), monto_promedio decimal(18,2),
    monto_maximo decimal(18,2), cantidad_anomalias bigint, {GENERATED_AT} timestamp_ntz""",
)
LOADED_INTEREST = Table("intereses_cargados", f"linea bigint, {INTEREST_COLUMNS}")
INTEREST = Table("intereses_calculados", LOADED_INTEREST.ddl, sorted_by=("cuenta_id",))
OPENING_BALANCES = Table(
    "saldos_iniciales",
    """cuenta_id bigint, nombre string, tipo string, registros_procesados bigint, interes_total decimal(28,2),
    saldo_final decimal(28,2)""",
)
MOVEMENTS = Table(
    "movimientos_anuales",
    f"linea bigint, {MOVEMENT_COLUMNS}",
    sorted_by=("cuenta_id", "anio"),
)
STATEMENTS = Table(
    "estado_cuenta_anual",
    f"""cuenta_id bigint, anio int, cantidad_movimientos bigint, total_depositos decimal(28,2),
    total_retiros decimal(28,2), total_compras decimal(28,2), total_pagos decimal(28,2), saldo_neto decimal(28,2),
    movimientos_con_anomalia bigint, {GENERATED_AT} timestamp_ntz""",
    key=("cuenta_id", "anio"),
    sorted_by=("cuenta_id",),
)


def with_generated_at(df: DataFrame) -> DataFrame:
    """Add the current timestamp as ``generado_en``. The value is stable across task retries."""
    return df.withColumn(GENERATED_AT, localtimestamp())


def get_reject_table(job: str, step: str) -> Table:
    """Return the reject table for a job step. Each is overwritten independently, which keeps jobs isolated."""
    return Table(
        f"errores_batch/{job}/{step}",
        """job string, step string, linea bigint, fase string, motivo string, registro string, clase_error string,
        ocurrido_en timestamp_ntz""",
    )
