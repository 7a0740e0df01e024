"""Account movements: validation, cleaning and aggregation into annual statements."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, isnull, when, year

from arqueo.functions.dates import parse_date
from arqueo.functions.numbers import (
    MONEY,
    TOTAL,
    extract_amount_literal,
    parse_integer,
    plain_notation,
    to_decimal,
    total,
    sign_before_rounding,
)
from arqueo.functions.text import (
    normalize_text,
    is_blank,
    concat_notes,
    null_to_empty,
    concat_parts,
)
from arqueo.operators.projection import evaluate_once
from arqueo.plans.migration.vocabulary import (
    ANOMALY,
    MISSING_ACCOUNT,
    MISSING_AMOUNT,
    REPAIRED,
    UNCLASSIFIED,
    VALID,
    ZERO_AMOUNT,
)

INFLOW_TYPE = "deposito"
OUTFLOW_TYPES = ("retiro", "compra", "pago")
MOVEMENT_TYPES = (INFLOW_TYPE, *OUTFLOW_TYPES)


def parse_movements(raw: DataFrame) -> DataFrame:
    """Parse the required fields into typed columns and record the first validation error in ``motivo``."""
    parsed = evaluate_once(
        raw.withColumn("amount_text", extract_amount_literal("monto")),
        number=parse_integer("cuenta_id"),
        date=parse_date("fecha"),
        amount=to_decimal(col("amount_text"), MONEY),
    )
    invalid_date_reason = concat_parts(
        "fecha invalida (",
        null_to_empty("fecha"),
        "): el movimiento no se puede imputar a un ejercicio",
    )
    return parsed.withColumn(
        "motivo",
        when(isnull("number"), MISSING_ACCOUNT)
        .when(isnull("date"), invalid_date_reason)
        .when(isnull("amount"), MISSING_AMOUNT),
    )


def clean_movements(parsed: DataFrame, *origin: str) -> DataFrame:
    """Clean the rows that passed validation and return them with the ``origin`` lineage columns first.

    The movement type determines the cash flow direction, so negative amounts are converted to absolute values.
    """
    sign = col("sign")
    is_description_blank = col("undescribed")
    is_known_type = col("kind").isin(*MOVEMENT_TYPES)
    is_negative, is_zero = sign < 0, sign == 0
    notes = concat_notes(
        when(
            is_negative,
            concat_parts(
                "monto negativo normalizado (origen: ",
                plain_notation(col("amount_text")),
                ")",
            ),
        ),
        when(is_zero, ZERO_AMOUNT),
        when(
            ~is_known_type,
            concat_parts(
                "tipo de movimiento fuera del catalogo (", col("tipo_original"), ")"
            ),
        ),
        when(is_description_blank, "descripcion ausente"),
    )
    return (
        parsed.filter("motivo IS NULL")
        .withColumns(
            {
                "tipo_original": null_to_empty("transaccion"),
                "sign": sign_before_rounding(col("amount_text"), col("amount")),
                "undescribed": is_blank("descripcion"),
            }
        )
        .withColumn("kind", normalize_text("tipo_original"))
        .select(
            *origin,
            col("number").cast("bigint").alias("cuenta_id"),
            year("date").alias("anio"),
            col("date").alias("fecha"),
            col("fecha").alias("fecha_original"),
            when(is_known_type, col("kind"))
            .otherwise(UNCLASSIFIED)
            .alias("tipo_movimiento"),
            "tipo_original",
            F.abs("amount").alias("monto"),
            when(is_description_blank, "SIN DESCRIPCION")
            .otherwise(col("descripcion"))
            .alias("descripcion"),
            when(is_zero | ~is_known_type, ANOMALY)
            .when(is_negative | is_description_blank, REPAIRED)
            .otherwise(VALID)
            .alias("estado"),
            notes.alias("observaciones"),
        )
    )


def build_movement_detail(raw: DataFrame) -> DataFrame:
    """Build the detail table from a legacy movements file. Duplicates are kept; ``linea`` identifies each row."""
    return clean_movements(parse_movements(raw), "linea")


def annual_statements(movements: DataFrame) -> DataFrame:
    """Aggregate movements by account and year. Unclassified movements are counted but excluded from the totals."""
    totals = {
        movement_type: total(
            expr(f"IF(tipo_movimiento = '{movement_type}', monto, NULL)")
        )
        for movement_type in MOVEMENT_TYPES
    }
    return movements.groupBy("cuenta_id", "anio").agg(
        count("*").alias("cantidad_movimientos"),
        *(
            amount.alias(f"total_{movement_type}s")
            for movement_type, amount in totals.items()
        ),
        (
            totals[INFLOW_TYPE]
            - sum(totals[movement_type] for movement_type in OUTFLOW_TYPES)
        )
        .cast(TOTAL)
        .alias("saldo_neto"),
        count_if(col("estado") == ANOMALY).alias("movimientos_con_anomalia"),
    )
