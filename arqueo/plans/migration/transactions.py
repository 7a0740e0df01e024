"""Daily transactions: validation, deduplication by ID and daily aggregation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, isnull, when

from arqueo.functions.dates import parse_date
from arqueo.functions.numbers import (
    MONEY,
    extract_amount_literal,
    mean_amount,
    parse_integer,
    plain_notation,
    to_decimal,
    total,
    sign_before_rounding,
)
from arqueo.functions.text import (
    normalize_text,
    concat_notes,
    null_to_empty,
    concat_parts,
)
from arqueo.operators.projection import evaluate_once
from arqueo.operators.ranking import first_per_key
from arqueo.plans.migration.vocabulary import (
    ANOMALY,
    MISSING_AMOUNT,
    UNCLASSIFIED,
    VALID,
    ZERO_AMOUNT,
)

TRANSACTION_TYPES = ("credito", "debito")


def parse_transactions(raw: DataFrame) -> DataFrame:
    """Parse the required fields into typed columns and record the first validation error in ``motivo``."""
    parsed = evaluate_once(
        raw.withColumn("amount_text", extract_amount_literal("monto")),
        number=parse_integer("id"),
        date=parse_date("fecha"),
        amount=to_decimal(col("amount_text"), "decimal(15,2)"),
    )
    return parsed.withColumn(
        "motivo",
        when(isnull("number"), "id de transaccion ausente o no numerico")
        .when(
            isnull("date"),
            concat_parts(
                "fecha invalida para un reporte diario (", null_to_empty("fecha"), ")"
            ),
        )
        .when(isnull("amount"), MISSING_AMOUNT),
    )


def clean_transactions(parsed: DataFrame, *origin: str) -> DataFrame:
    """Clean the rows that passed validation and return them with the ``origin`` lineage columns first.

    Rows with non-positive amounts or unknown types are kept and flagged as anomalies.
    """
    sign = col("sign")
    is_known_type = col("kind").isin(*TRANSACTION_TYPES)
    notes = concat_notes(
        when(
            sign < 0,
            concat_parts("monto negativo (", plain_notation(col("amount_text")), ")"),
        ),
        when(sign == 0, ZERO_AMOUNT),
        when(
            ~is_known_type,
            concat_parts("tipo fuera del catalogo (", col("tipo_original"), ")"),
        ),
    )
    return (
        parsed.filter("motivo IS NULL")
        .withColumns(
            {
                "tipo_original": null_to_empty("tipo"),
                "sign": sign_before_rounding(col("amount_text"), col("amount")),
            }
        )
        .withColumn("kind", normalize_text("tipo_original"))
        .select(
            *origin,
            col("number").cast("bigint").alias("id"),
            col("date").alias("fecha"),
            col("fecha").alias("fecha_original"),
            col("amount").alias("monto"),
            when(is_known_type, col("kind")).otherwise(UNCLASSIFIED).alias("tipo"),
            "tipo_original",
            when(is_known_type & (sign > 0), VALID).otherwise(ANOMALY).alias("estado"),
            notes.alias("observaciones"),
        )
    )


def get_latest_per_id(transactions: DataFrame, *origin: str) -> DataFrame:
    """Deduplicate transactions by ID, keeping the latest record according to the ``origin`` columns."""
    return first_per_key(transactions, ["id"], [desc(name) for name in origin])


def build_transaction_detail(raw: DataFrame) -> DataFrame:
    """Build the detail table from a legacy transactions file."""
    return get_latest_per_id(
        clean_transactions(parse_transactions(raw), "linea"), "linea"
    ).drop("linea")


def daily_summary(transactions: DataFrame) -> DataFrame:
    """Compute the daily count, sum, mean, maximum and anomaly count. All aggregates include anomalous rows."""
    return transactions.groupBy("fecha").agg(
        count("*").alias("total_transacciones"),
        total("monto").alias("monto_total"),
        mean_amount(F.sum("monto"), count("*")).alias("monto_promedio"),
        F.max("monto").cast(MONEY).alias("monto_maximo"),
        count_if(col("estado") == ANOMALY).alias("cantidad_anomalias"),
    )
