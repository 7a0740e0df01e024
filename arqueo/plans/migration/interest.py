"""Monthly interest: validation, repair, deduplication and aggregation into accounts."""

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    expr,
    isnotnull,
    isnull,
    lit,
    map_from_arrays,
    try_element_at,
    when,
)

from arqueo.functions.numbers import (
    MONEY,
    TOTAL,
    extract_amount_literal,
    parse_integer,
    to_decimal,
    total,
)
from arqueo.functions.text import (
    normalize_text,
    equals_normalized,
    is_blank,
    concat_notes,
    null_to_empty,
    concat_parts,
)
from arqueo.operators.joins import null_safe_join
from arqueo.operators.projection import evaluate_once
from arqueo.operators.ranking import first_per_key
from arqueo.plans.migration.vocabulary import MISSING_ACCOUNT, REPAIRED, VALID
from arqueo.settings import ANNUAL_RATES, FIRST_ONLINE_ACCOUNT

UNIDENTIFIED = "SIN IDENTIFICAR"
YOUNGEST, OLDEST = 18, 120

# Rows that match on these columns after repair are duplicates.
DEDUP_KEY = ("cuenta_id", "nombre", "saldo_inicial", "edad", "tipo_cuenta")


def parse_interest(
    raw: DataFrame, rates: Mapping[str, Decimal] = ANNUAL_RATES
) -> DataFrame:
    """Parse the required fields into typed columns and record the first validation failure in ``motivo``."""
    parsed = evaluate_once(
        raw.withColumns(
            {
                "amount_text": extract_amount_literal("saldo"),
                "tipo_cuenta": normalize_text("tipo"),
            }
        ),
        number=parse_integer("cuenta_id"),
        amount=to_decimal(col("amount_text"), MONEY),
        tasa_anual=_lookup_rate(col("tipo_cuenta"), rates),
    )
    return parsed.withColumn(
        "motivo",
        when(isnull("number"), MISSING_ACCOUNT)
        .when(
            isnull("amount"),
            "saldo ausente: no hay capital sobre el cual calcular interes",
        )
        .when(
            isnull("tasa_anual"),
            concat_parts(
                "tipo de cuenta no reconocido (",
                null_to_empty("tipo"),
                "): sin tasa aplicable",
            ),
        ),
    )


def clean_interest(parsed: DataFrame, *origin: str) -> DataFrame:
    """Return valid rows with their monthly interest, placing the ``origin`` lineage columns first.

    An invalid age or holder is repaired and flagged, since neither affects the calculation.
    """
    age = col("age")
    is_unidentified = col("unidentified")
    is_valid_age = age.between(YOUNGEST, OLDEST)
    notes = concat_notes(
        when(age.isNull(), "edad ausente").when(
            ~is_valid_age, concat_parts("edad fuera de rango (", age, ")")
        ),
        when(is_unidentified, "titular sin identificar"),
    )
    return (
        parsed.filter("motivo IS NULL")
        .withColumns(
            {
                "age": parse_integer("edad"),
                "unidentified": is_blank("nombre")
                | equals_normalized("nombre", "unknown"),
                "interes_mensual": _monthly_interest(
                    col("amount_text"), col("tasa_anual")
                ),
            }
        )
        .withColumn("observaciones", notes)
        .select(
            *origin,
            col("number").cast("bigint").alias("cuenta_id"),
            when(is_unidentified, UNIDENTIFIED)
            .otherwise(col("nombre"))
            .alias("nombre"),
            "tipo_cuenta",
            when(is_valid_age, age).alias("edad"),
            col("amount").alias("saldo_inicial"),
            "tasa_anual",
            "interes_mensual",
            expr("amount + interes_mensual").cast(TOTAL).alias("saldo_final"),
            when(isnull("observaciones"), VALID).otherwise(REPAIRED).alias("estado"),
            "observaciones",
        )
    )


def deduplicate_interest(interest: DataFrame) -> DataFrame:
    """Deduplicate on ``DEDUP_KEY``, keeping the row with the lowest line number."""
    return first_per_key(interest, DEDUP_KEY, ["linea"])


def find_duplicates(interest: DataFrame, *origin: str) -> DataFrame:
    """Return the rows ``deduplicate_interest`` drops, with the retained line number and ``origin`` columns first."""
    duplicate_keys = (
        interest.groupBy(*DEDUP_KEY)
        .agg(F.min("linea").alias("kept_linea"), count("*").alias("copies"))
        .filter("copies > 1")
    )
    record_text = concat_ws(",", *(col(name).cast("string") for name in DEDUP_KEY))
    return (
        null_safe_join(interest, duplicate_keys, DEDUP_KEY, "inner")
        .filter("linea > kept_linea")
        .select(
            *origin, "linea", "kept_linea", "cuenta_id", record_text.alias("registro")
        )
    )


def load_interest(
    raw: DataFrame, rates: Mapping[str, Decimal] = ANNUAL_RATES
) -> DataFrame:
    """Parse and clean a legacy interest file, returning its valid rows including duplicates."""
    return clean_interest(parse_interest(raw, rates), "linea")


def calculate_interest(
    raw: DataFrame, rates: Mapping[str, Decimal] = ANNUAL_RATES
) -> DataFrame:
    """Build the deduplicated detail table from a legacy interest file."""
    return deduplicate_interest(load_interest(raw, rates))


def build_migrated_accounts(interest: DataFrame) -> DataFrame:
    """Build one row per migrated account with its most frequent holder and type, breaking ties by lowest value.

    Frequencies are computed by grouping because ``mode`` would hold all of an account's names in its buffer.
    """
    value_counts = (
        interest.filter(col("cuenta_id") < FIRST_ONLINE_ACCOUNT)
        .groupingSets(
            [("cuenta_id", "nombre"), ("cuenta_id", "tipo_cuenta")],
            "cuenta_id",
            "nombre",
            "tipo_cuenta",
        )
        .agg(
            count("*").alias("votes"),
            total("interes_mensual").alias("interes"),
            total("saldo_final").alias("saldo"),
        )
    )
    is_type_group = isnotnull("tipo_cuenta")
    return value_counts.groupBy("cuenta_id").agg(
        _most_frequent("nombre").alias("nombre"),
        _most_frequent("tipo_cuenta").alias("tipo"),
        F.sum(when(is_type_group, col("votes"))).alias("registros_procesados"),
        total(when(is_type_group, col("interes"))).alias("interes_total"),
        total(when(is_type_group, col("saldo"))).alias("saldo_final"),
    )


def _lookup_rate(account_type: Column, rates: Mapping[str, Decimal]) -> Column:
    rate_map = map_from_arrays(
        lit(list(rates)), lit([str(rate) for rate in rates.values()])
    )
    return try_element_at(rate_map.cast("map<string,decimal(6,3)>"), account_type)


def _monthly_interest(balance_text: Column, annual_rate: Column) -> Column:
    """Compute annual interest on the unrounded balance to ten decimal places, then divide by 12."""
    annual_interest = to_decimal(balance_text, "decimal(36,20)") * (
        annual_rate * expr("0.01")
    ).cast("decimal(6,5)")
    return (annual_interest.cast("decimal(28,10)") / 12).cast(MONEY)


def _most_frequent(column_name: str) -> Column:
    return expr(
        f"min(struct(-votes, {column_name})) FILTER (WHERE {column_name} IS NOT NULL)"
    )[column_name]
