"""Data profiling for the legacy files, before and after cleaning."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, get, isnotnull, lit, when

from arqueo.functions.dates import detect_date_format, parse_date
from arqueo.functions.numbers import MONEY, TOTAL, parse_integer, sign_before_rounding
from arqueo.functions.text import is_blank, normalised
from arqueo.plans.migration.movements import MOVEMENT_TYPES
from arqueo.plans.migration.vocabulary import UNCLASSIFIED


def profile_dates(raw_by_source: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count, valid date count and date range per source file and date format.

    Date strings have low cardinality, so they are aggregated first and each distinct value is parsed once.
    """
    date_strings = _union_with_label(
        "source", {name: raw.select("fecha") for name, raw in raw_by_source.items()}
    )
    parsed = (
        date_strings.groupBy("source", "fecha")
        .count()
        .select(
            "source",
            "count",
            detect_date_format("fecha").alias("shape"),
            parse_date("fecha").alias("date"),
        )
    )
    return parsed.groupBy("source", "shape").agg(
        F.sum("count").alias("row_count"),
        expr("sum(IF(date IS NULL, 0, count))").alias("readable"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def profile_amounts(parsed_by_source: Mapping[str, DataFrame]) -> DataFrame:
    """Return statistics per source file and amount category, including the total in rows rejected for another field."""
    amounts = {
        name: parsed.withColumnRenamed("saldo", "monto").selectExpr(
            "monto",
            "amount_text",
            f"CAST(amount AS {MONEY}) AS amount",
            "motivo IS NOT NULL AS rejected",
        )
        for name, parsed in parsed_by_source.items()
    }
    sign = sign_before_rounding(col("amount_text"), col("amount"))
    category = (
        when(isnotnull("amount"), get(lit(["negative", "zero", "positive"]), sign + 1))
        .when(is_blank("monto"), "blank")
        .otherwise("unreadable")
    )
    return (
        _union_with_label("source", amounts)
        .groupBy("source", category.alias("kind"))
        .agg(
            count("*").alias("row_count"),
            F.sum("amount").alias("total"),
            F.min("amount").alias("smallest"),
            F.max("amount").alias("largest"),
            expr("sum(IF(rejected OR amount IS NULL, amount, 0))")
            .cast(TOTAL)
            .alias("rejected_total"),
        )
    )


def profile_type_spellings(movements: DataFrame) -> DataFrame:
    """Return each raw spelling of a movement type with its canonical type and row count."""
    normalized_type = col("normalised")
    return (
        movements.groupBy("tipo_original")
        .agg(count("*").alias("row_count"))
        .withColumn("normalised", normalised("tipo_original"))
        .select(
            "tipo_original",
            "normalised",
            when(normalized_type.isin(*MOVEMENT_TYPES), normalized_type)
            .otherwise(UNCLASSIFIED)
            .alias("tipo_movimiento"),
            "row_count",
        )
    )


def compute_status_shares(details: Mapping[str, DataFrame]) -> DataFrame:
    """Return the count and share of valid, repaired and anomalous rows in each detail table."""
    statuses = _union_with_label(
        "tabla", {name: detail.select("estado") for name, detail in details.items()}
    )
    counts = statuses.groupBy("tabla", "estado").agg(count("*").alias("row_count"))
    return counts.withColumn(
        "share", col("row_count") / F.sum("row_count").over(Window.partitionBy("tabla"))
    )


def extract_file_account_ids(raw: DataFrame) -> DataFrame:
    """Extract the account ID from each row of a legacy file. Unparseable IDs become null."""
    return raw.select(
        parse_integer("cuenta_id").cast("bigint").alias("cuenta_id"),
        col("linea").alias("row"),
    )


def extract_request_account_ids(requests: DataFrame) -> DataFrame:
    """Extract the distinct account IDs referenced by each request."""
    return requests.selectExpr(
        "explode(array_distinct(array(cuenta_id, cuenta_destino))) AS cuenta_id",
        "solicitud_id AS row",
    )


def find_unknown_accounts(
    references_by_source: Mapping[str, DataFrame], accounts: DataFrame
) -> DataFrame:
    """Return the account IDs referenced by each source that are missing from ``accounts``."""
    return (
        _union_with_label("source", references_by_source)
        .filter("cuenta_id IS NOT NULL")
        .groupBy("source", "cuenta_id")
        .agg(count("*").alias("row_count"), F.min("row").alias("first_row"))
        .join(accounts, "cuenta_id", "left_anti")
        .select("source", "cuenta_id", "row_count", "first_row")
    )


def _union_with_label(label_column: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    return reduce(
        DataFrame.union,
        (df.withColumn(label_column, lit(name)) for name, df in dfs.items()),
    )
