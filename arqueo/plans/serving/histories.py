"""Per-account histories of movements, statements, interest and payments, plus the daily summary by date range."""

from collections.abc import Mapping
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    explode,
    lit,
    min_by,
    struct,
    when,
    year,
)

from arqueo.functions.numbers import MONEY, TOTAL, total
from arqueo.operators.paging import (
    PAGE_SIZE,
    page_columns,
    build_page_documents,
    page_index,
)
from arqueo.operators.ranking import top_per_key
from arqueo.operators.running import (
    group_size,
    row_number,
    with_running_measures,
    with_sliced_running_measures,
)
from arqueo.operators.slicing import hot_key_slice_id, with_slices
from arqueo.sources.scratch import stage

MOVEMENT_ORDER = ("fecha", "linea")
LATEST_MOVEMENTS_LIMIT = 10
SUMMARY_PAGE_SIZE = 30


class DateRange(NamedTuple):
    """An inclusive date range. Matches every date unless both ``start`` and ``end`` are set."""

    start: date | None = None
    end: date | None = None

    def includes(self, date_col: Column) -> Column:
        return (
            date_col.between(self.start, self.end)
            if self.start and self.end
            else lit(True)
        )


def paginate_movements(movements: DataFrame, size: int = PAGE_SIZE) -> DataFrame:
    """Paginate each account's movements, newest first; ``pagina_anio`` is the page index within the year."""
    staged = stage(movements.select("linea", "cuenta_id", "fecha", "monto")).withColumn(
        "anio", year("fecha")
    )
    sliced = with_slices(
        staged, hot_key_slice_id(staged, ["cuenta_id"], MOVEMENT_ORDER)
    )
    ranked = with_sliced_running_measures(
        sliced,
        ["cuenta_id"],
        MOVEMENT_ORDER,
        True,
        place=row_number(),
        count=group_size(),
    )
    ranked_by_year = with_sliced_running_measures(
        ranked, ["cuenta_id", "anio"], MOVEMENT_ORDER, True, place_in_year=row_number()
    )
    page_cols = page_columns(col("place"), col("count"), size)
    return ranked_by_year.withColumns(page_cols).select(
        "linea",
        "cuenta_id",
        "fecha",
        "monto",
        *page_cols,
        page_index(col("place_in_year"), size).alias("pagina_anio"),
    )


def get_latest_movements(movements: DataFrame, limit: int) -> DataFrame:
    """Return the latest ``limit`` movements per account, with their rank in ``position``."""
    return top_per_key(
        movements, ["cuenta_id"], [desc(name) for name in MOVEMENT_ORDER], limit
    )


def build_statement_history(statements: DataFrame) -> DataFrame:
    """Rank each account's annual statements, newest first, and add the year-over-year change and running totals."""
    account_window = Window.partitionBy("cuenta_id")
    year_window = account_window.orderBy("anio")
    previous_year_net = F.max("saldo_neto").over(year_window.rangeBetween(-1, -1))
    return statements.select(
        "cuenta_id",
        "anio",
        F.row_number().over(account_window.orderBy(desc("anio"))).alias("position"),
        "cantidad_movimientos",
        "saldo_neto",
        (col("saldo_neto") - previous_year_net).cast(TOTAL).alias("net_change"),
        F.sum("saldo_neto").over(year_window).cast(TOTAL).alias("cumulative_net"),
        F.sum("movimientos_con_anomalia")
        .over(account_window)
        .alias("anomalies_all_years"),
    )


def build_interest_pages(interest: DataFrame, size: int = PAGE_SIZE) -> DataFrame:
    """Return one row per account and page, listing the page's interest rows in file order."""
    item_cols = (
        "linea",
        "tipo_cuenta",
        "saldo_inicial",
        "tasa_anual",
        "interes_mensual",
        "saldo_final",
        "estado",
    )
    return build_page_documents(
        stage(interest.select("cuenta_id", *item_cols)),
        ["cuenta_id"],
        ["linea"],
        struct(*item_cols),
        size,
    )


def summarise_interest(interest: DataFrame) -> DataFrame:
    """Aggregate interest per account: row count, total interest, the first row's rate and whether rates differ."""
    return interest.groupBy("cuenta_id").agg(
        count("*").alias("registros"),
        total("interes_mensual").alias("interes_mensual_total"),
        min_by("tasa_anual", "linea").alias("tasa_anual"),
        (F.min("tasa_anual") != F.max("tasa_anual")).alias("mixed_rates"),
    )


def build_payment_history(payments: DataFrame) -> DataFrame:
    """Return each account's incoming and outgoing payments, ranked newest first."""
    account_payments = payments.selectExpr(
        "*",
        "explode(array_distinct(array(cuenta_origen, cuenta_destino))) AS cuenta_id",
    )
    ranked = with_running_measures(
        account_payments.filter("cuenta_id IS NOT NULL"),
        ["cuenta_id"],
        ["creado_en", "pago_id"],
        True,
        position=row_number(),
    )
    return ranked.selectExpr(
        "cuenta_id",
        "pago_id",
        "position",
        "referencia",
        "tipo",
        f"""CAST(IF(cuenta_id = cuenta_destino, monto, 0) - IF(cuenta_id = cuenta_origen, monto, 0) AS {MONEY})
            AS signed_monto""",
        "IF(cuenta_id = cuenta_origen, cuenta_destino, cuenta_origen) AS counterparty",
        "creado_en",
    )


def paginate_daily_summary(
    summary: DataFrame, requests: Mapping[str, DateRange], size: int = SUMMARY_PAGE_SIZE
) -> DataFrame:
    """Paginate the daily summary for each named date range, newest first."""
    request_labels = (
        when(date_range.includes(col("fecha")), name)
        for name, date_range in requests.items()
    )
    matched = summary.withColumn("request", explode(array(*request_labels))).filter(
        "request IS NOT NULL"
    )
    # Window partitions stay small: at most one row per calendar day.
    request_window = Window.partitionBy("request")
    row_num = F.row_number().over(request_window.orderBy(desc("fecha")))
    metric_cols = [name for name in summary.columns if name != "fecha"]
    return matched.withColumns(
        page_columns(row_num, count("*").over(request_window), size)
    ).select("request", "fecha", "pagina", "position", *metric_cols, "total_elementos")
