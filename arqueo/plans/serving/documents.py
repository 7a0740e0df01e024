"""Build one nested document per account for the mobile app and the web dashboard.

Each input is aggregated to one row per account before joining, so accounts with a very large
number of movements do not skew the joins.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    expr,
    from_json,
    isnull,
    lit,
    localtimestamp,
    sort_array,
    struct,
    upper,
    when,
)

from arqueo.functions.dates import JSON_TIMESTAMP_OPTIONS
from arqueo.functions.numbers import TOTAL, null_to_zero
from arqueo.functions.text import concat_parts, truncate_text
from arqueo.operators.paging import PAGE_SIZE, page_count
from arqueo.operators.ranking import collect_by_position
from arqueo.plans.migration.interest import UNIDENTIFIED
from arqueo.plans.migration.movements import annual_statements
from arqueo.plans.migration.tables import GENERATED_AT
from arqueo.plans.serving.histories import summarise_interest, get_latest_movements

_MOBILE_MOVEMENTS, _MOBILE_TEXT_WIDTH = 5, 24


def build_mobile_summaries(accounts: DataFrame, movements: DataFrame) -> DataFrame:
    """Return each account with its five latest movements, using short keys and truncated text for mobile clients."""
    compact_movement = struct(
        col("fecha").alias("f"),
        col("tipo_movimiento").alias("t"),
        col("monto").alias("m"),
        truncate_text("descripcion", _MOBILE_TEXT_WIDTH).alias("d"),
    )
    latest = get_latest_movements(
        movements.select(
            "cuenta_id", "fecha", "linea", compact_movement.alias("brief")
        ),
        _MOBILE_MOVEMENTS,
    )
    latest_by_account = latest.groupBy("cuenta_id").agg(
        collect_by_position(col("brief")).alias("ultimos")
    )
    return accounts.join(latest_by_account, "cuenta_id", "left").select(
        col("cuenta_id").alias("id"),
        col("nombre").alias("titular"),
        "tipo",
        col("saldo_final").alias("saldo"),
        _array_or_empty("ultimos"),
    )


def dashboards(
    accounts: DataFrame,
    movements: DataFrame,
    interest: DataFrame,
    year: int | None = None,
    page: int = 0,
    size: int = PAGE_SIZE,
) -> DataFrame:
    """Build timestamped account dashboards: holder, summary, statements, interest, a page of movements and warnings.

    ``year`` filters only the movement list. ``movements`` is scanned twice and should be materialised.
    """
    year_filter = lit(True) if year is None else col("anio") == year
    statements = annual_statements(movements)
    statements_by_account = statements.groupBy("cuenta_id").agg(
        sort_array(collect_list(struct(*statements.columns[1:])), asc=False).alias(
            "estados_anuales"
        ),
        F.sum("movimientos_con_anomalia").alias("anomalies"),
        F.sum(when(year_filter, col("cantidad_movimientos"))).alias("listed"),
    )
    item = expr(
        "struct(linea AS id, fecha, tipo_movimiento AS tipo, monto, descripcion, estado, observaciones)"
    )
    page_items = (
        get_latest_movements(movements.filter(year_filter), (page + 1) * size)
        .filter(col("position") > page * size)
        .groupBy("cuenta_id")
        .agg(collect_by_position(item).alias("items"))
    )
    is_identified = ~upper("nombre").eqNullSafe(UNIDENTIFIED)
    warnings = array(
        when(
            ~is_identified,
            "El titular de esta cuenta no pudo ser identificado en la migracion.",
        ),
        when(
            col("anomalies") > 0,
            concat_parts(
                "Hay ",
                col("anomalies"),
                " movimiento(s) marcados como anomalia para revision.",
            ),
        ),
        when(
            isnull("estados_anuales"),
            "Esta cuenta no tiene estados de cuenta anuales generados.",
        ),
    )
    total_pages = page_count(null_to_zero("listed"), size)
    joined = accounts.join(statements_by_account, "cuenta_id", "left").join(
        page_items, "cuenta_id", "left"
    )
    return joined.join(summarise_interest(interest), "cuenta_id", "left").select(
        "cuenta_id",
        struct(
            "nombre",
            col("tipo").alias("tipo_cuenta"),
            is_identified.alias("identificado"),
        ).alias("titular"),
        expr(
            """struct(saldo_final AS saldo_actual, interes_total AS interes_acumulado, registros_procesados,
                actualizado_en)"""
        ).alias("resumen"),
        _array_or_empty("estados_anuales"),
        struct(
            col("tipo").alias("tipo_cuenta"),
            "tasa_anual",
            null_to_zero("registros").alias("registros"),
            null_to_zero("interes_mensual_total")
            .cast(TOTAL)
            .alias("interes_mensual_total"),
        ).alias("intereses"),
        struct(
            _array_or_empty("items"),
            lit(page).alias("pagina"),
            lit(size).alias("tamano"),
            null_to_zero("listed").alias("total"),
            total_pages.alias("total_paginas"),
            (total_pages <= page + 1).alias("ultima"),
        ).alias("movimientos"),
        array_compact(warnings).alias("avisos"),
        localtimestamp().alias(GENERATED_AT),
    )


def export_documents(documents: DataFrame, path: str) -> DataFrame:
    """Write the documents to a new folder as JSON Lines, omitting null fields.

    Returns the rows read back from the output, with the raw JSON line in ``documento``.
    """
    documents.write.options(ignoreNullFields="true", **JSON_TIMESTAMP_OPTIONS).json(
        path
    )
    lines = documents.sparkSession.read.text(path, lineSep="\n")
    return lines.select(
        from_json("value", documents.schema).alias("row"), "value"
    ).selectExpr("row.*", "value AS documento")


def _array_or_empty(name: str) -> Column:
    return coalesce(name, array()).alias(name)
