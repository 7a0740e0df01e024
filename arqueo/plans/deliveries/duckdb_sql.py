"""DuckDB SQL equivalents of the delivery queries, implemented independently of the Spark expressions."""

from arqueo.plans.migration.duckdb_sql import (
    LEGACY_VIEWS,
    parsed_interest,
    parsed_movements,
    parsed_transactions,
    repaired_interest,
    repair_movements_sql,
    build_annual_statements_sql,
    build_daily_summary_sql,
    trim_sql,
)

_FIELD = '("([^"]|"")*"|[^,"]*)'


def _select_layout_fields_sql(layout: str, *field_names: str) -> str:
    select_list = ", ".join(
        f"fields[{position}] AS {name}" for position, name in enumerate(field_names, 1)
    )
    return f"(SELECT archivo, numero, {select_list} FROM split WHERE layout = '{layout}' AND NOT malformed)"


DELIVERY_VIEWS = f"""
known AS (
    SELECT *, split_part(archivo, '_', 1) AS layout
    FROM entregas WHERE layout IN ('transacciones', 'intereses', 'anuales')),
split AS (
    SELECT archivo, numero, layout,
        NOT regexp_full_match(texto, '{_FIELD}(,{_FIELD}){{' || if(layout = 'transacciones', 3, 4) || '}}')
            AS malformed,
        if(malformed, NULL, [if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
            FOR field IN regexp_extract_all(texto || ',', '{_FIELD},', 1)]) AS fields,
        if(malformed, texto, NULL) AS texto
    FROM known WHERE numero <> 1 AND {trim_sql("known.texto")} <> ''),
delivered AS ({parsed_transactions(_select_layout_fields_sql("transacciones", "id", "fecha", "monto", "tipo"))}),
delivered_interest AS ({parsed_interest(_select_layout_fields_sql("intereses", "cuenta_id", "nombre", "saldo", "edad", "tipo"))}),
delivered_movements AS (
    {parsed_movements(_select_layout_fields_sql("anuales", "cuenta_id", "fecha", "transaccion", "monto", "descripcion"))}),
faults AS (
    SELECT archivo, true AS malformed, false AS invalid FROM split WHERE malformed
    UNION ALL SELECT archivo, false, motivo IS NOT NULL FROM delivered
    UNION ALL SELECT archivo, false, motivo IS NOT NULL FROM delivered_interest
    UNION ALL SELECT archivo, false, motivo IS NOT NULL FROM delivered_movements),
files AS (
    SELECT *, if(malformed > 50 OR invalid > 1000, 0, data_lines - malformed - invalid) AS loaded,
        CASE WHEN malformed > 50 THEN 'CORRUPT' WHEN invalid > 1000 THEN 'TOO_MANY_INVALID' ELSE 'LOADED' END AS status
    FROM (SELECT archivo, layout, count(malformed) AS data_lines, count(*) FILTER (malformed) AS malformed,
              count(*) FILTER (invalid) AS invalid
          FROM (SELECT DISTINCT archivo, layout FROM known) LEFT JOIN faults USING (archivo) GROUP BY archivo, layout)),
winners AS (
    SELECT number AS id, day AS fecha, amount AS monto, catalogued AS tipo, estado, archivo
    FROM delivered WHERE motivo IS NULL AND archivo IN (SELECT archivo FROM files WHERE status = 'LOADED')
    QUALIFY row_number() OVER (PARTITION BY number ORDER BY archivo DESC, numero DESC) = 1)
"""

_MERGED = """merged AS (
    SELECT id, fecha, monto, tipo, estado, NULL::VARCHAR AS archivo, 'KEPT' AS action
    FROM transactions WHERE id NOT IN (SELECT id FROM winners)
    UNION ALL SELECT *, if(id IN (SELECT id FROM transactions), 'UPDATED', 'INSERTED') FROM winners)"""

SPLIT_LINES_SQL = f"WITH {DELIVERY_VIEWS} SELECT * FROM split"
FILE_VERDICTS_SQL = f"WITH {DELIVERY_VIEWS} SELECT * FROM files"
MERGED_TRANSACTIONS_SQL = (
    f"WITH {LEGACY_VIEWS}, {DELIVERY_VIEWS}, {_MERGED} SELECT * FROM merged"
)

CHANGED_DAYS_SQL = f"""WITH {LEGACY_VIEWS}, {DELIVERY_VIEWS}, {_MERGED}, refreshed AS ({build_daily_summary_sql("merged")})
SELECT coalesce(n.fecha, o.fecha) AS fecha,
    CASE WHEN o.fecha IS NULL THEN 'ADDED' WHEN n.fecha IS NULL THEN 'REMOVED' ELSE 'CHANGED' END AS change,
    n.* EXCLUDE (fecha), o.total_transacciones AS previous_count, o.monto_total AS previous_total
FROM days o FULL JOIN refreshed n ON o.fecha = n.fecha WHERE o IS DISTINCT FROM n"""


def _assign_line_ids_sql(target_table: str, source_table: str) -> str:
    return f"""(SELECT *,
        (SELECT coalesce(max(linea), 0) FROM {target_table}) + row_number() OVER (ORDER BY archivo, numero) AS linea
    FROM {source_table} WHERE motivo IS NULL AND archivo IN (SELECT archivo FROM files WHERE status = 'LOADED'))"""


CHANGED_STATEMENTS_SQL = f"""WITH {LEGACY_VIEWS}, {DELIVERY_VIEWS},
appended AS ({repair_movements_sql(_assign_line_ids_sql("movements", "delivered_movements"))}),
refreshed AS ({build_annual_statements_sql("(FROM movements UNION ALL FROM appended)")})
SELECT n.*, o.cantidad_movimientos AS previous_count, o.saldo_neto AS previous_net
FROM refreshed n SEMI JOIN appended USING (cuenta_id, anio) LEFT JOIN statements o USING (cuenta_id, anio)"""

MERGED_INTEREST_SQL = f"""WITH {LEGACY_VIEWS}, {DELIVERY_VIEWS}
SELECT * FROM (FROM interest UNION ALL {repaired_interest(_assign_line_ids_sql("interest", "delivered_interest"))})
QUALIFY linea = min(linea) OVER (PARTITION BY cuenta_id, nombre, saldo_inicial, edad, tipo_cuenta)"""
