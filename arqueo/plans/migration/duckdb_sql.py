"""DuckDB SQL equivalents of the migration queries, implemented independently of the Spark expressions."""


def trim_sql(expr: str) -> str:
    return (
        rf"regexp_replace(coalesce({expr}, ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"
    )


def normalised(expr: str) -> str:
    return f"strip_accents(lower({trim_sql(expr)}))"


def parse_integer_sql(expr: str) -> str:
    return rf"TRY_CAST(nullif(regexp_extract({trim_sql(expr)}, '^[+-]?\d+$'), '') AS INTEGER)::BIGINT"


def date(expr: str) -> str:
    date_pattern = (
        r"^(\d{4}-\d\d-\d\d|\d{4}/\d\d/\d\d|\d\d-\d\d-\d{4}|\d\d/\d\d/\d{4})$"
    )
    hyphenated = (
        f"replace(regexp_extract({trim_sql(expr)}, '{date_pattern}'), '/', '-')"
    )
    iso_date = rf"regexp_replace({hyphenated}, '^(..)-(..)-(....)', '\3-\2-\1')"
    return f"TRY_CAST(regexp_replace({iso_date}, '^0000', '') AS DATE)"


def amount_text(expr: str) -> str:
    return rf"nullif(regexp_extract(replace({trim_sql(expr)}, ' ', ''), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$'), '')"


def divide_cents_sql(cents: str, divisor: str) -> str:
    """Build SQL that divides whole cents by an integer and returns an amount, rounding half away from zero.

    Uses integer arithmetic because DuckDB divides decimals as doubles.
    """
    return f"(sign({cents}) * ((2 * abs({cents})::HUGEINT + {divisor}) // (2 * {divisor})))::DECIMAL(30, 0) * 0.01"


def _amount_columns(expr: str, precision: int) -> str:
    return f"""{amount_text(expr)} AS written, TRY_CAST(written AS DECIMAL(38, 18)) AS exact,
        TRY_CAST(round(exact, 2) AS DECIMAL({precision}, 2)) AS amount"""


_SOURCE_SCALE = r"""length(regexp_extract(written, '\.(\d*)', 1))
    - coalesce(TRY_CAST(regexp_extract(written, '[eE](.+)', 1) AS INTEGER), 0)"""
_PLAIN_AMOUNT_TEXT = f"""rtrim(left(exact::VARCHAR, strpos(exact::VARCHAR, '.') + greatest({_SOURCE_SCALE}, 0)), '.')"""


def parsed_transactions(source: str) -> str:
    return f"""SELECT *, {parse_integer_sql("id")} AS number, {date("fecha")} AS day, {_amount_columns("monto", 15)},
        {normalised("tipo")} AS kind,
        CASE WHEN number IS NULL THEN 'id de transaccion ausente o no numerico'
             WHEN day IS NULL THEN concat('fecha invalida para un reporte diario (', fecha, ')')
             WHEN amount IS NULL THEN 'monto ausente o no numerico' END AS motivo,
        CASE WHEN kind IN ('credito', 'debito') THEN kind ELSE 'no_clasificado' END AS catalogued,
        CASE WHEN exact > 0 AND kind IN ('credito', 'debito') THEN 'VALIDO' ELSE 'ANOMALIA' END AS estado
    FROM {source}"""


def parsed_interest(source: str) -> str:
    return f"""SELECT *, {parse_integer_sql("cuenta_id")} AS number, {_amount_columns("saldo", 18)}, {normalised("tipo")} AS kind,
        (CASE kind WHEN 'ahorro' THEN 2.5 WHEN 'prestamo' THEN 12 WHEN 'hipoteca' THEN 8 END)::DECIMAL(6, 3) AS rate,
        {parse_integer_sql("edad")} AS age, {trim_sql("nombre")} = '' OR {normalised("nombre")} = 'unknown' AS nameless,
        CASE WHEN number IS NULL THEN 'cuenta_id ausente o no numerico'
             WHEN amount IS NULL THEN 'saldo ausente: no hay capital sobre el cual calcular interes'
             WHEN rate IS NULL THEN concat('tipo de cuenta no reconocido (', tipo, '): sin tasa aplicable')
        END AS motivo
    FROM {source}"""


def parsed_movements(source: str) -> str:
    return f"""SELECT *, {parse_integer_sql("cuenta_id")} AS number, {date("fecha")} AS day, {_amount_columns("monto", 18)},
        {normalised("transaccion")} AS kind, kind IN ('deposito', 'retiro', 'compra', 'pago') AS known,
        {trim_sql("descripcion")} = '' AS undescribed,
        CASE WHEN number IS NULL THEN 'cuenta_id ausente o no numerico'
             WHEN day IS NULL
                 THEN concat('fecha invalida (', fecha, '): el movimiento no se puede imputar a un ejercicio')
             WHEN amount IS NULL THEN 'monto ausente o no numerico' END AS motivo
    FROM {source}"""


def build_daily_summary_sql(source: str) -> str:
    return f"""SELECT fecha, count(*) AS total_transacciones, sum(monto)::DECIMAL(28, 2) AS monto_total,
        ({divide_cents_sql("sum(monto) * 100", "count(*)")})::DECIMAL(18, 2) AS monto_promedio,
        max(monto)::DECIMAL(18, 2) AS monto_maximo, count(*) FILTER (estado = 'ANOMALIA') AS cantidad_anomalias
    FROM {source} GROUP BY fecha"""


_YEARLY_INTEREST = "round(exact::DECIMAL(28, 12) * rate * 0.01, 10) * 10000000000"


def repaired_interest(source: str) -> str:
    return f"""SELECT linea, number AS cuenta_id, CASE WHEN nameless THEN 'SIN IDENTIFICAR' ELSE nombre END AS nombre,
        kind AS tipo_cuenta, (CASE WHEN age BETWEEN 18 AND 120 THEN age END)::INTEGER AS edad, amount AS saldo_inicial,
        rate AS tasa_anual,
        ({divide_cents_sql(_YEARLY_INTEREST, "1200000000::HUGEINT")})::DECIMAL(18, 2) AS interes_mensual,
        round(exact + interes_mensual, 2)::DECIMAL(28, 2) AS saldo_final,
        CASE WHEN age BETWEEN 18 AND 120 AND NOT nameless THEN 'VALIDO' ELSE 'CORREGIDO' END AS estado,
        nullif(concat_ws('; ',
            CASE WHEN age IS NULL THEN 'edad ausente'
                 WHEN age NOT BETWEEN 18 AND 120 THEN 'edad fuera de rango (' || age || ')' END,
            CASE WHEN nameless THEN 'titular sin identificar' END), '') AS observaciones
    FROM {source} WHERE motivo IS NULL"""


def repair_movements_sql(source: str) -> str:
    return f"""SELECT linea, number AS cuenta_id, year(day)::INTEGER AS anio, day AS fecha, p.fecha AS fecha_original,
        CASE WHEN known THEN kind ELSE 'no_clasificado' END AS tipo_movimiento,
        coalesce(transaccion, '') AS tipo_original, abs(amount) AS monto,
        CASE WHEN undescribed THEN 'SIN DESCRIPCION' ELSE descripcion END AS descripcion,
        CASE WHEN exact = 0 OR NOT known THEN 'ANOMALIA' WHEN exact < 0 OR undescribed THEN 'CORREGIDO'
             ELSE 'VALIDO' END AS estado,
        nullif(concat_ws('; ',
            CASE WHEN exact < 0 THEN 'monto negativo normalizado (origen: ' || {_PLAIN_AMOUNT_TEXT} || ')'
                 WHEN exact = 0 THEN 'monto en cero' END,
            CASE WHEN NOT known THEN concat('tipo de movimiento fuera del catalogo (', transaccion, ')') END,
            CASE WHEN undescribed THEN 'descripcion ausente' END), '') AS observaciones
    FROM {source} p WHERE motivo IS NULL"""


def build_annual_statements_sql(source: str) -> str:
    return f"""SELECT cuenta_id, anio, count(*) AS cantidad_movimientos,
        sum(if(tipo_movimiento = 'deposito', monto, 0))::DECIMAL(28, 2) AS total_depositos,
        sum(if(tipo_movimiento = 'retiro', monto, 0))::DECIMAL(28, 2) AS total_retiros,
        sum(if(tipo_movimiento = 'compra', monto, 0))::DECIMAL(28, 2) AS total_compras,
        sum(if(tipo_movimiento = 'pago', monto, 0))::DECIMAL(28, 2) AS total_pagos,
        (total_depositos - total_retiros - total_compras - total_pagos)::DECIMAL(28, 2) AS saldo_neto,
        count(*) FILTER (estado = 'ANOMALIA') AS movimientos_con_anomalia
    FROM {source} GROUP BY cuenta_id, anio"""


LEGACY_VIEWS = f"""
parsed_transactions AS ({parsed_transactions("transacciones_csv")}),
parsed_interest AS ({parsed_interest("intereses_csv")}),
parsed_movements AS ({parsed_movements("movimientos_csv")}),
transactions AS (
    SELECT number AS id, day AS fecha, p.fecha AS fecha_original, amount AS monto, catalogued AS tipo,
        coalesce(p.tipo, '') AS tipo_original, estado,
        nullif(concat_ws('; ',
            CASE WHEN exact < 0 THEN 'monto negativo (' || {_PLAIN_AMOUNT_TEXT} || ')' WHEN exact = 0 THEN 'monto en cero' END,
            CASE WHEN catalogued = 'no_clasificado' THEN concat('tipo fuera del catalogo (', p.tipo, ')') END
        ), '') AS observaciones
    FROM parsed_transactions p WHERE motivo IS NULL QUALIFY linea = max(linea) OVER (PARTITION BY number)),
days AS ({build_daily_summary_sql("transactions")}),
repaired_interest AS ({repaired_interest("parsed_interest")}),
ranked_interest AS (
    SELECT *, min(linea) OVER (PARTITION BY cuenta_id, nombre, saldo_inicial, edad, tipo_cuenta) AS kept_linea
    FROM repaired_interest),
interest AS (SELECT * EXCLUDE (kept_linea) FROM ranked_interest WHERE linea = kept_linea),
duplicates AS (
    SELECT linea, kept_linea, cuenta_id, concat_ws(',', cuenta_id, nombre, saldo_inicial, edad, tipo_cuenta) AS registro
    FROM ranked_interest WHERE linea > kept_linea),
rebuilt AS (
    SELECT cuenta_id, first(nombre ORDER BY name_votes DESC, nombre) AS nombre,
        first(tipo_cuenta ORDER BY type_votes DESC, tipo_cuenta) AS tipo, count(*) AS registros_procesados,
        sum(interes_mensual)::DECIMAL(28, 2) AS interes_total, sum(saldo_final)::DECIMAL(28, 2) AS saldo_final
    FROM (SELECT *, count(*) OVER (PARTITION BY cuenta_id, nombre) AS name_votes,
              count(*) OVER (PARTITION BY cuenta_id, tipo_cuenta) AS type_votes FROM interest)
    WHERE cuenta_id < 100000 GROUP BY cuenta_id),
movements AS ({repair_movements_sql("parsed_movements")}),
statements AS ({build_annual_statements_sql("movements")}),
rejects AS (
    SELECT job, linea, 'PROCESO' AS fase, motivo[:300] AS motivo, registro[:500] AS registro FROM (
        SELECT 'transacciones' AS job, linea, motivo,
            concat('id=', id, ', fecha=', fecha, ', monto=', monto, ', tipo=', tipo) AS registro
        FROM parsed_transactions
        UNION ALL SELECT 'intereses', linea, motivo,
            concat('cuentaId=', cuenta_id, ', nombre=', nombre, ', saldo=', saldo, ', edad=', edad, ', tipo=', tipo)
        FROM parsed_interest
        UNION ALL SELECT 'anuales', linea, motivo, concat('cuentaId=', cuenta_id, ', fecha=', fecha,
            ', transaccion=', transaccion, ', monto=', monto, ', descripcion=', descripcion)
        FROM parsed_movements
        UNION ALL SELECT 'intereses', linea, 'registro duplicado: identico a la fila cargada con id ' || kept_linea,
            registro
        FROM duplicates)
    WHERE motivo IS NOT NULL)
"""

TRANSACTIONS_SQL = f"WITH {LEGACY_VIEWS} SELECT * FROM transactions"
DAILY_SUMMARY_SQL = f"WITH {LEGACY_VIEWS} SELECT * FROM days"
INTEREST_SQL = f"WITH {LEGACY_VIEWS} SELECT * FROM interest"
DUPLICATES_SQL = f"WITH {LEGACY_VIEWS} SELECT * FROM duplicates"
MOVEMENTS_SQL = f"WITH {LEGACY_VIEWS} SELECT * FROM movements"
STATEMENTS_SQL = f"WITH {LEGACY_VIEWS} SELECT * FROM statements"
REJECT_LOG_SQL = f"WITH {LEGACY_VIEWS} SELECT * FROM rejects"

RELOADED_ACCOUNTS_SQL = f"""WITH {LEGACY_VIEWS}
SELECT cuenta_id, cliente_id, nombre, tipo, estado, registros_procesados, interes_total, saldo_final
FROM cuentas WHERE cuenta_id >= 100000
UNION ALL SELECT cuenta_id, NULL, nombre, tipo, NULL, registros_procesados, interes_total, saldo_final FROM rebuilt"""

CONTROL_TOTALS_SQL = f"""WITH {LEGACY_VIEWS}
SELECT tabla, filas, if(tabla = 'errores_batch', NULL, coalesce(suma, 0))::DECIMAL(28, 2) AS suma,
    coalesce(control, 0)::BIGINT AS control
FROM (
    SELECT 'transacciones', count(*), sum(monto), count(*) FILTER (estado = 'ANOMALIA') FROM transactions
    UNION ALL SELECT 'resumen_diario', count(*), sum(monto_total), sum(cantidad_anomalias) FROM days
    UNION ALL SELECT 'intereses_calculados', count(*), sum(interes_mensual), count(DISTINCT cuenta_id) FROM interest
    UNION ALL SELECT 'cuentas_migradas', count(*), sum(saldo_final), sum(registros_procesados) FROM rebuilt
    UNION ALL SELECT 'movimientos_anuales', count(*), sum(monto), count(DISTINCT cuenta_id) FROM movements
    UNION ALL SELECT 'estado_cuenta_anual', count(*), sum(saldo_neto), count(DISTINCT cuenta_id) FROM statements
    UNION ALL SELECT 'errores_batch', count(*), NULL, count(DISTINCT motivo) FROM rejects
) totals(tabla, filas, suma, control)"""

RESTARTED_STEPS_SQL = f"""WITH {LEGACY_VIEWS}
SELECT job, step, attempts, 'COMPLETED' AS status, rows_out FROM (
    SELECT 'transacciones', 'load', 1, count(*) FROM transactions
    UNION ALL SELECT 'transacciones', 'summary', 1, count(*) FROM days
    UNION ALL SELECT 'intereses', 'load', 1, count(*) FROM repaired_interest
    UNION ALL SELECT 'intereses', 'dedupe', 1, count(*) FROM interest
    UNION ALL SELECT 'intereses', 'summary', 2, count(*) FROM rebuilt
    UNION ALL SELECT 'anuales', 'load', 1, count(*) FROM movements
    UNION ALL SELECT 'anuales', 'summary', 1, count(*) FROM statements
) steps(job, step, attempts, rows_out)"""

RUN_METRICS_SQL = f"""WITH {LEGACY_VIEWS}
SELECT job, rows_read, rejected, rows_read - rejected - written AS superseded, written, rejected > 1000 AS over_cap
FROM (
    SELECT 'transacciones', count(*), count(motivo), (SELECT count(*) FROM transactions) FROM parsed_transactions
    UNION ALL SELECT 'intereses', count(*), count(motivo), (SELECT count(*) FROM interest) FROM parsed_interest
    UNION ALL SELECT 'anuales', count(*), count(motivo), (SELECT count(*) FROM movements) FROM parsed_movements
) counts(job, rows_read, rejected, written)"""

REJECT_COUNTS_SQL = f"""WITH {LEGACY_VIEWS}
SELECT job, if(motivo LIKE 'registro duplicado%', 'registro duplicado', motivo) AS motivo, count(*) AS descartados,
    min(linea) AS first_linea
FROM rejects GROUP BY 1, 2"""

DATE_PROFILE_SQL = f"""
SELECT source,
    CASE regexp_replace({trim_sql("fecha")}, '[0-9]', '9', 'g') WHEN '' THEN 'blank' WHEN '9999-99-99' THEN 'yyyy-MM-dd'
        WHEN '9999/99/99' THEN 'yyyy/MM/dd' WHEN '99-99-9999' THEN 'dd-MM-yyyy' WHEN '99/99/9999' THEN 'dd/MM/yyyy'
        ELSE 'other' END AS shape,
    count(*) AS row_count, count(day) AS readable, min(day) AS first_date, max(day) AS last_date
FROM (SELECT 'transacciones_csv' AS source, fecha, {date("fecha")} AS day FROM transacciones_csv
      UNION ALL SELECT 'movimientos_csv', fecha, {date("fecha")} FROM movimientos_csv)
GROUP BY 1, 2"""

AMOUNT_PROFILE_SQL = f"""WITH {LEGACY_VIEWS}
SELECT source,
    CASE WHEN {trim_sql("monto")} = '' THEN 'blank' WHEN amount IS NULL THEN 'unreadable' WHEN exact < 0 THEN 'negative'
         WHEN exact = 0 THEN 'zero' ELSE 'positive' END AS kind,
    count(*) AS row_count, sum(amount)::DECIMAL(28, 2) AS total, min(amount) AS smallest, max(amount) AS largest,
    sum(amount * (motivo IS NOT NULL)::INTEGER)::DECIMAL(28, 2) AS rejected_total
FROM (SELECT 'transacciones_csv' AS source, monto, amount, exact, motivo FROM parsed_transactions
      UNION ALL SELECT 'intereses_csv', saldo, amount, exact, motivo FROM parsed_interest
      UNION ALL SELECT 'movimientos_csv', monto, amount, exact, motivo FROM parsed_movements)
GROUP BY 1, 2"""

TYPE_SPELLINGS_SQL = f"""WITH {LEGACY_VIEWS}
SELECT tipo_original, {normalised("tipo_original")} AS normalised, tipo_movimiento, count(*) AS row_count
FROM movements GROUP BY ALL"""

STATUS_SHARES_SQL = f"""WITH {LEGACY_VIEWS}
SELECT tabla, estado, count(*) AS row_count, count(*) / sum(count(*)) OVER (PARTITION BY tabla) AS share
FROM (SELECT 'transacciones' AS tabla, estado FROM transactions
      UNION ALL SELECT 'intereses_calculados', estado FROM interest
      UNION ALL SELECT 'movimientos_anuales', estado FROM movements)
GROUP BY tabla, estado"""

RATE_AUDIT_SQL = f"""WITH {LEGACY_VIEWS}
SELECT tipo_cuenta, tasa_anual, count(*) AS registros, min(saldo_inicial) AS saldo_min, max(saldo_inicial) AS saldo_max,
    sum(saldo_inicial)::DECIMAL(28, 2) AS saldo_total, sum(interes_mensual)::DECIMAL(28, 2) AS interes_total,
    (interes_total - {divide_cents_sql("saldo_total * tasa_anual * 100000", "1200000")})::DECIMAL(28, 2) AS rounding_gap
FROM interest GROUP BY tipo_cuenta, tasa_anual"""

HOLDER_CONFLICTS_SQL = f"""WITH {LEGACY_VIEWS}
SELECT cuenta_id, count(*) AS names, sum(votes)::BIGINT AS named_rows,
    list(holder ORDER BY votes DESC, holder)[1] AS top_name, list(votes ORDER BY votes DESC)[1] AS top_rows,
    list(holder ORDER BY votes DESC, holder)[2] AS second_name, list(votes ORDER BY votes DESC)[2] AS second_rows
FROM (SELECT cuenta_id, {normalised("nombre")} AS holder, count(*) AS votes
      FROM interest WHERE nombre <> 'SIN IDENTIFICAR' GROUP BY ALL)
GROUP BY cuenta_id HAVING count(*) > 1"""

RELOAD_DIFF_SQL = f"""WITH {LEGACY_VIEWS}
SELECT coalesce(o.cuenta_id, n.cuenta_id) AS cuenta_id,
    CASE WHEN o.cuenta_id IS NULL THEN 'ADDED' WHEN n.cuenta_id IS NULL THEN 'REMOVED'
         WHEN o.nombre = n.nombre AND o.tipo = n.tipo AND o.saldo_final = n.saldo_final THEN 'SAME'
         ELSE 'CHANGED' END AS change,
    o.saldo_final AS old_saldo, n.saldo_final AS new_saldo,
    (coalesce(n.saldo_final, 0) - coalesce(o.saldo_final, 0))::DECIMAL(28, 2) AS difference,
    o.cliente_id IS NOT NULL OR coalesce(o.estado <> 'ACTIVA', false) AS loses_online_data
FROM (SELECT * FROM cuentas WHERE cuenta_id < 100000) o FULL JOIN rebuilt n ON o.cuenta_id = n.cuenta_id"""

UNKNOWN_ACCOUNTS_SQL = f"""
SELECT source, account AS cuenta_id, count(*) AS row_count, min(place) AS first_row
FROM (SELECT 'intereses_csv' AS source, {parse_integer_sql("cuenta_id")} AS account, linea AS place FROM intereses_csv
      UNION SELECT 'movimientos_csv', {parse_integer_sql("cuenta_id")}, linea FROM movimientos_csv
      UNION SELECT 'solicitudes', cuenta_id, solicitud_id FROM solicitudes
      UNION SELECT 'solicitudes', cuenta_destino, solicitud_id FROM solicitudes)
WHERE account IS NOT NULL AND account NOT IN (SELECT cuenta_id FROM cuentas) GROUP BY source, account"""
