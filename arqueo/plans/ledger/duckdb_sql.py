"""DuckDB equivalents of the ledger queries expressible in SQL. Settlement is tested against a sequential model."""

from arqueo.plans.migration.duckdb_sql import trim_sql

SCREENING_CODES_SQL = f"""
SELECT solicitud_id, operacion, CASE
    WHEN cuenta_id IS NULL OR monto IS NULL THEN 'DATOS_INVALIDOS'
    WHEN operacion = 'RETIRO' THEN CASE WHEN monto <= 0 THEN 'DATOS_INVALIDOS' WHEN monto < 1000 THEN 'MONTO_MINIMO'
        WHEN monto > 200000 THEN 'MONTO_MAXIMO' WHEN monto % 1000 <> 0 THEN 'DENOMINACION' ELSE 'OK' END
    WHEN monto < 1 OR {trim_sql("referencia")} = '' OR length(referencia) > 60 OR length(glosa) > 120
        OR (operacion = 'PAGO' AND {trim_sql("glosa")} = '')
        OR (operacion = 'TRANSFERENCIA' AND cuenta_destino IS NULL) THEN 'DATOS_INVALIDOS'
    WHEN operacion = 'TRANSFERENCIA' AND cuenta_id = cuenta_destino THEN 'MISMA_CUENTA'
    ELSE 'OK' END AS codigo
FROM solicitudes WHERE operacion IN ('DEPOSITO', 'TRANSFERENCIA', 'PAGO', 'RETIRO')"""

REPLAYED_REQUESTS_SQL = f"""
SELECT * FROM (
    SELECT solicitud_id, referencia, pago_id AS original_id, p.monto, saldo_resultante, creado_en AS original_at,
        coalesce(s.monto = p.monto AND s.cuenta_id = coalesce(cuenta_origen, p.cuenta_destino) AND operacion = p.tipo
            AND (operacion <> 'TRANSFERENCIA' OR s.cuenta_destino = p.cuenta_destino), false) AS same_content
    FROM solicitudes s JOIN pagos p USING (referencia) WHERE operacion IN ('DEPOSITO', 'TRANSFERENCIA', 'PAGO')
    UNION ALL SELECT solicitud_id, referencia, operacion_id, o.monto, saldo_resultante, ocurrido_en,
        coalesce(s.monto = o.monto AND s.cuenta_id = o.cuenta_id, false)
    FROM solicitudes s JOIN operaciones_atm o USING (referencia) WHERE operacion = 'RETIRO')
WHERE {trim_sql("referencia")} <> ''
QUALIFY row_number() OVER (PARTITION BY solicitud_id ORDER BY original_at, original_id) = 1"""

OPENED_ACCOUNTS_SQL = """
WITH judged AS (
    SELECT s.*, c.nombre, CASE
        WHEN s.cliente_id IS NULL OR monto < 0
            OR coalesce(tipo, '') NOT IN ('ahorro', 'corriente', 'prestamo', 'hipoteca') THEN 'DATOS_INVALIDOS'
        WHEN c.cliente_id IS NULL THEN 'CLIENTE_INEXISTENTE' WHEN c.estado <> 'ACTIVO' THEN 'CLIENTE_INACTIVO'
        ELSE 'APLICADO' END AS resultado, resultado = 'APLICADO' AS applied
    FROM solicitudes s LEFT JOIN clientes c ON s.cliente_id = c.cliente_id WHERE operacion = 'APERTURA')
SELECT solicitud_id, resultado, cliente_id, tipo,
    if(applied, (SELECT greatest(max(cuenta_id), 99999) FROM cuentas)
        + row_number() OVER (PARTITION BY applied ORDER BY recibida_en, solicitud_id), NULL) AS cuenta_id,
    if(applied, nombre, NULL) AS nombre, if(applied, coalesce(monto, 0), NULL)::DECIMAL(18, 2) AS saldo_final,
    if(applied, 'ACTIVA', NULL) AS estado, if(applied, recibida_en, NULL) AS abierta_en
FROM judged"""

MAINTAINED_ACCOUNTS_SQL = """
WITH asked AS (
    SELECT solicitud_id, recibida_en, operacion, s.cuenta_id, s.tipo, s.estado, c.cuenta_id IS NOT NULL AS known,
        c.tipo AS stored_type, coalesce(c.estado, 'ACTIVA') AS stored_status, coalesce(saldo_final, 0) = 0 AS is_empty,
        s.cuenta_id IS NULL OR (operacion = 'MANTENIMIENTO' AND coalesce(
            s.tipo NOT IN ('ahorro', 'corriente', 'prestamo', 'hipoteca') OR s.estado NOT IN ('ACTIVA', 'BLOQUEADA'),
            false)) AS invalid
    FROM solicitudes s LEFT JOIN cuentas c ON s.cuenta_id = c.cuenta_id WHERE operacion IN ('MANTENIMIENTO', 'CIERRE')),
judged AS (
    SELECT *, CASE WHEN invalid THEN 'DATOS_INVALIDOS' WHEN NOT known THEN 'NO_ENCONTRADA'
        WHEN stored_status = 'CERRADA' OR bool_or(operacion = 'CIERRE' AND is_empty) OVER earlier THEN 'CUENTA_CERRADA'
        WHEN operacion = 'CIERRE' AND NOT is_empty THEN 'SALDO_PENDIENTE' ELSE 'APLICADO' END AS resultado
    FROM asked WINDOW earlier AS (
        PARTITION BY cuenta_id ORDER BY recibida_en, solicitud_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT solicitud_id, cuenta_id, resultado,
    coalesce(last_value(if(resultado = 'APLICADO' AND operacion = 'MANTENIMIENTO', tipo, NULL) IGNORE NULLS)
        OVER so_far,
        stored_type) AS tipo,
    if(known, coalesce(last_value(if(resultado = 'APLICADO', if(operacion = 'CIERRE', 'CERRADA', estado), NULL)
        IGNORE NULLS) OVER so_far, stored_status), NULL) AS estado
FROM judged WINDOW so_far AS (PARTITION BY cuenta_id ORDER BY recibida_en, solicitud_id)"""
