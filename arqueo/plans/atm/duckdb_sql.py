"""The ATM queries reimplemented in DuckDB SQL, independently of the Spark expressions."""

_AMOUNT = r"\d{1,16}(\.\d{1,2})?"
_WITHDRAWAL = rf"terminal=[^ ]+ cuenta=\d{{1,18}} monto={_AMOUNT} referencia=[^ ]+"

LOG_VIEW = rf"""log AS (
    SELECT DISTINCT linea_id, registrado_en, split_part(texto, ' ', 1) AS kind,
        regexp_extract(texto, ' terminal=([^ ]+)', 1) AS terminal,
        TRY_CAST(regexp_extract(texto, ' cuenta=(\d+)', 1) AS BIGINT) AS cuenta_id,
        TRY_CAST(regexp_extract(texto, ' monto=([^ ]+)', 1) AS DECIMAL(18, 2)) AS monto,
        nullif(regexp_extract(texto, ' referencia=([^ ]+)', 1), '') AS referencia,
        texto LIKE '% duplicado=true' AS is_replay
    FROM auditoria_atm
    WHERE regexp_full_match(texto, 'CONSULTA_SALDO terminal=[^ ]+ cuenta=\d{{1,18}}')
        OR regexp_full_match(texto, 'RETIRO_SOLICITADO {_WITHDRAWAL}')
        OR regexp_full_match(texto, 'RETIRO_CONFIRMADO {_WITHDRAWAL}'
            || ' saldo={_AMOUNT} duplicado=(true|false)'))"""

RECONCILED_REFERENCES_SQL = f"""WITH {LOG_VIEW},
stored AS (
    SELECT * FROM operaciones_atm QUALIFY row_number()
        OVER (PARTITION BY referencia ORDER BY ocurrido_en, operacion_id) = 1)
SELECT referencia, first(coalesce(s.cuenta_id, l.cuenta_id) ORDER BY registrado_en, linea_id) AS cuenta_id,
    first(coalesce(s.monto, l.monto) ORDER BY registrado_en, linea_id) AS monto,
    count(*) FILTER (kind = 'RETIRO_SOLICITADO') AS requests,
        count(*) FILTER (kind = 'RETIRO_CONFIRMADO') AS confirmations,
    CASE WHEN count(operacion_id) = 0 THEN if(confirmations > 0, 'CONFIRMED_NOT_STORED', 'NOT_APPLIED')
         WHEN bool_or(s.cuenta_id <> l.cuenta_id OR s.monto <> l.monto) THEN 'MISMATCH'
         WHEN confirmations = 0 THEN 'DEBITED_UNCONFIRMED' ELSE 'MATCHED' END AS verdict
FROM (SELECT * FROM log WHERE referencia IS NOT NULL) l FULL JOIN stored s USING (referencia) GROUP BY referencia"""

TERMINAL_DAYS_SQL = f"""WITH {LOG_VIEW}
SELECT terminal, registrado_en::DATE AS fecha, count(*) FILTER (kind = 'CONSULTA_SALDO') AS enquiries,
    count(*) FILTER (kind = 'RETIRO_SOLICITADO') AS requests,
        count(*) FILTER (kind = 'RETIRO_CONFIRMADO') AS confirmations,
    count(*) FILTER (is_replay) AS replays, count(DISTINCT cuenta_id) AS accounts,
    sum(if(kind = 'RETIRO_CONFIRMADO' AND place = 1, monto, 0))::DECIMAL(28, 2) AS cash_paid
FROM (SELECT *, row_number() OVER (PARTITION BY kind, referencia ORDER BY registrado_en, linea_id) AS place FROM log)
GROUP BY 1, 2"""

ANSWERED_ENQUIRIES_SQL = f"""WITH {LOG_VIEW}, moves AS (
    SELECT cuenta_origen AS account, creado_en AS moved_at, -monto AS delta FROM pagos
    UNION ALL SELECT cuenta_destino, creado_en, monto FROM pagos
    UNION ALL SELECT cuenta_id, ocurrido_en, -monto FROM operaciones_atm),
asked AS (
    SELECT *, (SELECT coalesce(sum(delta), 0) FROM moves WHERE account = cuenta_id AND moved_at > registrado_en)
        AS later
    FROM log WHERE kind = 'CONSULTA_SALDO')
SELECT linea_id, registrado_en, terminal, asked.cuenta_id,
    c.cuenta_id IS NOT NULL AND NOT coalesce(abierta_en > registrado_en, false) AS found,
    if(found, coalesce(saldo_final, 0) - later, NULL)::DECIMAL(28, 2) AS saldo_disponible,
    if(found, floor(greatest(least(saldo_disponible, 200000), 0) / 1000) * 1000, NULL)::DECIMAL(18, 2)
        AS maximo_retirable
FROM asked LEFT JOIN cuentas c ON asked.cuenta_id = c.cuenta_id"""
