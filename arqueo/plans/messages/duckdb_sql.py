"""DuckDB SQL equivalents of the message queries, written independently of the Spark expressions."""

from arqueo.plans.balances.duckdb_sql import LEGS_VIEW

_TEXT = "VARCHAR"
_INTEGER = "BIGINT"
_MONEY = "DECIMAL(18, 2)"
_TIME = "TIMESTAMP"
_JSON_TYPES = {
    _TEXT: "'VARCHAR'",
    _INTEGER: "'BIGINT', 'UBIGINT'",
    _MONEY: "'BIGINT', 'UBIGINT', 'DOUBLE'",
    _TIME: "'VARCHAR'",
}
_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d(\.\d+)?)?"


def _parse_topic_sql(
    topic: str, header: str, status: str, **fields: tuple[str, str]
) -> str:
    select_exprs, mismatch_checks = [], []
    for column, (json_key, sql_type) in fields.items():
        type_check = f"json_type(body, '$.{json_key}') IN ({_JSON_TYPES[sql_type]})"
        if sql_type == _TIME:
            type_check += (
                f" AND regexp_full_match(body ->> '{json_key}', '{_TIMESTAMP_PATTERN}')"
            )
        select_exprs.append(
            f"if({type_check}, TRY_CAST(body ->> '{json_key}' AS {sql_type}), NULL) AS {column}"
        )
        mismatch_checks.append(
            f"({column} IS NULL AND coalesce(json_type(body, '$.{json_key}'), 'NULL') <> 'NULL')"
        )
    return f"""SELECT mensaje_id, recibido_en, {", ".join(select_exprs)},
        CASE WHEN json_type(body) IS DISTINCT FROM 'OBJECT' OR {" OR ".join(mismatch_checks)} THEN 'UNREADABLE'
             WHEN {next(iter(fields))} IS NULL THEN 'NO_ID' ELSE '{status}' END AS status
    FROM (SELECT *, TRY_CAST(cuerpo AS JSON) AS body FROM mensajes WHERE topico = '{topic}' AND clase = '{header}')"""


def _format_pesos(amount: str) -> str:
    is_odd_half = f"abs({amount} - round({amount})) = 0.5 AND round({amount}) % 2 <> 0"
    rounded = f"if({is_odd_half}, trunc({amount}), round({amount}))"
    return f"'$' || replace(format('{{:,}}', {rounded}::BIGINT), ',', '.')"


_PARSED_EVENTS_SQL = _parse_topic_sql(
    "transaccion",
    "eventoTransaccion",
    "EVENT",
    evento_id=("eventoId", _TEXT),
    tipo=("tipo", _TEXT),
    cuenta_id=("cuentaId", _INTEGER),
    monto=("monto", _MONEY),
    saldo=("saldoResultante", _MONEY),
    referencia=("referencia", _TEXT),
    canal=("canal", _TEXT),
    ocurrido_en=("ocurridoEn", _TIME),
)
_PARSED_ALERTS_SQL = _parse_topic_sql(
    "alertas",
    "alertaSeguridad",
    "ALERT",
    alerta_id=("alertaId", _TEXT),
    tipo=("tipo", _TEXT),
    severidad=("severidad", _TEXT),
    cuenta_id=("cuentaId", _INTEGER),
    monto=("monto", _MONEY),
    detalle=("detalle", _TEXT),
    detectada_en=("detectadaEn", _TIME),
)

MESSAGE_VIEWS = f"""
inspected_events AS ({_PARSED_EVENTS_SQL}),
inspected_alerts AS ({_PARSED_ALERTS_SQL}),
delivered_events AS (SELECT * FROM inspected_events WHERE status = 'EVENT'),
first_events AS (
    SELECT * FROM delivered_events QUALIFY row_number()
        OVER (PARTITION BY evento_id ORDER BY recibido_en, mensaje_id) = 1),
first_alerts AS (
    SELECT * FROM inspected_alerts WHERE status = 'ALERT'
    QUALIFY row_number() OVER (PARTITION BY alerta_id ORDER BY recibido_en, mensaje_id) = 1),
notifications AS (
    SELECT evento_id, cuenta_id,
        CASE tipo WHEN 'RETIRO' THEN 'Retiro realizado' WHEN 'DEPOSITO' THEN 'Deposito recibido'
            WHEN 'TRANSFERENCIA_ENVIADA' THEN 'Transferencia enviada'
            WHEN 'TRANSFERENCIA_RECIBIDA' THEN 'Transferencia recibida' WHEN 'PAGO' THEN 'Pago realizado'
            WHEN 'APERTURA' THEN 'Cuenta abierta' WHEN 'CIERRE' THEN 'Cuenta cerrada'
            ELSE 'Movimiento en tu cuenta' END AS titulo,
        CASE tipo WHEN 'APERTURA' THEN 'Tu cuenta ' || cuenta_id || ' ya esta operativa. Saldo inicial: '
            || {_format_pesos("saldo")}
            WHEN 'CIERRE' THEN 'Tu cuenta ' || cuenta_id || ' fue cerrada'
            ELSE titulo || ' por ' || {_format_pesos("monto")} || ' en tu cuenta ' || cuenta_id || '. Saldo disponible: '
                || {_format_pesos("saldo")} END || '.' AS mensaje,
        canal, recibido_en, mensaje_id
    FROM first_events)
"""

DECODED_MESSAGES_SQL = f"""WITH {MESSAGE_VIEWS},
known AS (
    SELECT mensaje_id, status, evento_id AS id, tipo, cuenta_id, monto, ocurrido_en AS happened_at FROM inspected_events
    UNION ALL SELECT mensaje_id, status, alerta_id, tipo, cuenta_id, monto, detectada_en FROM inspected_alerts)
SELECT mensaje_id, coalesce(known.status, 'UNKNOWN_TYPE') AS status, usable.* EXCLUDE (mensaje_id, status)
FROM mensajes LEFT JOIN known USING (mensaje_id)
    LEFT JOIN (SELECT * FROM known WHERE status IN ('EVENT', 'ALERT')) usable USING (mensaje_id)"""

RECENT_FEEDS_SQL = f"""WITH {MESSAGE_VIEWS}
SELECT feed, (row_number() OVER (PARTITION BY feed ORDER BY recibido_en DESC, mensaje_id DESC))::INTEGER AS position,
    id, tipo, cuenta_id, monto, recibido_en, count(*) OVER (PARTITION BY feed) AS total_seen
FROM (SELECT 'notificaciones' AS feed, evento_id AS id, tipo, cuenta_id, monto, recibido_en, mensaje_id
    FROM first_events
      UNION ALL SELECT 'alertas', alerta_id, tipo, cuenta_id, monto, recibido_en, mensaje_id FROM first_alerts)
QUALIFY position <= 200"""

INBOXES_SQL = f"""WITH {MESSAGE_VIEWS}
SELECT cuenta_id, count(*) AS total, max(recibido_en) AS last_received,
    list(struct_pack(evento_id, titulo, mensaje) ORDER BY recibido_en DESC, mensaje_id DESC)[:20] AS latest
FROM notifications WHERE cuenta_id IS NOT NULL GROUP BY cuenta_id"""

_UNDELIVERED_VIEWS = f"""{MESSAGE_VIEWS},
expected(evento_id, tipo, cuenta_id, monto, ocurrido_en, operation_id) AS (
    SELECT referencia || '-O', 'TRANSFERENCIA_ENVIADA', cuenta_origen, monto, creado_en, pago_id
    FROM pagos WHERE tipo = 'TRANSFERENCIA'
    UNION ALL SELECT referencia || '-D', 'TRANSFERENCIA_RECIBIDA', cuenta_destino, monto, creado_en, pago_id
    FROM pagos WHERE tipo = 'TRANSFERENCIA'
    UNION ALL SELECT referencia, tipo, cuenta_destino, monto, creado_en, pago_id FROM pagos WHERE tipo = 'DEPOSITO'
    UNION ALL SELECT referencia, tipo, cuenta_origen, monto, creado_en, pago_id FROM pagos WHERE tipo = 'PAGO'
    UNION ALL SELECT referencia, 'RETIRO', cuenta_id, monto, ocurrido_en, operacion_id FROM operaciones_atm),
unnotified AS (
    SELECT x.*, if(e.evento_id IS NULL, 'LOST', 'SHADOWED') AS cause
    FROM expected x LEFT JOIN first_events e ON x.evento_id = e.evento_id WHERE e.evento_id IS NULL OR e.tipo <> x.tipo
    QUALIFY row_number() OVER (PARTITION BY x.evento_id, x.tipo ORDER BY x.ocurrido_en, operation_id) = 1)"""

UNDELIVERED_EVENTS_SQL = (
    f"WITH {_UNDELIVERED_VIEWS} SELECT * EXCLUDE (operation_id) FROM unnotified"
)

REPUBLISHED_EVENTS_SQL = f"""WITH {_UNDELIVERED_VIEWS}, {LEGS_VIEW},
renamed AS (
    SELECT *, evento_id || if(cause = 'LOST' AND row_number() OVER by_id = 1, '', '-' || tipo) AS new_id
    FROM unnotified WINDOW by_id AS (PARTITION BY evento_id ORDER BY ocurrido_en, tipo)),
balances AS (
    SELECT source, operation_id, side, coalesce(stated, current - coalesce(sum(credit - debit) OVER later, 0)) AS saldo
    FROM legs LEFT JOIN (SELECT cuenta_id, coalesce(saldo_final, 0) AS current FROM cuentas) USING (cuenta_id)
    WINDOW later AS (PARTITION BY cuenta_id ORDER BY happened_at, source DESC, operation_id, side
        ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING))
SELECT new_id AS evento_id, tipo, cuenta_id, monto, try_cast(saldo AS DECIMAL(18, 2)) AS saldo_resultante,
    r.evento_id AS referencia, if(tipo = 'RETIRO', 'ATM', 'PAGOS') AS canal, ocurrido_en
FROM renamed r LEFT JOIN balances b ON r.operation_id = b.operation_id
    AND source = if(tipo = 'RETIRO', 'operaciones_atm', 'pagos')
    AND side = if(tipo IN ('DEPOSITO', 'TRANSFERENCIA_RECIBIDA'), 1, 0)
WHERE new_id NOT IN (SELECT evento_id FROM first_events)"""

ALERT_COVERAGE_SQL = f"""WITH {MESSAGE_VIEWS}
SELECT alerta_id,
    CASE WHEN mensaje_id IS NULL THEN 'MISSING' WHEN pago_id IS NULL THEN 'UNEXPECTED'
         WHEN a.monto IS DISTINCT FROM p.monto THEN 'AMOUNT_DIFFERS' ELSE 'COVERED' END AS verdict,
    pago_id, p.monto, recibido_en
FROM (SELECT 'ALR-' || referencia AS alerta_id, * FROM pagos WHERE monto >= 1000000
      QUALIFY row_number() OVER (PARTITION BY referencia ORDER BY creado_en, pago_id) = 1) p
    FULL JOIN (SELECT * FROM first_alerts WHERE tipo = 'MONTO_INUSUAL') a USING (alerta_id)"""

REVIEW_QUEUE_SQL = f"""WITH {MESSAGE_VIEWS}
SELECT a.cuenta_id, row_number() OVER (ORDER BY high_alerts DESC, total_monto DESC, a.cuenta_id) AS priority,
    a.* EXCLUDE (cuenta_id), if(c.cuenta_id IS NULL, NULL, coalesce(c.estado, 'ACTIVA')) AS estado, o.cliente_id, rut
FROM (SELECT cuenta_id, count(*) AS alerts, count(*) FILTER (severidad = 'ALTA') AS high_alerts,
          coalesce(sum(monto), 0)::DECIMAL(28, 2) AS total_monto, max(detectada_en) AS last_detected
      FROM first_alerts WHERE cuenta_id IS NOT NULL GROUP BY cuenta_id) a
    LEFT JOIN cuentas c ON a.cuenta_id = c.cuenta_id LEFT JOIN clientes o ON c.cliente_id = o.cliente_id"""
