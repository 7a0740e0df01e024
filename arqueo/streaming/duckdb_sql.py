"""DuckDB batch queries that define the expected final output of the streaming jobs."""

from arqueo.plans.atm.duckdb_sql import LOG_VIEW
from arqueo.plans.clients.duckdb_sql import CLIENT_VIEWS
from arqueo.plans.deliveries.duckdb_sql import DELIVERY_VIEWS
from arqueo.plans.messages.duckdb_sql import MESSAGE_VIEWS
from arqueo.plans.migration.duckdb_sql import build_daily_summary_sql

NOTIFICATIONS_SQL = (
    f"WITH {MESSAGE_VIEWS} SELECT * EXCLUDE (mensaje_id) FROM notifications"
)

RECORDED_ALERTS_SQL = f"""WITH {MESSAGE_VIEWS}
SELECT alerta_id, tipo, severidad, cuenta_id, monto, detalle, detectada_en, recibido_en FROM first_alerts"""

ACCOUNTING_TOTALS_SQL = f"""WITH {MESSAGE_VIEWS}
SELECT ocurrido_en::DATE AS fecha, e.tipo, coalesce(o.segmento, 'SIN_CLIENTE') AS segmento, count(*) AS event_count,
    coalesce(sum(monto), 0)::DECIMAL(28, 2) AS total_monto,
    count(*) FILTER (recibido_en::DATE > ocurrido_en::DATE) AS late_events
FROM first_events e LEFT JOIN cuentas USING (cuenta_id) LEFT JOIN clientes o USING (cliente_id)
WHERE ocurrido_en IS NOT NULL GROUP BY 1, 2, 3"""

REPORTED_BALANCES_SQL = f"""WITH {MESSAGE_VIEWS}
SELECT cuenta_id, saldo, evento_id, ocurrido_en, count(*) OVER (PARTITION BY cuenta_id) AS event_count
FROM first_events WHERE cuenta_id IS NOT NULL AND saldo IS NOT NULL AND ocurrido_en IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY cuenta_id ORDER BY ocurrido_en DESC, evento_id DESC) = 1"""

WITHDRAWAL_BURSTS_SQL = f"""WITH {MESSAGE_VIEWS},
paused AS (
    SELECT *, ocurrido_en >= lag(ocurrido_en) OVER (PARTITION BY cuenta_id ORDER BY ocurrido_en) + INTERVAL 10 MINUTE
        AS pause
    FROM first_events WHERE tipo = 'RETIRO' AND cuenta_id IS NOT NULL AND ocurrido_en IS NOT NULL)
SELECT cuenta_id, min(ocurrido_en) AS started, max(ocurrido_en) AS ended, count(*) AS withdrawals,
    coalesce(sum(monto), 0)::DECIMAL(28, 2) AS total_monto
FROM (SELECT *, count(*) FILTER (pause) OVER (PARTITION BY cuenta_id ORDER BY ocurrido_en) AS run FROM paused)
GROUP BY cuenta_id, run HAVING count(*) >= 3"""

SUBSCRIBER_COUNTS_SQL = f"""WITH {MESSAGE_VIEWS}
SELECT unnest(['notificaciones', 'antifraude', 'contabilidad']) AS subscriber, *
FROM (SELECT tipo, count(*) AS deliveries, count(DISTINCT evento_id) AS event_ids FROM delivered_events
    GROUP BY tipo)"""

UNCONFIRMED_REQUESTS_SQL = f"""WITH {LOG_VIEW}
SELECT linea_id, registrado_en, terminal, cuenta_id, monto, referencia FROM log asked
WHERE kind = 'RETIRO_SOLICITADO' AND NOT EXISTS (
    SELECT 1 FROM log WHERE kind = 'RETIRO_CONFIRMADO' AND referencia = asked.referencia
        AND registrado_en BETWEEN asked.registrado_en AND asked.registrado_en + INTERVAL 60 SECOND)"""

CHANGED_CLIENTS_SQL = (
    f"WITH {CLIENT_VIEWS} SELECT * EXCLUDE (rut, changes) FROM merged WHERE changes > 0"
)
DELIVERED_DAYS_SQL = f"WITH {DELIVERY_VIEWS} {build_daily_summary_sql('winners')}"
