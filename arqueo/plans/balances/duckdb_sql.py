"""The balance queries reimplemented in DuckDB SQL, independently of the Spark expressions."""

from arqueo.plans.migration.duckdb_sql import LEGACY_VIEWS, divide_cents_sql, normalised

LEGS_VIEW = """legs AS (
    SELECT 'pagos' AS source, pago_id AS operation_id, creado_en AS happened_at, cuenta_origen AS cuenta_id,
        0 AS credit, monto AS debit, 0 AS side, saldo_resultante AS stated
    FROM pagos WHERE cuenta_origen IS NOT NULL
    UNION ALL SELECT 'pagos', pago_id, creado_en, cuenta_destino, monto, 0, 1,
        if(cuenta_origen IS NULL, saldo_resultante, NULL)
    FROM pagos WHERE cuenta_destino IS NOT NULL
    UNION ALL SELECT 'operaciones_atm', operacion_id, ocurrido_en, cuenta_id, 0, monto, 0, saldo_resultante
    FROM operaciones_atm)"""

RUNNING_BALANCE_SQL = f"""WITH {LEGACY_VIEWS}
SELECT linea, cuenta_id, fecha,
    (CASE tipo_movimiento WHEN 'deposito' THEN monto WHEN 'no_clasificado' THEN 0 ELSE -monto END)::DECIMAL(18, 2)
        AS delta,
    (sum(delta) OVER (PARTITION BY cuenta_id ORDER BY fecha, linea))::DECIMAL(28, 2) AS saldo
FROM movements"""

DAILY_BALANCES_SQL = f"""WITH {LEGS_VIEW},
days AS (
    SELECT cuenta_id, happened_at::DATE AS fecha, count(*) AS legs, sum(credit)::DECIMAL(28, 2) AS credits,
        sum(debit)::DECIMAL(28, 2) AS debits
    FROM legs GROUP BY 1, 2),
closed AS (
    SELECT days.*, coalesce(saldo_final, 0) - coalesce(sum(credits - debits) OVER (
        PARTITION BY cuenta_id ORDER BY fecha ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING), 0) AS closing
    FROM days JOIN cuentas USING (cuenta_id))
SELECT * EXCLUDE (closing), (closing - credits + debits)::DECIMAL(28, 2) AS opening, closing::DECIMAL(28, 2) AS closing
FROM closed"""

BALANCE_JUMPS_SQL = f"""WITH {LEGS_VIEW},
spans AS (
    SELECT *, last_value(stated IGNORE NULLS) OVER earlier AS last_stated, count(stated) OVER earlier AS span
    FROM legs WINDOW earlier AS (PARTITION BY cuenta_id ORDER BY happened_at, source DESC, operation_id, side
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT source, operation_id, cuenta_id, happened_at,
    (last_stated + sum(credit - debit) OVER (PARTITION BY cuenta_id, span))::DECIMAL(28, 2) AS expected, stated,
    (stated - expected)::DECIMAL(28, 2) AS gap
FROM spans QUALIFY stated <> expected"""

BILLER_TOTALS_SQL = f"""
SELECT *, (sum(total_monto) OVER (PARTITION BY biller, year(fecha), month(fecha) ORDER BY fecha))::DECIMAL(28, 2)
    AS month_to_date
FROM (SELECT {normalised("glosa")} AS biller, creado_en::DATE AS fecha, count(*) AS payments,
          count(DISTINCT cuenta_origen) AS payers, sum(monto)::DECIMAL(28, 2) AS total_monto
      FROM pagos WHERE tipo = 'PAGO' GROUP BY 1, 2)"""

REPLAYED_ACCOUNTS_SQL = f"""WITH {LEGACY_VIEWS}, {LEGS_VIEW},
replays AS (
    SELECT r.*, coalesce((SELECT sum(credit - debit) FROM legs WHERE legs.cuenta_id = r.cuenta_id), 0) AS replayed
    FROM rebuilt r)
SELECT coalesce(c.cuenta_id, r.cuenta_id) AS cuenta_id, r.cuenta_id IS NOT NULL AS rebuilt, cliente_id,
    coalesce(r.nombre, c.nombre) AS nombre, coalesce(r.tipo, c.tipo) AS tipo, estado, r.saldo_final AS opening,
    replayed::DECIMAL(28, 2) AS replayed,
        coalesce(r.saldo_final + replayed, c.saldo_final)::DECIMAL(28, 2) AS saldo_final
FROM cuentas c FULL JOIN replays r ON c.cuenta_id = r.cuenta_id"""

_NEXT_INTEREST = (
    f"({divide_cents_sql('saldo * tasa_anual * 100000', '1200000')})::DECIMAL(28, 2)"
)

COMPOUND_INTEREST_SQL = f"""WITH RECURSIVE {LEGACY_VIEWS},
months AS (
    SELECT cuenta_id, tasa_anual, 1 AS month, interes_mensual::DECIMAL(28, 2) AS interes, saldo_final AS saldo
    FROM interest
    UNION ALL SELECT cuenta_id, tasa_anual, month + 1, {_NEXT_INTEREST}, saldo + {_NEXT_INTEREST}
    FROM months WHERE month < 12)
SELECT cuenta_id, month, sum(interes)::DECIMAL(28, 2) AS interes, sum(saldo)::DECIMAL(28, 2) AS saldo
FROM months GROUP BY cuenta_id, month"""
