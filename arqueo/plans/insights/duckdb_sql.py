"""Recursive DuckDB SQL equivalents of the graph queries. Suitable for small datasets only."""

_TRANSFERS = "transfers AS (SELECT * FROM pagos WHERE tipo = 'TRANSFERENCIA' AND cuenta_origen <> cuenta_destino)"

LINKED_GROUPS_SQL = f"""WITH RECURSIVE {_TRANSFERS},
links(a, b) AS (SELECT cuenta_origen, cuenta_destino FROM transfers UNION SELECT cuenta_destino, cuenta_origen
    FROM transfers),
reach(cuenta_id, label) AS (
    SELECT a, a FROM links GROUP BY a HAVING a < min(b) UNION SELECT b, label FROM reach JOIN links ON cuenta_id = a),
members AS (SELECT cuenta_id, min(label) AS group_id FROM reach GROUP BY cuenta_id),
traffic AS (
    SELECT group_id, count(*) AS group_transfers, sum(monto)::DECIMAL(28, 2) AS group_monto
    FROM transfers JOIN members ON cuenta_origen = cuenta_id GROUP BY group_id)
SELECT cuenta_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_accounts, group_transfers, group_monto
FROM members JOIN traffic USING (group_id)"""

FLAGGED_REACH_SQL = f"""WITH RECURSIVE {_TRANSFERS},
flagged AS (
    SELECT pago_id, cuenta_destino, creado_en, monto FROM transfers WHERE monto >= 1000000
    UNION SELECT t.pago_id, t.cuenta_destino, t.creado_en, t.monto
    FROM flagged f JOIN transfers t ON t.cuenta_origen = f.cuenta_destino AND t.creado_en > f.creado_en)
SELECT cuenta_destino AS cuenta_id, creado_en AS reached_at, pago_id, monto >= 1000000 AS direct,
    count(*) OVER received AS flagged_transfers, (sum(monto) OVER received)::DECIMAL(28, 2) AS flagged_monto
FROM flagged WINDOW received AS (PARTITION BY cuenta_destino)
QUALIFY row_number() OVER (PARTITION BY cuenta_destino ORDER BY creado_en, pago_id) = 1"""
