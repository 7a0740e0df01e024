"""DuckDB SQL equivalents of the read views, implemented independently of the Spark expressions."""

from arqueo.plans.migration.duckdb_sql import LEGACY_VIEWS

_KNOWN_ACCOUNT_FILTER = "cuenta_id IN (SELECT cuenta_id FROM cuentas)"
_RANKED_MOVEMENTS = """ranked AS (
    SELECT *, row_number() OVER (PARTITION BY cuenta_id ORDER BY fecha DESC, linea DESC) - 1 AS place,
        row_number() OVER (PARTITION BY cuenta_id, anio ORDER BY fecha DESC, linea DESC) - 1 AS place_in_year,
        count(*) OVER (PARTITION BY cuenta_id) AS n
    FROM movements)"""
_PAGE_TOTALS = "n AS total_elementos, (n + 19) // 20 AS total_paginas, pagina = total_paginas - 1 AS ultima"

ACCOUNT_PAGES_SQL = f"""
SELECT cuenta_id, place // 20 AS pagina, (place % 20 + 1)::INTEGER AS position, nombre AS titular, tipo,
    coalesce(c.estado, 'ACTIVA') AS estado, coalesce(saldo_final, 0) AS saldo, cuenta_id < 100000 AS migrada,
    coalesce(c.estado, 'ACTIVA') = 'ACTIVA' AS operativa, {_PAGE_TOTALS}
FROM (SELECT *, row_number() OVER (ORDER BY cuenta_id) - 1 AS place, count(*) OVER () AS n FROM cuentas) c"""

CASH_AVAILABLE_SQL = """
SELECT cuenta_id, coalesce(saldo_final, 0) AS saldo_disponible,
    (floor(greatest(least(saldo_disponible, 200000), 0))::BIGINT // 1000 * 1000)::DECIMAL(18, 2) AS maximo_retirable,
    1000::DECIMAL(18, 2) AS denominacion
FROM cuentas"""

CLIENT_POSITIONS_SQL = """
SELECT cliente_id, rut, segmento,
    coalesce(list({'cuenta_id': cuenta_id, 'tipo': tipo, 'estado': status, 'saldo': saldo} ORDER BY cuenta_id)
        FILTER (cuenta_id IS NOT NULL), []) AS accounts,
    count(*) FILTER (status = 'ACTIVA') AS active_accounts,
    sum(if(tipo IN ('ahorro', 'corriente'), saldo, 0))::DECIMAL(28, 2) AS savings,
    sum(if(tipo IN ('prestamo', 'hipoteca'), saldo, 0))::DECIMAL(28, 2) AS debt
FROM clientes LEFT JOIN (
    SELECT cliente_id, cuenta_id, tipo, coalesce(estado, 'ACTIVA') AS status, coalesce(saldo_final, 0) AS saldo
    FROM cuentas
) USING (cliente_id)
GROUP BY cliente_id, rut, segmento"""

NAME_MATCHES_SQL = """
SELECT search_no, cliente_id, row_number() OVER (PARTITION BY search_no ORDER BY nombre, cliente_id) AS position,
    nombre, rut
FROM clientes JOIN (VALUES (1, 'mir'), (2, 'ñor'), (3, 'ón t'), (4, '%'), (5, '')) searches(search_no, fragment)
    ON contains(lower(nombre), fragment)"""

MOVEMENT_PAGES_SQL = f"""WITH {LEGACY_VIEWS}, {_RANKED_MOVEMENTS}
SELECT linea, cuenta_id, fecha, monto, place // 20 AS pagina, (place % 20 + 1)::INTEGER AS position, {_PAGE_TOTALS},
    place_in_year // 20 AS pagina_anio
FROM ranked"""

LATEST_MOVEMENTS_SQL = f"""WITH {LEGACY_VIEWS}, {_RANKED_MOVEMENTS}
SELECT cuenta_id, (place + 1)::INTEGER AS position, linea, fecha, tipo_movimiento, monto, descripcion, estado
FROM ranked WHERE place < 10 AND {_KNOWN_ACCOUNT_FILTER}"""

STATEMENT_HISTORY_SQL = f"""WITH {LEGACY_VIEWS}
SELECT s.cuenta_id, s.anio, count(*) FILTER (o.anio >= s.anio)::INTEGER AS position, s.cantidad_movimientos,
    s.saldo_neto,
    (s.saldo_neto - max(o.saldo_neto) FILTER (o.anio = s.anio - 1))::DECIMAL(28, 2) AS net_change,
    (sum(o.saldo_neto) FILTER (o.anio <= s.anio))::DECIMAL(28, 2) AS cumulative_net,
    sum(o.movimientos_con_anomalia)::BIGINT AS anomalies_all_years
FROM statements s JOIN statements o USING (cuenta_id) WHERE {_KNOWN_ACCOUNT_FILTER}
GROUP BY s.cuenta_id, s.anio, s.cantidad_movimientos, s.saldo_neto"""

INTEREST_PAGES_SQL = f"""WITH {LEGACY_VIEWS}
SELECT cuenta_id, pagina,
    list(struct_pack(linea, tipo_cuenta, saldo_inicial, tasa_anual, interes_mensual, saldo_final,
        estado) ORDER BY linea)
        AS contenido, {_PAGE_TOTALS}
FROM (SELECT *, (row_number() OVER (PARTITION BY cuenta_id ORDER BY linea) - 1) // 20 AS pagina,
          count(*) OVER (PARTITION BY cuenta_id) AS n FROM interest WHERE {_KNOWN_ACCOUNT_FILTER})
GROUP BY cuenta_id, pagina, n"""

_INTEREST_SUMMARY = """SELECT cuenta_id, count(*) AS registros,
    sum(interes_mensual)::DECIMAL(28, 2) AS interes_mensual_total,
    first(tasa_anual ORDER BY linea) AS tasa_anual, count(DISTINCT interest.tasa_anual) > 1 AS mixed_rates
FROM interest GROUP BY cuenta_id"""

INTEREST_SUMMARY_SQL = f"WITH {LEGACY_VIEWS} {_INTEREST_SUMMARY}"

SUMMARY_PAGES_SQL = f"""WITH {LEGACY_VIEWS},
answers AS (
    SELECT 'closed' AS request, * FROM days WHERE fecha BETWEEN '2025-01-01' AND '2025-06-30'
    UNION ALL SELECT 'open', * FROM days)
SELECT request, fecha, (row_number() OVER newest - 1) // 30 AS pagina,
    ((row_number() OVER newest - 1) % 30 + 1)::INTEGER AS position, * EXCLUDE (request, fecha),
    count(*) OVER (PARTITION BY request) AS total_elementos
FROM answers WINDOW newest AS (PARTITION BY request ORDER BY fecha DESC)"""

PAYMENT_HISTORY_SQL = """
SELECT cuenta_id, pago_id, row_number() OVER (PARTITION BY cuenta_id ORDER BY creado_en DESC, pago_id DESC) AS position,
    referencia, tipo, sum(amount)::DECIMAL(18, 2) AS signed_monto, max(other) AS counterparty, creado_en
FROM (SELECT cuenta_origen AS cuenta_id, -monto AS amount, cuenta_destino AS other, * FROM pagos
      UNION ALL SELECT cuenta_destino, monto, cuenta_origen, * FROM pagos)
WHERE cuenta_id IS NOT NULL GROUP BY cuenta_id, pago_id, referencia, tipo, creado_en"""

MOBILE_SUMMARIES_SQL = f"""WITH {LEGACY_VIEWS}, {_RANKED_MOVEMENTS},
newest AS (
    SELECT cuenta_id, list({{'f': fecha, 't': tipo_movimiento, 'm': monto,
        'd': if(length(descripcion) > 24, descripcion[:23] || '…', descripcion)}} ORDER BY place) AS ultimos
    FROM ranked WHERE place < 5 GROUP BY cuenta_id)
SELECT cuenta_id AS id, nombre AS titular, tipo, saldo_final AS saldo, coalesce(ultimos, []) AS ultimos
FROM cuentas LEFT JOIN newest USING (cuenta_id)"""

DASHBOARDS_SQL = f"""WITH {LEGACY_VIEWS}, {_RANKED_MOVEMENTS},
first_page AS (
    SELECT cuenta_id, n, list(struct_pack(id := linea, fecha, tipo := tipo_movimiento, monto, descripcion, estado,
        observaciones) ORDER BY place) AS items
    FROM ranked WHERE place < 20 GROUP BY cuenta_id, n),
years AS (
    SELECT cuenta_id, sum(movimientos_con_anomalia) AS anomalies,
        list(struct_pack(anio, cantidad_movimientos, total_depositos, total_retiros, total_compras, total_pagos,
            saldo_neto, movimientos_con_anomalia) ORDER BY anio DESC) AS years
    FROM statements GROUP BY cuenta_id)
SELECT cuenta_id,
    struct_pack(nombre, tipo_cuenta := tipo, identificado := upper(nombre) IS DISTINCT FROM 'SIN IDENTIFICAR')
        AS titular,
    struct_pack(saldo_actual := saldo_final, interes_acumulado := interes_total, registros_procesados, actualizado_en)
        AS resumen,
    coalesce(years.years, []) AS estados_anuales,
    struct_pack(tipo_cuenta := tipo, tasa_anual, registros := coalesce(registros, 0),
        interes_mensual_total := coalesce(interes_mensual_total, 0))
        AS intereses,
    struct_pack(items := coalesce(items, []), pagina := 0, tamano := 20, total := coalesce(n, 0),
        total_paginas := (coalesce(n, 0) + 19) // 20, ultima := coalesce(n, 0) <= 20) AS movimientos,
    list_filter([
        if(upper(nombre) IS DISTINCT FROM 'SIN IDENTIFICAR', NULL,
           'El titular de esta cuenta no pudo ser identificado en la migracion.'),
        if(anomalies > 0, 'Hay ' || anomalies || ' movimiento(s) marcados como anomalia para revision.', NULL),
        if(anomalies IS NULL, 'Esta cuenta no tiene estados de cuenta anuales generados.', NULL)
    ], lambda warning: warning IS NOT NULL) AS avisos
FROM cuentas LEFT JOIN first_page USING (cuenta_id) LEFT JOIN years USING (cuenta_id)
    LEFT JOIN ({_INTEREST_SUMMARY}) USING (cuenta_id)"""

HOLDING_PAGES_SQL = """
SELECT cliente_id, (place - 1) // 20 AS pagina,
    list(struct_pack(cuenta_id, tipo, estado := coalesce(estado, 'ACTIVA'), saldo := coalesce(saldo_final, 0))
        ORDER BY cuenta_id) AS contenido,
    total_elementos, (total_elementos + 19) // 20 AS total_paginas, max(place) = total_elementos AS ultima
FROM (SELECT *, row_number() OVER (PARTITION BY cliente_id ORDER BY cuenta_id) AS place,
          count(*) OVER (PARTITION BY cliente_id) AS total_elementos
      FROM cuentas SEMI JOIN clientes USING (cliente_id))
GROUP BY cliente_id, pagina, total_elementos"""

SAMPLE_LOOKUPS_SQL = f"""WITH {LEGACY_VIEWS},
entries(lookup, row_id, lookup_key, fecha, monto) AS (
    SELECT 'transactions_by_date', id, fecha::VARCHAR, fecha, monto::DECIMAL(18, 2) FROM transactions
    UNION SELECT 'movements_by_account_year', linea, cuenta_id || '/' || anio, fecha, monto FROM movements
    UNION SELECT 'payments_by_account', pago_id, cuenta_origen::VARCHAR, creado_en::DATE, monto FROM pagos
    UNION SELECT 'payments_by_account', pago_id, cuenta_destino::VARCHAR, creado_en::DATE, monto FROM pagos
    UNION SELECT 'payment_by_reference', pago_id, referencia, creado_en::DATE, monto FROM pagos
    UNION SELECT 'withdrawal_by_reference', operacion_id, referencia, ocurrido_en::DATE, monto FROM operaciones_atm),
sizes AS (
    SELECT lookup, lookup_key, count(*) AS n, max(row_id) AS highest
    FROM entries WHERE lookup_key IS NOT NULL GROUP BY ALL),
asked AS (
    SELECT lookup, 'busiest' AS enquiry, first(lookup_key ORDER BY n DESC, lookup_key) AS lookup_key
    FROM sizes GROUP BY lookup
    UNION ALL SELECT lookup, 'last', first(lookup_key ORDER BY highest DESC, lookup_key) FROM sizes GROUP BY lookup)
SELECT lookup, enquiry, row_id, lookup_key, fecha, monto FROM asked JOIN entries USING (lookup, lookup_key)"""
