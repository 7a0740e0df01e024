"""DuckDB SQL equivalents of the client queries, implemented independently of the Spark expressions."""

from arqueo.plans.migration.duckdb_sql import trim_sql

CLIENT_VIEWS = rf"""
ruts AS (
    SELECT solicitud_id, upper(replace(replace(rut, '.', ''), ' ', '')) AS cleaned,
        nullif(regexp_extract(cleaned, '^(\d{{7,8}})-[\dK]$', 1), '') AS body,
        11 - list_sum([body[-i]::INTEGER * (2 + (i - 1) % 6) FOR i IN range(1, length(body) + 1)]) % 11 AS remainder,
        CASE remainder WHEN 11 THEN '0' WHEN 10 THEN 'K' ELSE remainder::VARCHAR END AS expected_digit,
        CASE WHEN {trim_sql("rut")} = '' THEN 'MISSING' WHEN body IS NULL THEN 'BAD_SHAPE'
             WHEN cleaned[-1] <> expected_digit THEN 'BAD_DIGIT' ELSE 'VALID' END AS verdict
    FROM solicitudes_cliente WHERE operacion = 'ALTA'),
screened AS (
    SELECT s.*, cleaned, list_sort(list_filter([
        if(operacion = 'ALTA' AND verdict <> 'VALID', 'rut', NULL),
        if(operacion <> 'ALTA' AND cliente_id IS NULL, 'cliente_id', NULL),
        if(operacion = 'ESTADO' AND coalesce(estado, '') NOT IN ('ACTIVO', 'INACTIVO'), 'estado', NULL)
    ] || if(operacion = 'ESTADO', [], [
        if({trim_sql("nombre")} = '' OR length(nombre) > 100, 'nombre', NULL),
        if(length(email) > 120 OR NOT regexp_full_match(email, '|[^@\x00-\x20]+@[^@\x00-\x20]+'), 'email', NULL),
        if(NOT regexp_full_match(telefono, '\+?\d{{8,15}}'), 'telefono', NULL),
        if(length(direccion) > 160, 'direccion', NULL),
        if(fecha_nacimiento >= recibida_en::DATE, 'fecha_nacimiento', NULL),
        if(segmento NOT IN ('PERSONA', 'PYME'), 'segmento', NULL)
    ]), lambda name: name IS NOT NULL)) AS faults, len(faults) = 0 AS valid
    FROM solicitudes_cliente s LEFT JOIN ruts USING (solicitud_id) WHERE operacion IN ('ALTA', 'PERFIL', 'ESTADO')),
steps AS (
    SELECT cliente_id, NULL::TIMESTAMP AS recibida_en, NULL::BIGINT AS solicitud_id,
        struct_pack(nombre, email, telefono, direccion, fecha_nacimiento) AS contact, segmento, estado
    FROM clientes
    UNION ALL SELECT cliente_id, recibida_en, solicitud_id,
        if(operacion = 'PERFIL',
           struct_pack(nombre := {trim_sql("nombre")}, email, telefono, direccion, fecha_nacimiento), NULL),
        if(operacion = 'PERFIL', segmento, NULL), if(operacion = 'ESTADO', estado, NULL)
    FROM screened WHERE valid AND operacion <> 'ALTA' AND cliente_id IN (SELECT cliente_id FROM clientes)),
states AS (
    SELECT cliente_id, recibida_en, solicitud_id, row_number() OVER in_order - 1 AS changes,
        last_value(contact IGNORE NULLS) OVER in_order AS contact,
        last_value(segmento IGNORE NULLS) OVER in_order AS segmento,
        last_value(estado IGNORE NULLS) OVER in_order AS estado
    FROM steps WINDOW in_order AS (PARTITION BY cliente_id ORDER BY recibida_en NULLS FIRST, solicitud_id)),
merged AS (
    SELECT cliente_id, rut, contact.*, s.segmento, s.estado, coalesce(recibida_en, actualizado_en) AS actualizado_en,
        changes
    FROM states s JOIN clientes USING (cliente_id) QUALIFY changes = max(changes) OVER (PARTITION BY cliente_id))
"""

RUT_VERDICTS_SQL = f"WITH {CLIENT_VIEWS} SELECT solicitud_id, cleaned AS rut, expected_digit, verdict FROM ruts"
FIELD_FAULTS_SQL = (
    f"WITH {CLIENT_VIEWS} SELECT solicitud_id, operacion, valid, faults FROM screened"
)
MERGED_CLIENTS_SQL = f"WITH {CLIENT_VIEWS} SELECT * FROM merged"

REGISTRATIONS_SQL = f"""WITH {CLIENT_VIEWS},
judged AS (
    SELECT *, valid AND cleaned NOT IN (SELECT rut FROM clientes)
        AND row_number() OVER (PARTITION BY valid, cleaned ORDER BY recibida_en, solicitud_id) = 1 AS applied
    FROM screened WHERE operacion = 'ALTA')
SELECT solicitud_id, CASE WHEN applied THEN 'APLICADO' WHEN valid THEN 'CONFLICTO' ELSE 'DATOS_INVALIDOS' END
    AS resultado,
    cleaned AS rut,
    if(applied, (SELECT coalesce(max(cliente_id), 0) FROM clientes)
        + row_number() OVER (PARTITION BY applied ORDER BY recibida_en, solicitud_id), NULL) AS cliente_id,
    if(applied, {trim_sql("nombre")}, NULL) AS nombre, if(applied, coalesce(segmento, 'PERSONA'), NULL) AS segmento,
    if(applied, 'ACTIVO', NULL) AS estado
FROM judged"""

PROFILE_VERSIONS_SQL = f"""WITH {CLIENT_VIEWS},
versions AS (
    SELECT * FROM states
    QUALIFY (contact, segmento, estado) IS DISTINCT FROM
        lag((contact, segmento, estado)) OVER (PARTITION BY cliente_id ORDER BY changes))
SELECT cliente_id, (row_number() OVER in_order - 1)::INTEGER AS version, solicitud_id, recibida_en AS valid_from,
    lead(recibida_en) OVER in_order AS valid_to, contact.*, segmento, estado
FROM versions WINDOW in_order AS (PARTITION BY cliente_id ORDER BY changes)"""
