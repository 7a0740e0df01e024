"""Tables written by file ingestion. ``archivo`` and ``numero`` identify a row's source file and line number."""

from arqueo.plans.migration.layouts import (
    INTEREST_JOB,
    STATEMENTS_JOB,
    TRANSACTIONS_JOB,
)
from arqueo.plans.migration.tables import (
    INTEREST_COLUMNS,
    MOVEMENT_COLUMNS,
    TRANSACTION_COLUMNS,
)
from arqueo.sources.tables import Table

LINEAGE_COLUMNS = ("archivo", "numero")

# Ingestion log: every received file, with its row counts and load status.
RECEIVED_FILES = Table(
    "archivos_recibidos",
    "archivo string, layout string, data_lines bigint, malformed bigint, invalid bigint, loaded bigint, status string",
)
QUARANTINE = Table(
    "cuarentena_entregas",
    "archivo string, numero bigint, fase string, motivo string, registro string, clase_error string",
)
STAGING_TABLES = {
    layout: Table(f"entregado_{layout}", f"archivo string, numero bigint, {columns}")
    for layout, columns in (
        (TRANSACTIONS_JOB, TRANSACTION_COLUMNS),
        (INTEREST_JOB, INTEREST_COLUMNS),
        (STATEMENTS_JOB, MOVEMENT_COLUMNS),
    )
}
# Incoming interest rows dropped as duplicates, each with the id of the stored row it duplicates.
DUPLICATE_INTEREST = Table(
    "intereses_repetidos",
    "archivo string, numero bigint, kept_linea bigint, registro string",
    key=LINEAGE_COLUMNS,
)
