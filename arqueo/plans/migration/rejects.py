"""The reject log, which records the contents and reject reason of every row that was not loaded."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    localtimestamp,
    substring,
    when,
)

from arqueo.functions.text import null_to_empty, concat_parts
from arqueo.plans.migration.interest import find_duplicates
from arqueo.plans.migration.layouts import INTEREST_JOB, JOBS, Layout
from arqueo.plans.migration.tables import get_reject_table
from arqueo.settings import ErrorCaps
from arqueo.sources.warehouse import Warehouse

LOAD = "load"
DEDUPE = "dedupe"
SUMMARY = "summary"

# Malformed lines are rejected in the reading phase; rows that fail validation are rejected in the processing phase.
READING, PROCESSING = "LECTURA", "PROCESO"
MALFORMED_LINE = "LINEA_MAL_FORMADA"
INVALID_ROW = "REGISTRO_INVALIDO"
DUPLICATE_ROW = "REGISTRO_DUPLICADO"

_REASON_WIDTH, _RECORD_WIDTH = 300, 500
_DUPLICATE_REASON = "registro duplicado"


class TooManyBadRowsError(Exception):
    """Raised when an input has more malformed or invalid rows than its error limits allow."""


def malformed_text(df: DataFrame) -> Column:
    """Return the raw text of malformed lines. Always null for rows read from a table."""
    return col("texto") if "texto" in df.columns else lit(None).cast("string")


def invalid_rows(parsed: DataFrame, layout: Layout, *origin: str) -> DataFrame:
    """Build reject log entries for malformed lines and invalid rows, with the ``origin`` lineage columns first."""
    raw_line = malformed_text(parsed)
    is_malformed = raw_line.isNotNull()
    labels = [name.replace("cuenta_id", "cuentaId") for name in layout.fields]
    serialized_record = concat_ws(
        ", ",
        *(
            concat_parts(f"{label}=", null_to_empty(name))
            for label, name in zip(labels, layout.fields)
        ),
    )
    reason = when(
        is_malformed, f"linea mal formada: se esperaban {len(labels)} campos"
    ).otherwise(col("motivo"))
    return parsed.filter("motivo IS NOT NULL").select(
        *origin,
        when(is_malformed, READING).otherwise(PROCESSING).alias("fase"),
        reason.alias("motivo"),
        coalesce(raw_line, serialized_record).alias("registro"),
        when(is_malformed, MALFORMED_LINE).otherwise(INVALID_ROW).alias("clase_error"),
    )


def build_duplicate_rejects(loaded_interest: DataFrame) -> DataFrame:
    """Build reject log entries for interest rows that duplicate an earlier row."""
    return find_duplicates(loaded_interest).select(
        "linea",
        lit(PROCESSING).alias("fase"),
        concat_parts(
            f"{_DUPLICATE_REASON}: identico a la fila cargada con id ",
            col("kept_linea"),
        ).alias("motivo"),
        "registro",
        lit(DUPLICATE_ROW).alias("clase_error"),
    )


def format_reject_log(entries: DataFrame, job: str, step: str) -> DataFrame:
    """Add the job, step and timestamp to ``entries`` and truncate text to the log's column widths."""
    return entries.withColumns(
        {
            "job": lit(job),
            "step": lit(step),
            "motivo": substring("motivo", 1, _REASON_WIDTH),
            "registro": substring("registro", 1, _RECORD_WIDTH),
            "ocurrido_en": localtimestamp(),
        }
    )


def replace_rejects(
    warehouse: Warehouse, entries: DataFrame, job: str, step: str
) -> int:
    """Overwrite the step's reject table with ``entries`` and return the number of rows written."""
    return warehouse.replace(
        get_reject_table(job, step),
        format_reject_log(entries, job, step),
        warehouse.new_batch(),
    )


def read_reject_log(warehouse: Warehouse) -> DataFrame:
    """Read and union the reject tables of all jobs."""
    reject_tables = [
        *(get_reject_table(job, LOAD) for job in JOBS),
        get_reject_table(INTEREST_JOB, DEDUPE),
    ]
    return reduce(DataFrame.union, map(warehouse.read, reject_tables))


def enforce_error_limits(
    job: str, invalid_count: int, malformed_count: int, limits: ErrorCaps
) -> None:
    """Raise ``TooManyBadRowsError`` if either count exceeds its limit."""
    for label, count, limit in (
        ("malformed lines", malformed_count, limits.malformed_lines),
        ("invalid rows", invalid_count, limits.invalid_rows),
    ):
        if limit is not None and count > limit:
            raise TooManyBadRowsError(
                f"{job}: {count} {label}, at most {limit} allowed"
            )


def count_rejects(reject_log: DataFrame) -> DataFrame:
    """Count rejects by job and reason. Duplicates are grouped under one reason, as their messages embed line numbers."""
    reason = when(col("clase_error") == DUPLICATE_ROW, _DUPLICATE_REASON).otherwise(
        col("motivo")
    )
    return reject_log.groupBy("job", reason.alias("motivo")).agg(
        F.count("*").alias("descartados"), F.min("linea").alias("first_linea")
    )
