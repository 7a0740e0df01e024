"""Client registration: one client per RUT (tax ID), with IDs assigned in request order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, struct, when

from arqueo.functions.numbers import null_to_zero
from arqueo.functions.rut import clean_rut
from arqueo.functions.text import trim_padding
from arqueo.operators.ranking import first_per_key
from arqueo.operators.running import row_number, with_running_measures
from arqueo.plans.clients.screening import (
    ACTIVE_CLIENT,
    DEFAULT_SEGMENT,
    REGISTRATION,
    validate_requests,
)
from arqueo.plans.ledger.vocabulary import APPLIED, INVALID
from arqueo.sources.scratch import stage
from arqueo.sources.tables import REQUEST_ORDER


def registration_outcomes(requests: DataFrame, clients: DataFrame) -> DataFrame:
    """Return each registration with its result code. Only the first valid request for an unused RUT is accepted."""
    registrations = validate_requests(requests, REGISTRATION).withColumn(
        "rut", clean_rut("rut")
    )
    first_per_rut = first_per_key(
        registrations.filter("valid").select("rut", *REQUEST_ORDER),
        ["rut"],
        REQUEST_ORDER,
    )
    accepted = with_running_measures(
        stage(first_per_rut.join(clients, "rut", "left_anti")),
        [],
        REQUEST_ORDER,
        place=row_number(),
    )
    is_accepted = isnotnull("place")
    max_client_id = clients.agg(null_to_zero(F.max("cliente_id"))).scalar()
    return registrations.join(
        accepted.select("solicitud_id", "place"), "solicitud_id", "left"
    ).withColumns(
        {
            "resultado": when(is_accepted, APPLIED)
            .when(col("valid"), "CONFLICTO")
            .otherwise(INVALID),
            "cliente_id": max_client_id + col("place"),
        }
    )


def build_new_clients(outcomes: DataFrame) -> DataFrame:
    """Build client rows from the applied registrations, keeping the source ``solicitud_id``."""
    return outcomes.filter(
        (col("operacion") == REGISTRATION) & (col("resultado") == APPLIED)
    ).withColumns(
        {
            "nombre": trim_padding("nombre"),
            "segmento": coalesce("segmento", lit(DEFAULT_SEGMENT)),
            "estado": lit(ACTIVE_CLIENT),
            "creado_en": col("recibida_en"),
            "actualizado_en": col("recibida_en"),
            "alta_segun": struct(*REQUEST_ORDER),
        }
    )
