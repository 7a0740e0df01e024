"""Client jobs and reports over a directory of tables. Jobs write to a fresh warehouse."""

from pyspark.sql import DataFrame, SparkSession

from arqueo.functions.numbers import null_to_zero
from arqueo.plans.clients.changes import change_outcomes, build_profile_history
from arqueo.plans.clients.jobs import Registry
from arqueo.plans.clients.screening import (
    PROFILE_CHANGE,
    REGISTRATION,
    STATUS_CHANGE,
    validate_ruts,
    validate_requests,
)
from arqueo.sources.tables import CLIENT_REQUESTS, CLIENTS
from arqueo.sources.warehouse import Warehouse


def rut_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean each registration's RUT (tax ID) and validate its check digit."""
    return validate_ruts(CLIENT_REQUESTS.read(spark, data_dir))


def client_request_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client request with the fields that failed validation."""
    requests = validate_requests(
        CLIENT_REQUESTS.read(spark, data_dir),
        REGISTRATION,
        PROFILE_CHANGE,
        STATUS_CHANGE,
    )
    return requests.select("solicitud_id", "operacion", "valid", "faults")


def client_registration_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register new clients and return each request's result with the client it created, if any."""
    registry = Registry(Warehouse.fresh(spark)).start_with(
        CLIENTS.read(spark, data_dir)
    )
    registry.register(CLIENT_REQUESTS.read(spark, data_dir))
    outcomes = registry.outcomes().select(
        "solicitud_id", "resultado", "rut", "cliente_id"
    )
    rejected = outcomes.filter("cliente_id IS NULL")
    applied = outcomes.filter("cliente_id IS NOT NULL")
    registered = applied.join(
        registry.clients().select("cliente_id", "nombre", "segmento", "estado"),
        "cliente_id",
    )
    return rejected.unionByName(registered, allowMissingColumns=True)


def client_profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each client's profile and status with its validity period."""
    clients = CLIENTS.read(spark, data_dir)
    return build_profile_history(
        change_outcomes(CLIENT_REQUESTS.read(spark, data_dir), clients), clients
    )
