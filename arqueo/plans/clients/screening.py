"""Field validation rules for client requests."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, col, isnull, length, size, when

from arqueo.functions.rut import clean_rut, expected_check_digit, is_valid_rut
from arqueo.functions.text import is_blank

REGISTRATION = "ALTA"
PROFILE_CHANGE = "PERFIL"
STATUS_CHANGE = "ESTADO"

ACTIVE_CLIENT, INACTIVE_CLIENT = CLIENT_STATUSES = ("ACTIVO", "INACTIVO")
DEFAULT_SEGMENT, _ = SEGMENTS = ("PERSONA", "PYME")

_NAME_WIDTH = 100
_EMAIL_WIDTH = 120
_ADDRESS_WIDTH = 160
_EMAIL = r"^(?:[^@\x00-\x20]++@[^@\x00-\x20]++)?\z"
_PHONE = r"^\+?\d{8,15}\z"


def faults() -> Column:
    """Return the names of a request's invalid fields in alphabetical order. Optional fields may be null."""
    operation = col("operacion")
    has_profile = operation.isin(REGISTRATION, PROFILE_CHANGE)
    failure_conditions = {
        "cliente_id": (operation != REGISTRATION) & isnull("cliente_id"),
        "direccion": has_profile & (length("direccion") > _ADDRESS_WIDTH),
        "email": has_profile
        & ((length("email") > _EMAIL_WIDTH) | ~col("email").rlike(_EMAIL)),
        "estado": (operation == STATUS_CHANGE)
        & (isnull("estado") | ~col("estado").isin(*CLIENT_STATUSES)),
        "fecha_nacimiento": has_profile
        & (col("fecha_nacimiento") >= col("recibida_en").cast("date")),
        "nombre": has_profile & (is_blank("nombre") | (length("nombre") > _NAME_WIDTH)),
        "rut": (operation == REGISTRATION) & ~is_valid_rut(clean_rut("rut")),
        "segmento": has_profile & ~col("segmento").isin(*SEGMENTS),
        "telefono": has_profile & ~col("telefono").rlike(_PHONE),
    }
    return array_compact(
        array(
            *(
                when(is_invalid, field)
                for field, is_invalid in failure_conditions.items()
            )
        )
    )


def validate_requests(requests: DataFrame, *operations: str) -> DataFrame:
    """Filter requests to the given operations and add the ``faults`` and ``valid`` columns."""
    matching_requests = requests.filter(col("operacion").isin(*operations))
    return matching_requests.withColumn("faults", faults()).withColumn(
        "valid", size("faults") == 0
    )


def validate_ruts(requests: DataFrame) -> DataFrame:
    """Return each registration's cleaned RUT (tax ID), expected check digit and validation result."""
    cleaned_rut = col("cleaned")
    expected_digit = col("expected_digit")
    validation_result = (
        when(is_blank("rut"), "MISSING")
        .when(expected_digit.isNull(), "BAD_SHAPE")
        .when(cleaned_rut.endswith(expected_digit), "VALID")
        .otherwise("BAD_DIGIT")
    )
    return (
        requests.filter(col("operacion") == REGISTRATION)
        .withColumn("cleaned", clean_rut("rut"))
        .withColumn("expected_digit", expected_check_digit(cleaned_rut))
        .select(
            "solicitud_id",
            cleaned_rut.alias("rut"),
            expected_digit,
            validation_result.alias("verdict"),
        )
    )
