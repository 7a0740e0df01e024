"""Constants for column values shared by the legacy loads."""

# Data quality status of a loaded row: valid as is, repaired, or flagged for review.
VALID = "VALIDO"
REPAIRED = "CORREGIDO"
ANOMALY = "ANOMALIA"

# Fallback type for rows whose source type is not recognized.
UNCLASSIFIED = "no_clasificado"

# Shared reject reasons and notes.
MISSING_ACCOUNT = "cuenta_id ausente o no numerico"
MISSING_AMOUNT = "monto ausente o no numerico"
ZERO_AMOUNT = "monto en cero"
