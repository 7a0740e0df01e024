"""Constants and column helpers for ledger operation types and account statuses."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, lit

DEPOSIT, TRANSFER, BILL_PAYMENT = PAYMENT_OPERATIONS = (
    "DEPOSITO",
    "TRANSFERENCIA",
    "PAGO",
)
WITHDRAWAL = "RETIRO"
OPENING = "APERTURA"
MAINTENANCE, CLOSING = ACCOUNT_CHANGES = ("MANTENIMIENTO", "CIERRE")

MONEY_OPERATIONS = (*PAYMENT_OPERATIONS, WITHDRAWAL)
DEBITS = (TRANSFER, BILL_PAYMENT, WITHDRAWAL)
ALL_OPERATIONS = (*MONEY_OPERATIONS, OPENING, *ACCOUNT_CHANGES)

ACTIVE = "ACTIVA"
BLOCKED = "BLOQUEADA"
CLOSED = "CERRADA"

SAVINGS_TYPES = ("ahorro", "corriente")
DEBT_TYPES = ("prestamo", "hipoteca")
ACCOUNT_TYPES = (*SAVINGS_TYPES, *DEBT_TYPES)

# Result codes used by other modules. The remaining rejection codes are defined next to their rules.
APPLIED = "APLICADO"
INVALID = "DATOS_INVALIDOS"
NOT_OPERATIVE = "CUENTA_NO_OPERATIVA"


def is_operation(*operations: str) -> Column:
    """Return a predicate matching requests of any of the given operation types."""
    return expr(f"operacion IN ({', '.join(map(repr, operations))})")


def effective_status() -> Column:
    """Return the account status. Migrated accounts have a null status and default to active."""
    return coalesce("estado", lit(ACTIVE))
