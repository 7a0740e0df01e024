"""Transaction legs: one row for each account that a stored operation debits or credits."""

from pyspark.sql import DataFrame

from arqueo.sources.tables import PAYMENTS, WITHDRAWALS

# Sort order within an account: timestamp, payments before withdrawals, operation ID, then debit before credit.
LEG_ORDER = ("happened_at", "is_withdrawal", "operation_id", "is_credit")


def build_legs(payments: DataFrame, withdrawals: DataFrame) -> DataFrame:
    """Build legs with a signed ``delta`` and, if the operation recorded it, the account's balance in ``stated``."""
    payment_legs = payments.selectExpr(
        f"'{PAYMENTS.name}' AS source",
        "false AS is_withdrawal",
        "pago_id AS operation_id",
        "creado_en AS happened_at",
        """stack(2, cuenta_origen, false, -monto, saldo_resultante,
            cuenta_destino, true, monto, IF(cuenta_origen IS NULL, saldo_resultante, NULL)
        ) AS (cuenta_id, is_credit, delta, stated)""",
    )
    withdrawal_legs = withdrawals.selectExpr(
        f"'{WITHDRAWALS.name}' AS source",
        "true AS is_withdrawal",
        "operacion_id AS operation_id",
        "ocurrido_en AS happened_at",
        "cuenta_id",
        "false AS is_credit",
        "-monto AS delta",
        "saldo_resultante AS stated",
    )
    return payment_legs.filter("cuenta_id IS NOT NULL").unionByName(withdrawal_legs)
