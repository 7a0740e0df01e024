"""Monthly compound interest projection."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from arqueo.functions.numbers import TOTAL, total


def project_compound_interest(interest: DataFrame, months: int = 12) -> DataFrame:
    """Project interest and balance per account and month, compounding on each input row's rounded balance.

    Months are unpivoted only after aggregation, so the shuffle carries one row per account.
    """
    balances = interest.selectExpr(
        "cuenta_id",
        "saldo_inicial AS saldo_0",
        "saldo_final AS saldo_1",
        "CAST(tasa_anual * 0.01 AS decimal(6,5)) AS rate",
    )
    for month in range(2, months + 1):
        previous_balance = f"saldo_{month - 1}"
        new_balance = f"CAST({previous_balance} + CAST({previous_balance} * rate / 12 AS {TOTAL}) AS {TOTAL})"
        balances = balances.selectExpr("*", f"{new_balance} AS saldo_{month}")
    account_totals = balances.groupBy("cuenta_id").agg(
        *(
            total(f"saldo_{month}").alias(f"saldo_{month}")
            for month in range(months + 1)
        )
    )
    stack_args = ", ".join(
        f"{month}, CAST(saldo_{month} - saldo_{month - 1} AS {TOTAL}), saldo_{month}"
        for month in range(1, months + 1)
    )
    return account_totals.select(
        "cuenta_id", expr(f"stack({months}, {stack_args}) AS (month, interes, saldo)")
    )
