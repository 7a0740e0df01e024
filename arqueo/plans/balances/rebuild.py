"""Reloading of migrated accounts without losing their online activity.

The standard interest job overwrites a migrated account with the values in the source file. Here the
file's balance is only the opening balance, and the stored operations are replayed on top of it.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from arqueo.functions.numbers import TOTAL, null_to_zero, total
from arqueo.plans.migration.interest import build_migrated_accounts
from arqueo.plans.migration.tables import OPENING_BALANCES
from arqueo.settings import FIRST_ONLINE_ACCOUNT
from arqueo.sources.tables import STORED_ACCOUNTS
from arqueo.sources.warehouse import Warehouse


def rebuild_with_replay(
    warehouse: Warehouse, interest: DataFrame, legs: DataFrame
) -> None:
    """Overwrite the opening balances, replay ``legs`` on top of them and upsert the resulting accounts."""
    batch_id = warehouse.new_batch()
    warehouse.replace(OPENING_BALANCES, build_migrated_accounts(interest), batch_id)
    net_changes = (
        legs.filter(col("cuenta_id") < FIRST_ONLINE_ACCOUNT)
        .groupBy("cuenta_id")
        .agg(total("delta").alias("replayed"))
    )
    rebuilt_columns = [
        name for name in OPENING_BALANCES.schema.names if name != "cuenta_id"
    ]
    rebuilt_accounts = (
        warehouse.read(OPENING_BALANCES)
        .join(
            warehouse.read(STORED_ACCOUNTS).drop(*rebuilt_columns), "cuenta_id", "left"
        )
        .join(net_changes, "cuenta_id", "left")
        .withColumn(
            "saldo_final", (col("saldo_final") + null_to_zero("replayed")).cast(TOTAL)
        )
    )
    warehouse.add(STORED_ACCOUNTS, rebuilt_accounts, batch_id)


def read_rebuilt_accounts(warehouse: Warehouse) -> DataFrame:
    """Read all accounts, adding the opening balance and net replayed amount for those that were rebuilt."""
    opening_balances = warehouse.read(OPENING_BALANCES).selectExpr(
        "cuenta_id", "saldo_final AS opening"
    )
    return (
        warehouse.read(STORED_ACCOUNTS)
        .join(opening_balances, "cuenta_id", "left")
        .selectExpr(
            "cuenta_id",
            "opening IS NOT NULL AS rebuilt",
            "cliente_id",
            "nombre",
            "tipo",
            "estado",
            "opening",
            f"CAST(saldo_final - opening AS {TOTAL}) AS replayed",
            "saldo_final",
        )
    )
