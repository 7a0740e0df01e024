"""Balance reports and the account rebuild job, run on a directory of tables."""

from pyspark.sql import DataFrame, SparkSession

from arqueo.plans.balances import statements
from arqueo.plans.balances.legs import build_legs
from arqueo.plans.balances.projection import project_compound_interest
from arqueo.plans.balances.rebuild import rebuild_with_replay, read_rebuilt_accounts
from arqueo.plans.migration.queries import interest_calculated, movements_validated
from arqueo.sources.tables import ACCOUNTS, PAYMENTS, STORED_ACCOUNTS, WITHDRAWALS
from arqueo.sources.warehouse import Warehouse


def movement_running_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's running balance over its legacy movements."""
    return statements.compute_running_balance(movements_validated(spark, data_dir))


def account_daily_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return opening and closing balances per account and day, reconstructed from the stored operations."""
    return statements.compute_daily_balances(
        _read_legs(spark, data_dir), ACCOUNTS.read(spark, data_dir)
    )


def stored_balance_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find recorded balances that differ from the previous recorded balance plus the operations since."""
    return statements.find_balance_discrepancies(_read_legs(spark, data_dir))


def biller_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily and month-to-date totals of the stored bill payments owed to each biller."""
    return statements.compute_biller_totals(PAYMENTS.read(spark, data_dir))


def account_rebuild_with_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the migrated accounts, preserving owner, status and later operations, and return the written table."""
    warehouse = Warehouse.fresh(spark)
    warehouse.seed(STORED_ACCOUNTS, ACCOUNTS.read(spark, data_dir))
    rebuild_with_replay(
        warehouse, interest_calculated(spark, data_dir), _read_legs(spark, data_dir)
    )
    return read_rebuilt_accounts(warehouse)


def interest_compound_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project a year of monthly interest per account, compounded on rounded balances."""
    return project_compound_interest(interest_calculated(spark, data_dir))


def _read_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_legs(PAYMENTS.read(spark, data_dir), WITHDRAWALS.read(spark, data_dir))
