"""ATM jobs and reports that run on a directory of tables."""

from pyspark.sql import DataFrame, SparkSession

from arqueo.plans.atm.audit_log import parse_log, aggregate_terminal_days
from arqueo.plans.atm.enquiries import enrich_enquiries
from arqueo.plans.atm.forecast import backtest_cash_forecast
from arqueo.plans.atm.reconciliation import reconcile
from arqueo.plans.balances.legs import build_legs
from arqueo.sources.tables import ACCOUNTS, ATM_LOG, PAYMENTS, WITHDRAWALS
from arqueo.sources.warehouse import Warehouse


def atm_reconciliation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the audit log with the stored withdrawals, write the discrepancies and return all results."""
    return reconcile(
        Warehouse.fresh(spark),
        ATM_LOG.read(spark, data_dir),
        WITHDRAWALS.read(spark, data_dir),
    )


def atm_terminal_daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return activity counts and cash dispensed per terminal and day."""
    return aggregate_terminal_days(parse_log(ATM_LOG.read(spark, data_dir)))


def atm_enquiry_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the balance and withdrawal limit as of each logged balance enquiry."""
    legs = build_legs(PAYMENTS.read(spark, data_dir), WITHDRAWALS.read(spark, data_dir))
    return enrich_enquiries(
        parse_log(ATM_LOG.read(spark, data_dir)), legs, ACCOUNTS.read(spark, data_dir)
    )


def atm_cash_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each terminal's forecast and actual cash dispensed for the last two weeks of the log."""
    return backtest_cash_forecast(atm_terminal_daily_report(spark, data_dir))
