"""Point-in-time balances for ATM balance enquiries, used to resolve customer disputes.

The log records only that an enquiry was made. The response is reconstructed from the current balance
by reversing every later operation.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from arqueo.functions.numbers import TOTAL, null_to_zero
from arqueo.operators.joins import lookup
from arqueo.operators.running import with_running_measures, cumulative_sum
from arqueo.plans.atm.audit_log import ENQUIRY, get_well_formed_lines
from arqueo.plans.serving.accounts import max_withdrawable
from arqueo.settings import CashLimits
from arqueo.sources.scratch import stage


def enrich_enquiries(
    parsed_log: DataFrame,
    legs: DataFrame,
    accounts: DataFrame,
    cash_limits: CashLimits = CashLimits(),
) -> DataFrame:
    """Add the balance and withdrawal limit as of each enquiry, both null if the account did not exist at the time.

    An operation with the same timestamp as an enquiry counts as already applied.
    """
    enquiries = get_well_formed_lines(parsed_log.filter(col("kind") == ENQUIRY))
    enquiries = enquiries.select("linea_id", "registrado_en", "terminal", "cuenta_id")
    deltas = legs.groupBy("cuenta_id", col("happened_at").alias("registrado_en")).agg(
        F.sum("delta").alias("delta")
    )
    # One timeline per account avoids a range join. In descending order, deltas (null linea_id) sort last on ties.
    timeline = stage(enquiries.unionByName(deltas, allowMissingColumns=True))
    running_totals = with_running_measures(
        timeline,
        ["cuenta_id"],
        ["registrado_en", "linea_id"],
        descending=True,
        later=cumulative_sum(col("delta")),
    )
    current_balances = accounts.select(
        "cuenta_id", "abierta_en", null_to_zero("saldo_final").alias("current")
    )
    account_existed = expr(
        "current IS NOT NULL AND (abierta_en IS NULL OR abierta_en <= registrado_en)"
    )
    balance = (col("current") - col("later")).cast(TOTAL)
    return lookup(
        running_totals.filter("linea_id IS NOT NULL"), current_balances, ["cuenta_id"]
    ).select(
        *enquiries.columns,
        account_existed.alias("found"),
        when(account_existed, balance).alias("saldo_disponible"),
        when(account_existed, max_withdrawable(balance, cash_limits)).alias(
            "maximo_retirable"
        ),
    )
