"""Republish events for stored operations whose customer was never notified.

A lost event keeps its id, so subscribers can deduplicate the original if it arrives late. An event
whose id collides with another operation's would be dropped as a duplicate, so its type is appended to the id.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, concat_ws, expr, row_number, when

from arqueo.functions.numbers import MONEY, null_to_zero
from arqueo.operators.joins import lookup
from arqueo.operators.running import with_running_measures, cumulative_sum
from arqueo.plans.balances.legs import LEG_ORDER, build_legs
from arqueo.plans.ledger.settlement import Books
from arqueo.plans.ledger.tables import OUTBOX
from arqueo.plans.ledger.vocabulary import DEPOSIT, WITHDRAWAL
from arqueo.plans.messages.audits import build_expected_events, find_undelivered_events
from arqueo.plans.messages.topics import (
    CASH_MACHINE,
    EVENTS,
    PAYMENT_SERVICE,
    TRANSFER_RECEIVED,
)
from arqueo.sources.scratch import scratch_scope, stage
from arqueo.sources.warehouse import Warehouse

_LEG_KEY = ["operation_id", "is_withdrawal", "is_credit"]
# Unique per leg. Setting both low bits avoids collisions: the ledger's own message ids never set both.
_MESSAGE_ID_EXPR = (
    "shiftleft(operation_id, 4) + IF(is_withdrawal, 8, 0) + IF(is_credit, 4, 0) + 3"
)


def redeliver(warehouse: Warehouse, books: Books, received_messages: DataFrame) -> int:
    """Publish events missing from both ``received_messages`` and the outbox, and return the number published."""
    delivered_events = EVENTS.first_deliveries(
        received_messages.unionByName(warehouse.read(OUTBOX))
    )
    with scratch_scope():
        missing_events = rebuild_missing_events(
            books, stage(delivered_events.select("evento_id", "tipo"))
        )
        return warehouse.add(
            OUTBOX,
            EVENTS.encode(missing_events, expr(_MESSAGE_ID_EXPR)),
            warehouse.new_batch(),
        )


def rebuild_missing_events(books: Books, delivered_events: DataFrame) -> DataFrame:
    """Rebuild the full payload of each undelivered event from ``books``. Scans ``delivered_events`` twice."""
    event_type = col("tipo")
    original_id = col("evento_id")
    # Each window partition has at most one row per event type.
    row_num = row_number().over(
        Window.partitionBy(original_id).orderBy("ocurrido_en", event_type)
    )
    has_id_collision = (col("cause") == "SHADOWED") | (row_num > 1)
    candidate_events = find_undelivered_events(
        build_expected_events(books.payments, books.withdrawals), delivered_events
    ).withColumns(
        {
            "evento_id": when(
                has_id_collision, concat_ws("-", original_id, event_type)
            ).otherwise(original_id),
            "referencia": original_id,
            "canal": when(event_type == WITHDRAWAL, CASH_MACHINE).otherwise(
                PAYMENT_SERVICE
            ),
            "is_withdrawal": event_type == WITHDRAWAL,
            "is_credit": event_type.isin(DEPOSIT, TRANSFER_RECEIVED),
        }
    )
    missing_events = stage(
        candidate_events.join(delivered_events, "evento_id", "left_anti")
    )
    return missing_events.join(
        _compute_balances_after(books, missing_events.select("cuenta_id").distinct()),
        _LEG_KEY,
        "left",
    )


def _compute_balances_after(books: Books, accounts: DataFrame) -> DataFrame:
    """Return the balance after each leg of ``accounts``, derived from the current balance if none was stored."""
    legs = stage(
        lookup(
            build_legs(books.payments, books.withdrawals),
            accounts,
            ["cuenta_id"],
            "left_semi",
        )
    )
    reverse_running_totals = with_running_measures(
        legs,
        ["cuenta_id"],
        LEG_ORDER,
        descending=True,
        since=cumulative_sum(col("delta")),
    )
    current_balances = books.accounts.select(
        "cuenta_id", null_to_zero("saldo_final").alias("current")
    )
    return lookup(reverse_running_totals, current_balances, ["cuenta_id"]).selectExpr(
        *_LEG_KEY,
        f"coalesce(stated, try_cast(current - since + delta AS {MONEY})) AS saldo_resultante",
    )
