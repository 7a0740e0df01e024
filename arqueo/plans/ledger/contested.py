"""Who got each reference and tax number that more than one party wanted."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from arqueo.functions.text import is_blank
from arqueo.plans.clients.screening import REGISTRATION
from arqueo.plans.clients.tables import CLIENT_OUTCOMES, STORED_CLIENTS
from arqueo.plans.ledger.tables import OUTCOMES, STORED_PAYMENTS, STORED_WITHDRAWALS
from arqueo.plans.ledger.vocabulary import (
    APPLIED,
    PAYMENT_OPERATIONS,
    WITHDRAWAL,
    is_operation,
)
from arqueo.sources.scratch import stage
from arqueo.sources.tables import Table
from arqueo.sources.warehouse import Warehouse

# Each table with its unique column, the journal of the requests that claim its values, and their kinds.
_UNIQUE_KEYS = (
    (STORED_PAYMENTS, "referencia", OUTCOMES, PAYMENT_OPERATIONS),
    (STORED_WITHDRAWALS, "referencia", OUTCOMES, (WITHDRAWAL,)),
    (STORED_CLIENTS, "rut", CLIENT_OUTCOMES, (REGISTRATION,)),
)
_KEY_COLUMNS = ["tabla", "key_value"]


def find_key_conflicts(warehouse: Warehouse, since: int = 1) -> DataFrame:
    """Each key that several requests claimed from batch ``since`` on, or that one claimed although it was stored.

    Refused requests claim too, and a blank key claims nothing. ``solicitud_id`` is the claimant that
    was applied, if any. ``stored_rows`` held the key before that batch and ``published_rows`` hold it now.
    """
    # Staged, so that their true size decides how the far larger tables are searched for them.
    claimed = stage(_count_key_claims(warehouse, since))
    holders = (
        _with_key_columns(warehouse.read(table, before=before), table, column).select(
            *_KEY_COLUMNS, lit(True).alias(moment)
        )
        for table, column, _, _ in _UNIQUE_KEYS
        for moment, before in (("stored", since), ("published", None))
    )
    held = reduce(_union_by_name, holders).join(claimed, _KEY_COLUMNS, "left_semi")
    return (
        _union_by_name(claimed, held)
        .groupBy(*_KEY_COLUMNS)
        .agg(
            F.max("claims").alias("claims"),
            count("stored").alias("stored_rows"),
            F.max("solicitud_id").alias("solicitud_id"),
            count("published").alias("published_rows"),
        )
        .filter("claims > 1 OR stored_rows > 0")
    )


def _count_key_claims(warehouse: Warehouse, since: int) -> DataFrame:
    winner = when(col("resultado") == APPLIED, col("solicitud_id")).alias("winner")
    claims = (
        _with_key_columns(
            warehouse.read(journal, since).filter(is_operation(*kinds)), table, column
        ).select(*_KEY_COLUMNS, winner)
        for table, column, journal, kinds in _UNIQUE_KEYS
    )
    named = reduce(DataFrame.union, claims).filter(~is_blank("key_value"))
    return named.groupBy(*_KEY_COLUMNS).agg(
        count("*").alias("claims"), F.min("winner").alias("solicitud_id")
    )


def _with_key_columns(rows: DataFrame, table: Table, column: str) -> DataFrame:
    return rows.withColumns({"tabla": lit(table.name), "key_value": col(column)})


def _union_by_name(rows: DataFrame, more: DataFrame) -> DataFrame:
    return rows.unionByName(more, allowMissingColumns=True)
