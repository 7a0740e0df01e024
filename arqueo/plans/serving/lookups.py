"""Indexed key lookups on the four large tables: transactions, movements, payments and withdrawals."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bitwise_not,
    col,
    count,
    lit,
    struct,
)

from arqueo.functions.numbers import MONEY
from arqueo.operators.parallel import run_concurrently
from arqueo.plans.ledger.tables import STORED_PAYMENTS, STORED_WITHDRAWALS
from arqueo.plans.migration.tables import MOVEMENTS, TRANSACTIONS
from arqueo.sources.indexes import Index
from arqueo.sources.warehouse import Warehouse

TRANSACTIONS_BY_DATE = Index("transactions_by_date", TRANSACTIONS, ("fecha",), "id")
MOVEMENTS_BY_ACCOUNT = Index(
    "movements_by_account_year", MOVEMENTS, ("cuenta_id", "anio"), "linea"
)
PAYMENTS_BY_ACCOUNT = Index(
    "payments_by_account",
    STORED_PAYMENTS,
    ("cuenta_id",),
    "pago_id",
    any_of=("cuenta_origen", "cuenta_destino"),
)
PAYMENT_BY_REFERENCE = Index(
    "payment_by_reference", STORED_PAYMENTS, ("referencia",), "pago_id"
)
WITHDRAWAL_BY_REFERENCE = Index(
    "withdrawal_by_reference", STORED_WITHDRAWALS, ("referencia",), "operacion_id"
)
INDEXES = (
    TRANSACTIONS_BY_DATE,
    MOVEMENTS_BY_ACCOUNT,
    PAYMENTS_BY_ACCOUNT,
    PAYMENT_BY_REFERENCE,
    WITHDRAWAL_BY_REFERENCE,
)

_DATE_COLUMN_BY_TABLE = {
    TRANSACTIONS: "fecha",
    MOVEMENTS: "fecha",
    STORED_PAYMENTS: "creado_en",
    STORED_WITHDRAWALS: "ocurrido_en",
}


def build_indexes(warehouse: Warehouse) -> dict[str, bool]:
    """Build or refresh every index and return, by index name, whether a new snapshot was written."""
    rebuilt_flags = run_concurrently(
        warehouse.spark, *(partial(index.arrange, warehouse) for index in INDEXES)
    )
    return {
        index.name: was_rebuilt for index, was_rebuilt in zip(INDEXES, rebuilt_flags)
    }


def run_sample_lookups(warehouse: Warehouse, index: Index) -> DataFrame:
    """Return all rows for the most frequent key (``busiest``) and for the key with the highest row id (``last``).

    Ties are broken by the lowest key, compared as a slash-separated string. A table with no keys returns no rows.
    """
    results = (
        index.find(warehouse, *(key.parts if key else [None])).select(
            lit(index.name).alias("lookup"),
            lit(sample_name).alias("enquiry"),
            col(index.row_id).alias("row_id"),
            lit(key and key.text).cast("string").alias("lookup_key"),
            col(_DATE_COLUMN_BY_TABLE[index.table]).cast("date").alias("fecha"),
            col("monto").cast(MONEY),
        )
        for sample_name, key in _select_sample_keys(warehouse, index)
        .first()
        .asDict()
        .items()
    )
    return reduce(DataFrame.union, results)


def _select_sample_keys(warehouse: Warehouse, index: Index) -> DataFrame:
    """Return one row with the ``busiest`` and ``last`` keys, each a struct with ``text`` and ``parts`` fields."""
    entries = index.entries(warehouse.read(index.table)).dropna(subset=index.key)
    key_stats = entries.groupBy(*index.key).agg(
        count("*").alias("busiest"), F.max(index.row_id).alias("last")
    )
    parts = array(*(col(name).cast("string") for name in index.key))
    key_fields = array_join(parts, "/").alias("text"), parts.alias("parts")
    # Bitwise NOT reverses the sort order of integers and, unlike negation, cannot overflow.
    return key_stats.agg(
        *(
            F.min(struct(bitwise_not(metric), *key_fields)).alias(metric)
            for metric in ("busiest", "last")
        )
    )
