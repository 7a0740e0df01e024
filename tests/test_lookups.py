"""Check that key lookups match a full scan while reading only a small part of the table."""

from datetime import date
from pathlib import Path

import pytest
from arqueo.plans.migration.tables import TRANSACTIONS
from arqueo.plans.serving import lookups
from arqueo.sources.tables import (
    LEGACY_MOVEMENTS,
    LEGACY_TRANSACTIONS,
    PAYMENTS,
    WITHDRAWALS,
    Table,
)
from tests.faults import SimulatedCrash, stop_before_writing
from tests.odd_bank import write_table

ROWS = 6000


def make_skewed_df(spark):
    """Build skewed data for any of the four indexed tables: key 0 has a third of the rows, 200 keys share the rest."""
    keyed_df = spark.range(ROWS).selectExpr(
        "id", "CAST(IF(id % 3 = 0, 0, id % 300) AS int) AS key"
    )
    return keyed_df.selectExpr(
        *(f"id AS {name}" for name in ("id", "linea", "pago_id", "operacion_id")),
        *(
            f"key AS {name}"
            for name in ("cuenta_id", "cuenta_origen", "cuenta_destino")
        ),
        "2025 AS anio",
        "date_from_unix_date(key) AS fecha",
        "concat('R/', key) AS referencia",
    )


def transactions(spark, day_by_id: dict[int, int]):
    rows = [
        (transaction_id, date(2026, 1, day))
        for transaction_id, day in day_by_id.items()
    ]
    return spark.createDataFrame(rows, "id bigint, fecha date").to(TRANSACTIONS.schema)


def find_ids_by_day(warehouse, day: int) -> list[int]:
    return sorted(
        row.id
        for row in lookups.TRANSACTIONS_BY_DATE.find(
            warehouse, date(2026, 1, day)
        ).collect()
    )


@pytest.mark.parametrize(
    ("index", "hot", "cold"),
    [
        (lookups.TRANSACTIONS_BY_DATE, ["1970-01-01"], [date(1970, 1, 8)]),
        (lookups.MOVEMENTS_BY_ACCOUNT, [0], [7, 2025]),
        (lookups.PAYMENTS_BY_ACCOUNT, [0], ["7"]),
        (lookups.PAYMENT_BY_REFERENCE, ["R/0"], ["R/7"]),
        (lookups.WITHDRAWAL_BY_REFERENCE, ["R/0"], ["R/7"]),
    ],
    ids=[index.name for index in lookups.INDEXES],
)
def test_lookup_prunes_files_and_hot_key_is_split_across_write_tasks(
    spark, warehouse, small_tasks, index, hot, cold
):
    warehouse.seed(index.table, make_skewed_df(spark))
    assert index.arrange(warehouse)
    (index_dir,) = Path(warehouse.root.path, "indices", index.name).iterdir()
    index_df = spark.read.parquet(str(index_dir))
    assert set(index.table.schema.names) <= set(index_df.columns)
    rows_per_file = [
        row_count
        for _, row_count in index_df.groupBy("_metadata.file_path").count().collect()
    ]
    assert sum(rows_per_file) == ROWS and max(rows_per_file) < 3 * small_tasks
    cold_key_df = index.find(warehouse, *cold)
    assert (
        cold_key_df.count() == ROWS // 300
        and index.find(warehouse, *hot).count() == ROWS // 3
    )
    assert 0 < len(cold_key_df.inputFiles()) < len(rows_per_file) / 4


def test_lookups_reflect_new_batches_and_index_rebuilds_at_volume_threshold(
    spark, warehouse
):
    index = lookups.TRANSACTIONS_BY_DATE
    assert not index.arrange(warehouse) and find_ids_by_day(warehouse, 1) == []
    warehouse.seed(
        TRANSACTIONS,
        transactions(spark, {1: 1, 2: 1} | dict.fromkeys(range(10, 40), 9)),
    )
    assert index.arrange(warehouse) and not index.arrange(warehouse)
    warehouse.add(TRANSACTIONS, transactions(spark, {2: 2, 3: 1}), 1)
    assert not index.arrange(warehouse)
    assert (find_ids_by_day(warehouse, 1), find_ids_by_day(warehouse, 2)) == (
        [1, 3],
        [2],
    )
    warehouse.add(TRANSACTIONS, transactions(spark, dict.fromkeys(range(3, 7), 2)), 2)
    assert index.arrange(warehouse)
    assert (find_ids_by_day(warehouse, 1), find_ids_by_day(warehouse, 2)) == (
        [1],
        [2, 3, 4, 5, 6],
    )
    warehouse.replace(TRANSACTIONS, transactions(spark, {8: 1}), 3)
    assert find_ids_by_day(warehouse, 1) == [8]


def test_crash_during_index_build_does_not_affect_lookup_results(spark, warehouse):
    warehouse.seed(TRANSACTIONS, transactions(spark, {1: 1}))
    with stop_before_writing(
        warehouse, Table("indices", TRANSACTIONS.ddl)
    ), pytest.raises(SimulatedCrash):
        lookups.build_indexes(warehouse)
    assert find_ids_by_day(warehouse, 1) == [1]
    assert lookups.build_indexes(warehouse)["transactions_by_date"] and find_ids_by_day(
        warehouse, 1
    ) == [1]
