"""Check that all queries handle empty tables and avoid expensive operators in their physical plans."""

import re

import pytest

from arqueo.catalogue import all_queries
from arqueo.plans.balances.queries import biller_settlement
from arqueo.plans.serving.queries import latest_movements
from arqueo.sources import tables
from arqueo.sources.tables import Table
from tests.odd_bank import write_table

# These queries report on jobs, steps or tables, so they return rows even for empty input.
ROWS_WITHOUT_INPUT = {
    "migration_run_all": 7,
    "migration_restart": 7,
    "migration_run_metrics": 3,
}


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("empty_bank")
    for table in vars(tables).values():
        if isinstance(table, Table) and not table.key:
            write_table(folder, table, [])
    return str(folder)


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", all_queries())
def test_query_handles_empty_tables_and_avoids_expensive_operators(
    spark, empty_dir, name
):
    result_df = all_queries()[name](spark, empty_dir)
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython",
        get_executed_plan(result_df),
    )
    assert len(result_df.collect()) == ROWS_WITHOUT_INPUT.get(name, 0)


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, data_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    scan = get_executed_plan(biller_settlement(session, data_dir)).split("FileScan")[1]
    assert "EqualTo(tipo,PAGO)" in scan and "referencia" not in scan


def test_top_n_applies_window_group_limit_before_shuffle(spark, data_dir):
    assert re.search(
        r"WindowGroupLimit .* 10, Partial",
        get_executed_plan(latest_movements(spark, data_dir)),
    )


@pytest.mark.parametrize(
    "name", ["transactions_validated", "interest_calculated", "movements_validated"]
)
def test_cleaning_codegen_stays_below_jit_method_size_limit(
    spark, data_dir, capsys, name
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    all_queries()[name](session, data_dir).explain("codegen")
    assert (
        0
        < max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )
