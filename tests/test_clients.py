"""Tests for the client registry with interrupted runs, duplicates and late-arriving changes."""

import pytest

from arqueo.plans.clients import duckdb_sql
from arqueo.plans.clients.jobs import Registry
from arqueo.sources.tables import CLIENT_REQUESTS, CLIENTS
from tests.compare import assert_same_records, connect_duckdb, collect_records


@pytest.fixture
def registry(spark, odd_dir, warehouse) -> Registry:
    return Registry(warehouse).start_with(CLIENTS.read(spark, odd_dir))


def test_merge_handles_out_of_order_and_duplicate_changes(spark, odd_dir, registry):
    requests_df = CLIENT_REQUESTS.read(spark, odd_dir)
    for batch_df in (
        requests_df.filter("day(recibida_en) > 9"),
        requests_df.filter("day(recibida_en) > 7"),
        requests_df,
    ):
        registry.merge_changes(batch_df)
    expected = (
        connect_duckdb(odd_dir).sql(duckdb_sql.MERGED_CLIENTS_SQL).to_arrow_table()
    )
    merged_df = registry.clients().fillna(0, "changes").select(*expected.column_names)
    assert_same_records(collect_records(merged_df), expected.to_pylist())
