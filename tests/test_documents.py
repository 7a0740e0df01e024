"""Tests for the nested documents exported to the mobile app and web dashboard."""

import json
from decimal import Decimal

import pytest

from arqueo.plans.migration.queries import interest_calculated, movements_validated
from arqueo.plans.serving import duckdb_sql, queries
from arqueo.plans.serving.documents import dashboards
from arqueo.sources.tables import ACCOUNTS
from tests.compare import assert_matches_sql, collect_records
from tests.odd_bank import EXISTING_ACCOUNT_IDS


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
def test_mobile_documents_match_rows_and_omit_null_fields(spark, request, folder):
    folder = request.getfixturevalue(folder)
    summaries_df = queries.mobile_summary_export(spark, folder)
    assert_matches_sql(
        summaries_df.drop("documento"), duckdb_sql.MOBILE_SUMMARIES_SQL, folder
    )
    for row in collect_records(summaries_df):
        document = json.loads(row.pop("documento"), parse_float=Decimal)
        row["ultimos"] = [
            {**movement, "f": movement["f"].isoformat()} for movement in row["ultimos"]
        ]
        assert document == {
            name: value for name, value in row.items() if value is not None
        }


def test_dashboard_paginates_movements_for_selected_year(spark, odd_dir):
    movements_df = movements_validated(spark, odd_dir)
    rows_2024 = movements_df.filter(
        f"cuenta_id = {EXISTING_ACCOUNT_IDS} AND anio = 2024"
    ).collect()
    expected_ids = [
        row.linea
        for row in sorted(
            rows_2024, key=lambda row: (row.fecha, row.linea), reverse=True
        )
    ]
    account_df = ACCOUNTS.read(spark, odd_dir).filter(
        f"cuenta_id = {EXISTING_ACCOUNT_IDS}"
    )
    last_page = (len(rows_2024) - 1) // 7
    for page in (1, last_page):
        dashboard = dashboards(
            account_df, movements_df, interest_calculated(spark, odd_dir), 2024, page, 7
        ).first()
        movements_page = dashboard.movimientos
        assert [item.id for item in movements_page["items"]] == expected_ids[
            7 * page : 7 * page + 7
        ]
        assert (
            movements_page.total,
            movements_page.total_paginas,
            movements_page.ultima,
        ) == (len(rows_2024), last_page + 1, page == last_page)
        assert len(dashboard.estados_anuales) > 1
