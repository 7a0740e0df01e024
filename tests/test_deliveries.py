"""Tests for ingesting and merging delivered files. The invalid and malformed lines are synthetic."""

import gzip
from datetime import date, datetime
from pathlib import Path

import pytest

from arqueo.plans.deliveries.intake import DeliveryMissingError, DeliveryLoader
from arqueo.plans.deliveries.merge import (
    apply_deliveries,
    classify_merge_actions,
    merge_deliveries,
)
from arqueo.plans.deliveries.tables import (
    STAGING_TABLES,
    RECEIVED_FILES,
    QUARANTINE,
    DUPLICATE_INTEREST,
)
from arqueo.plans.migration.layouts import (
    INTEREST_JOB,
    STATEMENTS_JOB,
    TRANSACTIONS_JOB,
)
from arqueo.plans.migration.tables import (
    DAILY_SUMMARY,
    GENERATED_AT,
    INTEREST,
    MOVEMENTS,
    STATEMENTS,
    TRANSACTIONS,
)
from arqueo.settings import ErrorCaps, MigrationSettings
from tests.faults import SimulatedCrash, stop_before_writing

GOOD = "1,2026-01-01,5,credito"
INVALID = "2,2026-13-01,5,credito"
MALFORMED = '3,"2026'


@pytest.fixture
def inbox(tmp_path) -> Path:
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


@pytest.fixture
def deliver(inbox, warehouse):
    def deliver_files(layout: str = TRANSACTIONS_JOB, **files: list[str]) -> None:
        for name, lines in files.items():
            (inbox / f"{layout}_{name}").write_text("\n".join(["header", *lines]))
        DeliveryLoader(
            warehouse, [layout], MigrationSettings(caps=ErrorCaps(2, 1))
        ).ingest_folder(str(inbox))
        apply_deliveries(warehouse)

    return deliver_files


def daily_totals(warehouse) -> dict[date, int]:
    return dict(warehouse.read(DAILY_SUMMARY).select("fecha", "monto_total").collect())


def test_error_limits_are_inclusive_and_rejected_files_are_only_quarantined(
    warehouse, deliver
):
    deliver(
        a=[GOOD, INVALID, INVALID, MALFORMED],
        b=[GOOD, *[INVALID] * 3],
        c=[GOOD, *[INVALID] * 3, *[MALFORMED] * 2],
    )
    assert sorted(
        (row.archivo[-1], row.status, row.loaded)
        for row in warehouse.read(RECEIVED_FILES).collect()
    ) == [
        ("a", "LOADED", 1),
        ("b", "TOO_MANY_INVALID", 0),
        ("c", "CORRUPT", 0),
    ]
    assert [
        row.archivo
        for row in warehouse.read(STAGING_TABLES[TRANSACTIONS_JOB]).collect()
    ] == ["transacciones_a"]
    assert dict(warehouse.read(QUARANTINE).groupBy("fase").count().collect()) == {
        "LECTURA": 3,
        "PROCESO": 8,
    }


def test_upsert_prefers_last_file_by_name_and_drops_empty_summary_days(
    warehouse, deliver
):
    deliver(b=[GOOD, "2,2026-01-02,7,debito"])
    deliver(c=["1,2026-01-02,10,credito"])
    assert daily_totals(warehouse) == {date(2026, 1, 2): 17}
    deliver(a=["1,2026-01-03,100,credito", "9,2026-01-03,1,credito"])
    assert daily_totals(warehouse) == {date(2026, 1, 2): 17, date(2026, 1, 3): 1}


def test_merge_avoids_broadcast_for_small_files_with_many_ids(
    spark, warehouse, small_tasks, capsys
):
    warehouse.seed(TRANSACTIONS, spark.range(1000))
    delivered_df = spark.range(600, 1300).selectExpr(
        "id", "'transacciones_a' AS archivo", "id AS numero"
    )
    warehouse.add(
        STAGING_TABLES[TRANSACTIONS_JOB],
        delivered_df.to(STAGING_TABLES[TRANSACTIONS_JOB].schema),
        warehouse.new_batch(),
    )
    before_df = warehouse.read(TRANSACTIONS)
    merge_deliveries(warehouse)
    actions_df = classify_merge_actions(before_df, warehouse.read(TRANSACTIONS))
    assert dict(actions_df.groupBy("action").count().collect()) == {
        "KEPT": 600,
        "UPDATED": 400,
        "INSERTED": 300,
    }
    actions_df.explain()
    assert "Broadcast" not in capsys.readouterr().out


@pytest.mark.parametrize(
    "table",
    [
        RECEIVED_FILES,
        QUARANTINE,
        STAGING_TABLES[TRANSACTIONS_JOB],
        TRANSACTIONS,
        DAILY_SUMMARY,
    ],
    ids=lambda table: table.name,
)
def test_rerun_after_crash_loads_each_file_exactly_once(warehouse, deliver, table):
    deliver(a=[GOOD])
    with stop_before_writing(warehouse, table), pytest.raises(SimulatedCrash):
        deliver(b=["1,2026-01-02,7,debito", INVALID])
    assert daily_totals(warehouse) == {date(2026, 1, 1): 5}
    deliver()
    assert daily_totals(warehouse) == {date(2026, 1, 2): 7}
    counts = [
        warehouse.read(output_table).count()
        for output_table in (
            RECEIVED_FILES,
            QUARANTINE,
            STAGING_TABLES[TRANSACTIONS_JOB],
        )
    ]
    assert counts == [2, 1, 2]


def test_resuming_interrupted_load_requires_original_files(
    warehouse, deliver, tmp_path
):
    with stop_before_writing(
        warehouse, STAGING_TABLES[TRANSACTIONS_JOB]
    ), pytest.raises(SimulatedCrash):
        deliver(a=[GOOD, "2,2026-01-01,7,debito"])
    (tmp_path / "elsewhere").mkdir()
    with pytest.raises(DeliveryMissingError, match="transacciones_a"):
        DeliveryLoader(warehouse).ingest_folder(str(tmp_path / "elsewhere"))
    with pytest.raises(DeliveryMissingError):
        deliver(a=[GOOD], b=["3,2026-01-02,1,debito"])
    deliver(a=[GOOD, "2,2026-01-01,7,debito"])
    assert daily_totals(warehouse) == {date(2026, 1, 1): 12, date(2026, 1, 2): 1}


def test_reads_only_new_files_and_handles_special_characters_in_names(
    warehouse, inbox, deliver
):
    archive = inbox / "transacciones_a.csv.gz"
    archive.write_bytes(gzip.compress(f"header\n{GOOD}".encode()))
    deliver()
    archive.write_text("no longer an archive")
    deliver(**{"b [1]{á}*%20+": ["2,2026-01-01,7,debito"]})
    assert daily_totals(warehouse) == {date(2026, 1, 1): 12}
    assert (
        max(row.archivo for row in warehouse.read(RECEIVED_FILES).collect())
        == "transacciones_b [1]{á}*%20+"
    )


def test_delivered_movements_are_applied_to_statements_exactly_once(warehouse, deliver):
    def collect_statements() -> list[tuple]:
        return sorted(
            warehouse.read(STATEMENTS)
            .select("anio", "cantidad_movimientos", "saldo_neto")
            .collect()
        )

    deposit = "7,2025-12-31,deposito,100,sueldo"
    deliver(STATEMENTS_JOB, a=[deposit, deposit])
    with stop_before_writing(warehouse, STATEMENTS), pytest.raises(SimulatedCrash):
        deliver(STATEMENTS_JOB, b=["7,31/12/2025,retiro,-30,", "7,2026-01-01,giro,5,"])
    assert collect_statements() == [(2025, 2, 200)]
    deliver(STATEMENTS_JOB, c=[deposit])
    assert collect_statements() == [(2025, 4, 270), (2026, 1, 0)]
    assert sorted(row.linea for row in warehouse.read(MOVEMENTS).collect()) == [
        1,
        2,
        3,
        4,
        5,
    ]

    warehouse.replace(
        MOVEMENTS, warehouse.read(MOVEMENTS).filter("linea = 1"), warehouse.new_batch()
    )
    apply_deliveries(warehouse)
    assert collect_statements() == [(2025, 5, 370), (2026, 1, 0)]


@pytest.mark.parametrize(
    ("layout", "summary", "line"),
    [
        (TRANSACTIONS_JOB, DAILY_SUMMARY, "{0},2026-01-0{0},5,credito"),
        (STATEMENTS_JOB, STATEMENTS, "{0},2026-01-01,deposito,5,sueldo"),
    ],
)
def test_delivery_updates_timestamps_only_for_affected_summary_rows(
    warehouse, deliver, layout, summary, line
):
    def collect_timestamps() -> list[datetime]:
        return [row[GENERATED_AT] for row in sorted(warehouse.read(summary).collect())]

    deliver(layout, a=[line.format(1), line.format(2)])
    unaffected_before, affected_before = collect_timestamps()
    deliver(layout, b=[line.format(2)])
    unaffected_after, affected_after = collect_timestamps()
    assert unaffected_after == unaffected_before and affected_after > affected_before


def test_deduplicates_interest_rows_and_records_each_duplicate_once(warehouse, deliver):
    missing_age = "7,Ana,1200,,ahorro"
    invalid_age = "7,Ana,1200.00,150,AHORRO"
    valid_age = "7,Ana,1200,30,ahorro"
    deliver(INTEREST_JOB, a=[missing_age])
    with stop_before_writing(warehouse, INTEREST), pytest.raises(SimulatedCrash):
        deliver(INTEREST_JOB, b=[invalid_age, valid_age, valid_age])
    deliver(INTEREST_JOB)
    assert sorted(warehouse.read(INTEREST).select("linea", "edad").collect()) == [
        (1, None),
        (3, 30),
    ]
    assert sorted(
        warehouse.read(DUPLICATE_INTEREST).select("numero", "kept_linea").collect()
    ) == [(2, 1), (4, 3)]
