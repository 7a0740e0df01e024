"""Tests for migration job calculations, error limits, reruns and restarts. Invalid rows are synthetic."""

from decimal import Decimal

import pytest

from arqueo.plans.migration.controls import (
    TotalsMismatchError,
    compute_control_totals,
    verify_summary,
)
from arqueo.plans.migration.duckdb_sql import STATEMENTS_SQL
from arqueo.plans.migration.interest import calculate_interest
from arqueo.plans.migration.jobs import Migration
from arqueo.plans.migration.layouts import (
    INTEREST_JOB,
    JOBS,
    STATEMENTS_JOB,
    TRANSACTIONS_JOB,
    layouts,
)
from arqueo.plans.migration.rejects import TooManyBadRowsError, read_reject_log
from arqueo.plans.migration.tables import (
    DAILY_SUMMARY,
    GENERATED_AT,
    MOVEMENTS,
    STATEMENTS,
    TRANSACTIONS,
)
from arqueo.settings import ErrorCaps, MigrationSettings
from arqueo.sources.tables import (
    ACCOUNTS,
    LEGACY_INTEREST,
    LEGACY_MOVEMENTS,
    LEGACY_TRANSACTIONS,
    STORED_ACCOUNTS,
)
from arqueo.sources.warehouse import Warehouse
from tests.compare import assert_matches_sql, assert_same_records, collect_records
from tests.faults import SimulatedCrash, inject_task_failures, stop_before_writing

NO_WAIT = MigrationSettings(relaunch_wait_seconds=0)


def test_calculates_monthly_interest(spark):
    rows = [
        (1, "1", "Ana", "12000", "30", "ahorro"),
        (2, "2", "Unknown", "10000", "30", "Préstamo"),
        (3, "3", "Ana", "8000", "150", "hipoteca"),
        (4, "3", "Ana", "8e3", "", "HIPOTECA"),
        (5, "4", "Ana", "-0.495", "30", "prestamo"),
        (6, "5", "Ana", "5000", "30", "-1"),
    ]
    interest_df = calculate_interest(
        spark.createDataFrame(rows, LEGACY_INTEREST.ddl)
    ).orderBy("linea")
    rows = interest_df.collect()
    assert [
        (row.linea, str(row.interes_mensual), str(row.saldo_final), row.observaciones)
        for row in rows
    ] == [
        (1, "25.00", "12025.00", None),
        (2, "100.00", "10100.00", "titular sin identificar"),
        (3, "53.33", "8053.33", "edad fuera de rango (150)"),
        (5, "0.00", "-0.50", None),
    ]


def test_interest_uses_configured_rates(spark):
    raw_df = spark.createDataFrame(
        [(1, "1", "Ana", "1200", "30", "vista"), (2, "1", "Ana", "1", "30", "ahorro")],
        LEGACY_INTEREST.ddl,
    )
    assert [
        row.interes_mensual
        for row in calculate_interest(raw_df, {"vista": Decimal(3)}).collect()
    ] == [3]


def test_rerun_with_different_partitioning_preserves_control_totals(
    spark, odd_dir, warehouse
):
    warehouse.seed(STORED_ACCOUNTS, ACCOUNTS.read(spark, odd_dir))
    totals = []
    for partitions in (1, 7):
        inputs = {
            job: layout.source.read(spark, odd_dir).repartition(partitions)
            for job, layout in layouts().items()
        }
        assert Migration(warehouse).run_all(JOBS, inputs.get) == {}
        totals.append(collect_records(compute_control_totals(warehouse)))
    assert_same_records(*totals)


def test_load_exceeding_error_limit_logs_rejects_and_preserves_tables(spark, warehouse):
    def run_job(num_bad: int) -> None:
        rows = [
            (0, str(num_bad), "2024-01-01", "1", "credito"),
            *((n + 1, "x", "", "", "") for n in range(num_bad)),
        ]
        settings = MigrationSettings(caps=ErrorCaps(invalid_rows=2))
        Migration(warehouse, settings).run(
            TRANSACTIONS_JOB, spark.createDataFrame(rows, LEGACY_TRANSACTIONS.ddl)
        )

    Migration(warehouse).run(
        INTEREST_JOB,
        spark.createDataFrame([(1, "", "", "", "", "")], LEGACY_INTEREST.ddl),
    )
    run_job(2)
    with pytest.raises(TooManyBadRowsError):
        run_job(3)
    assert [row.id for row in warehouse.read(TRANSACTIONS).collect()] == [2]
    assert dict(read_reject_log(warehouse).groupBy("job").count().collect()) == {
        TRANSACTIONS_JOB: 3,
        INTEREST_JOB: 1,
    }


def test_csv_load_logs_malformed_lines(spark, warehouse, tmp_path):
    path = tmp_path / "transacciones.csv"
    path.write_text(
        'id,fecha,monto,tipo\n1,2024/03/05,"1 500",credito\n\n2,11-12-2024\n1,2024/03/05,7,debito\n3,,5,debito\n'
    )
    Migration(warehouse).run(
        TRANSACTIONS_JOB, layouts()[TRANSACTIONS_JOB].read_csv(spark, str(path))
    )
    assert [(row.id, row.monto) for row in warehouse.read(TRANSACTIONS).collect()] == [
        (1, 7)
    ]
    assert sorted(
        (row.linea, row.fase, row.registro)
        for row in read_reject_log(warehouse).collect()
    ) == [
        (4, "LECTURA", "2,11-12-2024"),
        (6, "PROCESO", "id=3, fecha=, monto=5, tipo=debito"),
    ]


def test_restarted_migration_resumes_at_failed_step(spark, odd_dir, warehouse):
    accounts_df = ACCOUNTS.read(spark, odd_dir)
    raw_df = LEGACY_INTEREST.read(spark, odd_dir)
    warehouse.seed(STORED_ACCOUNTS, accounts_df)
    with stop_before_writing(warehouse, STORED_ACCOUNTS), pytest.raises(SimulatedCrash):
        Migration(warehouse, NO_WAIT, "night").run(INTEREST_JOB, raw_df)
    assert_same_records(
        collect_records(warehouse.read(STORED_ACCOUNTS)), collect_records(accounts_df)
    )
    rejects = collect_records(read_reject_log(warehouse))

    resumed = Migration(Warehouse(spark, warehouse.root.path), NO_WAIT, "night")
    resumed.run(INTEREST_JOB, raw_df)
    steps = {
        row.step: (row.attempts, row.status)
        for row in resumed.history.steps().collect()
    }
    assert steps == {
        "load": (1, "COMPLETED"),
        "dedupe": (1, "COMPLETED"),
        "summary": (4, "COMPLETED"),
    }
    assert_same_records(collect_records(read_reject_log(warehouse)), rejects)
    verify_summary(warehouse, INTEREST_JOB)


def test_task_retries_do_not_change_rows_or_counts(spark, odd_dir, warehouse):
    raw_df = LEGACY_MOVEMENTS.read(spark, odd_dir)
    migration = Migration(warehouse, MigrationSettings(relaunches=0))
    migration.run(STATEMENTS_JOB, inject_task_failures(raw_df))
    assert_matches_sql(
        warehouse.read(STATEMENTS).drop(GENERATED_AT), STATEMENTS_SQL, odd_dir
    )
    [(generated_at,)] = (
        warehouse.read(STATEMENTS).select(GENERATED_AT).distinct().collect()
    )
    assert generated_at is not None
    load_counts = (
        migration.history.steps()
        .filter("step = 'load'")
        .select("rows_read", "rejected", "written")
        .first()
    )
    assert load_counts == (
        raw_df.count(),
        read_reject_log(warehouse).count(),
        warehouse.read(MOVEMENTS).count(),
    )


def test_verify_summary_detects_missing_rows(spark, odd_dir, warehouse):
    Migration(warehouse).run(TRANSACTIONS_JOB, LEGACY_TRANSACTIONS.read(spark, odd_dir))
    warehouse.replace(
        DAILY_SUMMARY,
        warehouse.read(DAILY_SUMMARY).filter("year(fecha) <> 2024"),
        warehouse.new_batch(),
    )
    with pytest.raises(TotalsMismatchError):
        verify_summary(warehouse, TRANSACTIONS_JOB)
