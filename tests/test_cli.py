"""Tests for the CLI, run in the shared test SparkSession."""

from datetime import datetime

import pytest

from arqueo.catalogue import all_queries
from arqueo.cli import main
from arqueo.plans.clients.jobs import Registry
from arqueo.plans.deliveries.tables import RECEIVED_FILES
from arqueo.plans.messages.tables import NOTIFICATIONS
from arqueo.plans.migration.tables import DAILY_SUMMARY, STATEMENTS
from arqueo.sources.tables import CLIENT_REQUESTS, CLIENTS
from tests.odd_bank import write_table


@pytest.fixture
def run(warehouse):
    return lambda command, *args: main(
        [command, "--warehouse", warehouse.root.path, *map(str, args)]
    )


def test_job_names_are_case_insensitive_and_unknown_job_exits_with_2(
    run, warehouse, odd_dir, capsys
):
    assert run("migrate", "--data", odd_dir, "--job", "ninguno") == 2
    assert run("migrate", "--data", odd_dir, "--job", "Anuales") == 0
    assert "COMPLETED" in capsys.readouterr().out
    assert (
        warehouse.read(DAILY_SUMMARY).isEmpty()
        and not warehouse.read(STATEMENTS).isEmpty()
    )


def test_failed_job_exits_with_1_without_blocking_other_jobs(
    run, warehouse, odd_dir, tmp_path
):
    assert (
        run("migrate", "--data", odd_dir, "--transacciones", tmp_path / "missing.csv")
        == 1
    )
    assert not warehouse.read(STATEMENTS).isEmpty()


def test_ingests_same_folder_in_batch_then_streaming_mode(run, warehouse, tmp_path):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    for file_number, command in enumerate([["ingest"], ["stream", "deliveries"]], 1):
        (inbox / f"transacciones_{file_number}.csv").write_text(
            f"id,fecha,monto,tipo\n{file_number},2026-01-01,5,credito\n"
        )
        assert run(*command, "--folder", inbox) == 0
        assert warehouse.read(DAILY_SUMMARY).first().total_transacciones == file_number


def test_same_named_files_in_different_folders_are_each_loaded_once(
    run, warehouse, tmp_path
):
    for day, command in enumerate(
        [["ingest"], ["ingest"], ["stream", "deliveries"]], 1
    ):
        folder = tmp_path / "in box" / f"day {day}"
        folder.mkdir(parents=True)
        (folder / "transacciones_a.csv").write_text(
            f"id,fecha,monto,tipo\n{day},2026-01-01,5,credito\n"
        )
        assert run(*command, "--folder", folder.parent) == 0
    file_names = sorted(row.archivo for row in warehouse.read(RECEIVED_FILES).collect())
    assert file_names == [f"transacciones_a.csv (day {day})" for day in (1, 2, 3)]
    assert warehouse.read(DAILY_SUMMARY).first().total_transacciones == 3


def test_deduplicates_registrations_and_rejects_updates_before_registration(
    run, warehouse, tmp_path
):
    # Synthetic client data.
    request_specs = [
        (1, 6, "ALTA", "First"),
        (1, 6, "ALTA", "First"),
        (2, 1, "PERFIL", "Early"),
        (3, 7, "ESTADO", None),
    ]
    defaults = dict(
        cliente_id=1, rut="11111111-1", email="ana@example.com", estado="INACTIVO"
    )
    requests = [
        defaults
        | dict(
            solicitud_id=request_id,
            recibida_en=datetime(2026, 4, day),
            operacion=operation,
            nombre=name,
        )
        for request_id, day, operation, name in request_specs
    ]
    write_table(tmp_path, CLIENTS, [])
    write_table(tmp_path, CLIENT_REQUESTS, requests)
    assert run("clients", "--data", tmp_path) == 0
    registry = Registry(warehouse)
    assert [(row.nombre, row.estado) for row in registry.clients().collect()] == [
        ("First", "INACTIVO")
    ]
    assert [
        (row.solicitud_id, row.resultado) for row in registry.refusals().collect()
    ] == [(2, "NO_ENCONTRADO")]


def test_redelivery_is_idempotent_and_notifies_for_each_lost_event(
    run, warehouse, odd_dir, capsys
):
    assert (
        run("redeliver", "--data", odd_dir) == run("redeliver", "--data", odd_dir) == 0
    )
    first_count, second_count = (
        int(line.split()[0]) for line in capsys.readouterr().out.splitlines()
    )
    assert first_count > second_count == run("stream", "notifications") == 0
    assert (
        warehouse.read(NOTIFICATIONS).select("mensaje_id").distinct().count()
        == first_count
    )


def test_preserves_active_session_config(spark):
    assert main(["queries"]) == 0
    assert spark.conf.get("spark.sql.session.timeZone") == "America/Santiago"


def test_missing_options_exit_with_2(run):
    assert (
        run("migrate")
        == run("stream", "deliveries")
        == run("stream", "accounting")
        == 2
    )


def test_query_writes_output_and_fails_if_path_exists(spark, odd_dir, tmp_path):
    args = [
        "query",
        "atm_balance_view",
        "--data",
        odd_dir,
        "--output",
        str(tmp_path / "view"),
    ]
    assert [main(args), main(args)] == [0, 1]
    assert "maximo_retirable" in spark.read.parquet(args[-1]).columns


def test_lists_all_queries_with_docstrings(spark, capsys):
    assert main(["queries"]) == 0
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions == {
        name: query.__doc__ for name, query in all_queries().items()
    }
