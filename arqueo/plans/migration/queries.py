"""Migration jobs and reports over a directory of input tables. Jobs write to a fresh warehouse."""

from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from arqueo.operators.parallel import run_concurrently
from arqueo.plans.migration import audits, profiles, rejects
from arqueo.plans.migration.controls import compute_control_totals, dry_run
from arqueo.plans.migration.history import RunHistory, Step, StepCounts
from arqueo.plans.migration.interest import (
    calculate_interest,
    find_duplicates,
    load_interest,
    build_migrated_accounts,
)
from arqueo.plans.migration.jobs import Migration
from arqueo.plans.migration.layouts import (
    INTEREST_JOB,
    JOBS,
    STATEMENTS_JOB,
    TRANSACTIONS_JOB,
    layouts,
)
from arqueo.plans.migration.movements import build_movement_detail
from arqueo.plans.migration.tables import (
    DAILY_SUMMARY,
    GENERATED_AT,
    INTEREST,
    MOVEMENTS,
    STATEMENTS,
    TRANSACTIONS,
)
from arqueo.plans.migration.transactions import build_transaction_detail
from arqueo.settings import ErrorCaps, MigrationSettings
from arqueo.sources.tables import (
    ACCOUNTS,
    LEGACY_INTEREST,
    LEGACY_MOVEMENTS,
    LEGACY_TRANSACTIONS,
    REQUESTS,
    STORED_ACCOUNTS,
)
from arqueo.sources.warehouse import Warehouse

# The default invalid-row limit is sized for a daily file. Disable it, since each table holds years of files.
FULL_LOAD_SETTINGS = MigrationSettings(caps=ErrorCaps(invalid_rows=None))


def daily_transactions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the transactions file into a detail table and a reject log; return the written daily summary."""
    warehouse = Warehouse.fresh(spark)
    Migration(warehouse, FULL_LOAD_SETTINGS).run(
        TRANSACTIONS_JOB, LEGACY_TRANSACTIONS.read(spark, data_dir)
    )
    return warehouse.read(DAILY_SUMMARY).drop(GENERATED_AT)


def monthly_interest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calculate interest, drop duplicates and rebuild the migrated accounts; return the written account table."""
    warehouse = _create_warehouse_with_accounts(spark, data_dir)
    Migration(warehouse, FULL_LOAD_SETTINGS).run(
        INTEREST_JOB, LEGACY_INTEREST.read(spark, data_dir)
    )
    return warehouse.read(STORED_ACCOUNTS).select(
        "cuenta_id",
        "cliente_id",
        "nombre",
        "tipo",
        "estado",
        "registros_procesados",
        "interes_total",
        "saldo_final",
    )


def annual_statements_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the movements file into a detail table and a reject log; return the written annual statements."""
    warehouse = Warehouse.fresh(spark)
    Migration(warehouse, FULL_LOAD_SETTINGS).run(
        STATEMENTS_JOB, LEGACY_MOVEMENTS.read(spark, data_dir)
    )
    return warehouse.read(STATEMENTS).drop(GENERATED_AT)


def migration_run_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the three jobs, reconcile each summary with its detail table and return the control totals."""
    warehouse = _create_warehouse_with_accounts(spark, data_dir)
    failures = Migration(warehouse, FULL_LOAD_SETTINGS).run_all(
        JOBS, _read_inputs(spark, data_dir).get
    )
    if failures:
        raise ExceptionGroup("migration jobs failed", list(failures.values()))
    return compute_control_totals(warehouse)


def migration_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inject one failure into the account rebuild to exercise recovery, and return each step's outcome."""
    migration = Migration(
        _create_warehouse_with_accounts(spark, data_dir),
        replace(FULL_LOAD_SETTINGS, relaunch_wait_seconds=0.01),
    )
    steps = {
        job: migration.steps(job, raw)
        for job, raw in _read_inputs(spark, data_dir).items()
    }
    steps[INTEREST_JOB][rejects.SUMMARY] = _fail_once(
        steps[INTEREST_JOB][rejects.SUMMARY]
    )
    run_concurrently(
        spark, *(partial(migration.run_steps, job, steps[job]) for job in JOBS)
    )
    return migration.history.steps().selectExpr(
        "job", "step", "attempts", "status", "written AS rows_out"
    )


def migration_run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run each job to count its input rows by outcome, and record the counts in the run history."""
    history = RunHistory(Warehouse.fresh(spark))
    dry_run_steps = {
        job: partial(dry_run, layouts()[job], raw)
        for job, raw in _read_inputs(spark, data_dir).items()
    }
    run_concurrently(
        spark,
        *(partial(history.run_once, job, "dry_run", dry_run_steps[job]) for job in JOBS)
    )
    exceeds_limit = col("rejected") > ErrorCaps().invalid_rows
    return history.steps().select(
        "job",
        "rows_read",
        "rejected",
        "superseded",
        "written",
        exceeds_limit.alias("over_cap"),
    )


def transactions_validated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned transactions, deduplicated by ID, with their raw values and anomaly notes."""
    return build_transaction_detail(LEGACY_TRANSACTIONS.read(spark, data_dir))


def interest_calculated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned, deduplicated interest rows with one month of interest applied."""
    return calculate_interest(LEGACY_INTEREST.read(spark, data_dir))


def movements_validated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned movements with absolute amounts, normalized types and a data quality status."""
    return build_movement_detail(LEGACY_MOVEMENTS.read(spark, data_dir))


def interest_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return interest rows that duplicate an earlier row after cleaning, with the retained row's line number."""
    return find_duplicates(load_interest(LEGACY_INTEREST.read(spark, data_dir)))


def reject_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the log of rejected legacy rows, each with the first rule it failed."""
    warehouse = Warehouse.fresh(spark)
    run_concurrently(
        spark,
        *(
            partial(rejects.replace_rejects, warehouse, *step_rejects)
            for step_rejects in _build_reject_entries(spark, data_dir)
        )
    )
    return rejects.read_reject_log(warehouse).select(
        "job", "linea", "fase", "motivo", "registro"
    )


def reject_tally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected rows by job and reason."""
    step_logs = (
        rejects.format_reject_log(*step_rejects)
        for step_rejects in _build_reject_entries(spark, data_dir)
    )
    return rejects.count_rejects(reduce(DataFrame.unionByName, step_logs))


def legacy_date_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the date formats in the legacy files and count the valid dates in each."""
    tables = (LEGACY_TRANSACTIONS, LEGACY_MOVEMENTS)
    return profiles.profile_dates(
        {table.name: table.read(spark, data_dir) for table in tables}
    )


def legacy_amount_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the amounts in the legacy files by sign, including the total in rejected rows."""
    return profiles.profile_amounts(
        {
            layout.source.name: layout.parse(layout.source.read(spark, data_dir))
            for layout in layouts().values()
        }
    )


def type_normalisation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which raw spellings were normalized to each movement type."""
    return profiles.profile_type_spellings(movements_validated(spark, data_dir))


def status_tally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the valid, repaired and anomalous rows in each detail table."""
    return profiles.compute_status_shares(
        {
            TRANSACTIONS.name: transactions_validated(spark, data_dir),
            INTEREST.name: interest_calculated(spark, data_dir),
            MOVEMENTS.name: movements_validated(spark, data_dir),
        }
    )


def interest_rate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the interest calculation for each account type."""
    return audits.audit_interest_rates(interest_calculated(spark, data_dir))


def account_holder_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accounts whose interest rows have conflicting holder names, with the support for the selected name."""
    return audits.find_holder_conflicts(interest_calculated(spark, data_dir))


def account_reload_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the migrated accounts that a rerun of the interest job would add, remove or overwrite."""
    return audits.diff_reloaded_accounts(
        ACCOUNTS.read(spark, data_dir),
        build_migrated_accounts(interest_calculated(spark, data_dir)),
    )


def unknown_account_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return account IDs referenced by legacy files or requests but missing from the account table."""
    references_by_source = {
        LEGACY_INTEREST.name: profiles.extract_file_account_ids(
            LEGACY_INTEREST.read(spark, data_dir)
        ),
        LEGACY_MOVEMENTS.name: profiles.extract_file_account_ids(
            LEGACY_MOVEMENTS.read(spark, data_dir)
        ),
        REQUESTS.name: profiles.extract_request_account_ids(
            REQUESTS.read(spark, data_dir)
        ),
    }
    return profiles.find_unknown_accounts(
        references_by_source, ACCOUNTS.read(spark, data_dir)
    )


def _read_inputs(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {
        job: layout.source.read(spark, data_dir) for job, layout in layouts().items()
    }


def _create_warehouse_with_accounts(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.fresh(spark)
    warehouse.seed(STORED_ACCOUNTS, ACCOUNTS.read(spark, data_dir))
    return warehouse


def _build_reject_entries(
    spark: SparkSession, data_dir: str
) -> list[tuple[DataFrame, str, str]]:
    """Build an ``(entries, job, step)`` tuple for each step that writes to the reject log."""
    reject_entries = []
    for job, layout in layouts().items():
        parsed = layout.parse(layout.source.read(spark, data_dir))
        reject_entries.append(
            (rejects.invalid_rows(parsed, layout, "linea"), job, rejects.LOAD)
        )
        if job == INTEREST_JOB:
            reject_entries.append(
                (
                    rejects.build_duplicate_rejects(layout.clean(parsed, "linea")),
                    job,
                    rejects.DEDUPE,
                )
            )
    return reject_entries


def _fail_once(step: Step) -> Step:
    pending_errors = [InterruptedError("rehearsed interruption")]

    def flaky_step() -> StepCounts:
        if pending_errors:
            raise pending_errors.pop()
        return step()

    return flaky_step
