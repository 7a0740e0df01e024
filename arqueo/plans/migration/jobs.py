"""The three migration jobs, built from idempotent steps that each overwrite whole tables."""

import logging
import time
from collections.abc import Callable, Collection, Mapping
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, localtimestamp

from arqueo.operators.parallel import run_concurrently
from arqueo.plans.migration.controls import verify_summary
from arqueo.plans.migration.history import RunHistory, Step, StepCounts
from arqueo.plans.migration.interest import (
    build_migrated_accounts,
    deduplicate_interest,
)
from arqueo.plans.migration.layouts import (
    INTEREST_JOB,
    STATEMENTS_JOB,
    TRANSACTIONS_JOB,
    layouts,
)
from arqueo.plans.migration.movements import annual_statements
from arqueo.plans.migration.rejects import (
    DEDUPE,
    LOAD,
    SUMMARY,
    TooManyBadRowsError,
    build_duplicate_rejects,
    enforce_error_limits,
    invalid_rows,
    malformed_text,
    replace_rejects,
)
from arqueo.plans.migration.tables import (
    DAILY_SUMMARY,
    INTEREST,
    LOADED_INTEREST,
    MOVEMENTS,
    STATEMENTS,
    TRANSACTIONS,
    with_generated_at,
    get_reject_table,
)
from arqueo.plans.migration.transactions import daily_summary, get_latest_per_id
from arqueo.settings import FIRST_ONLINE_ACCOUNT, MigrationSettings
from arqueo.sources.tables import STORED_ACCOUNTS, Table
from arqueo.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


class Migration:
    """A single migration run against a warehouse. Pass an earlier ``run_id`` to resume that run."""

    def __init__(
        self,
        warehouse: Warehouse,
        settings: MigrationSettings = MigrationSettings(),
        run_id: str | None = None,
    ):
        self.warehouse = warehouse
        self.settings = settings
        self.history = RunHistory(warehouse, run_id)

    def steps(self, job: str, raw: DataFrame) -> dict[str, Step]:
        """Return the job's steps in execution order, bound to its raw string-typed input."""
        return {
            TRANSACTIONS_JOB: {
                LOAD: partial(
                    self._load, job, raw, TRANSACTIONS, _deduplicate_transactions
                ),
                SUMMARY: partial(
                    self._summarise,
                    TRANSACTIONS,
                    DAILY_SUMMARY,
                    daily_summary,
                    "total_transacciones",
                ),
            },
            INTEREST_JOB: {
                LOAD: partial(self._load, job, raw, LOADED_INTEREST),
                DEDUPE: self._drop_duplicates,
                SUMMARY: self._rebuild_accounts,
            },
            STATEMENTS_JOB: {
                LOAD: partial(self._load, job, raw, MOVEMENTS),
                SUMMARY: partial(
                    self._summarise,
                    MOVEMENTS,
                    STATEMENTS,
                    annual_statements,
                    "cantidad_movimientos",
                ),
            },
        }[job]

    def run(self, job: str, raw: DataFrame) -> None:
        """Run one job."""
        self.run_steps(job, self.steps(job, raw))

    def run_steps(self, job: str, steps: Mapping[str, Step]) -> None:
        """Run the steps in order, retrying from the failed step with exponential backoff.

        ``TooManyBadRowsError`` is not retried, because the same input would fail again.
        """
        for attempt in range(self.settings.relaunches + 1):
            try:
                for name, step in steps.items():
                    self.history.run_once(job, name, step)
                return
            except TooManyBadRowsError:
                raise
            except Exception as error:
                if attempt == self.settings.relaunches:
                    raise
                backoff_seconds = self.settings.relaunch_wait_seconds * 2**attempt
                log.warning(
                    "job %s failed (%s); relaunching in %.1f s",
                    job,
                    error,
                    backoff_seconds,
                )
                time.sleep(backoff_seconds)

    def run_all(
        self, jobs: Collection[str], read_input: Callable[[str], DataFrame]
    ) -> dict[str, Exception]:
        """Run the jobs concurrently, reconcile each summary with its detail table, and return the errors by job."""
        failures = {}

        def run_and_verify(job: str) -> None:
            try:
                self.run(job, read_input(job))
                verify_summary(self.warehouse, job)
            except Exception as error:
                failures[job] = error

        run_concurrently(
            self.warehouse.spark, *(partial(run_and_verify, job) for job in jobs)
        )
        return failures

    def _load(
        self,
        job: str,
        raw: DataFrame,
        detail_table: Table,
        transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> StepCounts:
        """Write the reject log, enforce the error limits, then publish the detail table.

        The log is written before the limits are checked so that a failed load can be diagnosed.
        The log and detail writes scan the input concurrently, which takes less I/O than
        materializing the parsed rows and reading them back twice.
        """
        layout = layouts(self.settings.annual_rates)[job]
        parsed = layout.parse(raw)
        observation = Observation()
        observed = parsed.observe(
            observation,
            count("*").alias("rows"),
            count(malformed_text(raw)).alias("malformed"),
        )
        self._clear(get_reject_table(job, DEDUPE))
        with self.warehouse.draft(detail_table) as draft:
            rows_rejected, rows_written = run_concurrently(
                self.warehouse.spark,
                lambda: replace_rejects(
                    self.warehouse, invalid_rows(observed, layout, "linea"), job, LOAD
                ),
                lambda: draft.write(transform(layout.clean(parsed, "linea"))),
            )
            rows_read = observation.get["rows"]
            rows_malformed = observation.get["malformed"]
            enforce_error_limits(
                job, rows_rejected - rows_malformed, rows_malformed, self.settings.caps
            )
            draft.publish(self.warehouse.new_batch(), in_full=True)
        return StepCounts(
            rows_read,
            rows_written,
            rows_malformed,
            rows_rejected - rows_malformed,
            rows_read - rows_rejected - rows_written,
        )

    def _drop_duplicates(self) -> StepCounts:
        loaded_interest = self.warehouse.read(LOADED_INTEREST)
        rows_dropped, rows_written = run_concurrently(
            self.warehouse.spark,
            lambda: replace_rejects(
                self.warehouse,
                build_duplicate_rejects(loaded_interest),
                INTEREST_JOB,
                DEDUPE,
            ),
            lambda: self._replace(INTEREST, deduplicate_interest(loaded_interest)),
        )
        return StepCounts(
            rows_dropped + rows_written, rows_written, superseded=rows_dropped
        )

    def _summarise(
        self,
        detail_table: Table,
        summary_table: Table,
        aggregate: Callable[[DataFrame], DataFrame],
        count_column: str,
    ) -> StepCounts:
        """Rebuild the summary table. Rows read are summed from ``count_column`` to avoid a second scan."""
        observation = Observation()
        summary = aggregate(self.warehouse.read(detail_table)).observe(
            observation, F.sum(count_column).alias("rows")
        )
        rows_written = self._replace(summary_table, with_generated_at(summary))
        return StepCounts(observation.get["rows"] if rows_written else 0, rows_written)

    def _rebuild_accounts(self) -> StepCounts:
        """Rebuild the migrated accounts from the interest table, preserving accounts in the online ID range."""
        interest = self.warehouse.read(INTEREST)
        is_online = col("cuenta_id") >= FIRST_ONLINE_ACCOUNT
        online_accounts = self.warehouse.read(STORED_ACCOUNTS).filter(is_online)
        migrated_accounts = build_migrated_accounts(interest).withColumn(
            "actualizado_en", localtimestamp()
        )
        accounts, observation = (
            online_accounts.unionByName(migrated_accounts, allowMissingColumns=True),
            Observation(),
        )
        accounts = accounts.observe(observation, count_if(~is_online).alias("migrated"))
        rows_read, rows_written = run_concurrently(
            self.warehouse.spark,
            interest.count,
            lambda: self._replace(STORED_ACCOUNTS, accounts),
        )
        return StepCounts(rows_read, observation.get["migrated"] if rows_written else 0)

    def _replace(self, table: Table, df: DataFrame) -> int:
        return self.warehouse.replace(table, df, self.warehouse.new_batch())

    def _clear(self, table: Table) -> None:
        if self.warehouse.last_batch(table) is not None:
            self._replace(table, table.empty(self.warehouse.spark))


def _deduplicate_transactions(transactions: DataFrame) -> DataFrame:
    return get_latest_per_id(transactions, "linea").withColumns(
        {"archivo": lit(None), "numero": lit(None)}
    )
