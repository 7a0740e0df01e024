"""The three legacy file layouts and the logic that splits their lines into string columns."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, get, when

from arqueo.functions.csv_line import split_fields
from arqueo.functions.text import is_blank
from arqueo.operators.projection import evaluate_once
from arqueo.plans.migration.interest import clean_interest, parse_interest
from arqueo.plans.migration.movements import clean_movements, parse_movements
from arqueo.plans.migration.transactions import clean_transactions, parse_transactions
from arqueo.settings import ANNUAL_RATES
from arqueo.sources.tables import (
    LEGACY_INTEREST,
    LEGACY_MOVEMENTS,
    LEGACY_TRANSACTIONS,
    Table,
)
from arqueo.sources.text_files import read_lines

TRANSACTIONS_JOB, INTEREST_JOB, STATEMENTS_JOB = JOBS = (
    "transacciones",
    "intereses",
    "anuales",
)


@dataclass(frozen=True)
class Layout:
    """A legacy file layout: its job, string-typed source table, and parsing and cleaning functions."""

    job: str
    source: Table
    parse: Callable[[DataFrame], DataFrame]
    clean: Callable[..., DataFrame]

    @property
    def fields(self) -> list[str]:
        return [name for name in self.source.schema.names if name != "linea"]

    def split(self, lines: DataFrame) -> DataFrame:
        """Split raw lines into this layout's columns by position. ``texto`` is kept only for malformed lines."""
        is_well_formed = array_size("fields").eqNullSafe(len(self.fields))
        field_columns = {
            name: when(is_well_formed, get("fields", index))
            for index, name in enumerate(self.fields)
        }
        split_lines = evaluate_once(lines, fields=split_fields(col("texto")))
        return split_lines.withColumns(
            {**field_columns, "texto": when(~is_well_formed, col("texto"))}
        ).drop("fields")

    def read_csv(self, spark: SparkSession, path: str) -> DataFrame:
        """Read the data lines of a CSV file or directory into the columns of the ``source`` table."""
        return self.split(data_lines(read_lines(spark, path)).select("linea", "texto"))


def layouts(rates: Mapping[str, Decimal] = ANNUAL_RATES) -> dict[str, Layout]:
    """Return the layouts keyed by job name."""
    return {
        layout.job: layout
        for layout in (
            Layout(
                TRANSACTIONS_JOB,
                LEGACY_TRANSACTIONS,
                parse_transactions,
                clean_transactions,
            ),
            Layout(
                INTEREST_JOB,
                LEGACY_INTEREST,
                partial(parse_interest, rates=rates),
                clean_interest,
            ),
            Layout(STATEMENTS_JOB, LEGACY_MOVEMENTS, parse_movements, clean_movements),
        )
    }


def data_lines(lines: DataFrame) -> DataFrame:
    """Filter out header and blank lines."""
    return lines.filter((col("numero") != 1) & ~is_blank("texto"))
