"""Helpers for comparing Spark results with DuckDB results and hand-written expected rows."""

from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        file_pattern = f"{path}/*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{file_pattern}')"
        )
    return connection


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def select_fields(records: Iterable[dict], *fields: str) -> list[dict]:
    return [{field: record[field] for field in fields} for record in records]


def assert_same_records(actual: Iterable[dict], expected: Iterable[dict]) -> None:
    """Assert that both inputs contain the same records with the same counts, ignoring order."""
    actual = Counter(map(_to_hashable, actual))
    expected = Counter(map(_to_hashable, expected))
    extra = sorted(actual - expected, key=repr)
    missing = sorted(expected - actual, key=repr)
    assert (
        not extra and not missing
    ), f"{len(extra)} extra: {extra[:2]}\n{len(missing)} missing: {missing[:2]}"


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    expected = connect_duckdb(data_dir).sql(sql).to_arrow_table()
    assert result_df.columns == expected.column_names
    assert_same_records(collect_records(result_df), expected.to_pylist())


def _to_hashable(value: object) -> object:
    if isinstance(value, dict):
        return tuple((name, _to_hashable(item)) for name, item in sorted(value.items()))
    if isinstance(value, list):
        return tuple(map(_to_hashable, value))
    return round(value, 9) if isinstance(value, float) else value
