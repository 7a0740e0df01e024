"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Callable, Hashable, Iterable
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

TEXT_SCHEMA = "doc_id bigint, text string"
# Names that operators use for their output and intermediate columns.
CONFLICTING_COLUMNS = """row key node label place score rate copy fingerprint found spans item_ids words blocks lines line dropped
    host shards runs class bucket stays n_tokens n_words position branch lang_pred message_id""".split()


def table(
    spark: SparkSession,
    rows: Iterable[tuple],
    schema_ddl: str = TEXT_SCHEMA,
    clashing: bool = True,
) -> DataFrame:
    """Create a DataFrame from ``rows``. If ``clashing`` is true, add extra columns to expose column name collisions."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    df = spark.createDataFrame(pa.Table.from_pylist(records, to_arrow_schema(schema)))
    extra_columns = [
        name
        for name in [*CONFLICTING_COLUMNS, "odd name.x"]
        if clashing and name not in schema.names
    ]
    return df.select("*", *(lit("extra").alias(name) for name in extra_columns))


def generate_text(
    seed: int, num_words: int, syllables: str = "ba de ki lo mu na pe ri so tu va ze"
) -> str:
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 5)))
        for _ in range(num_words)
    )


def perturb_text(text: str, seed: int, num_changes: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_changes):
        words[index] = f"new{seed}x{index}"
    return " ".join(words)


def edge_case_texts() -> list[tuple[int | None, str | None]]:
    """Return rows covering null, empty, blank and very long texts, null and duplicate ids, and duplicate rows."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\v\f "),
        (9004, "ÉCOLE Kelvin İ 😀 non breaking\x00 \x1f ▁ 漢字"),
        (9005, generate_text(9005, 60_000)),
        (9006, "x" * 30_000),
        (9007, "one repeated row"),
        (9007, "one repeated row"),
        (9007, "the same id with another text"),
        (None, "a text without an id"),
        (None, None),
        (-5, "Word"),
    ]


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def alphanumeric_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def whitespace_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))


def brute_force_component_ids(
    rows: list[tuple], values: list[Hashable], is_linked: Callable[..., bool]
) -> list[int | None]:
    """Return the smallest id in each row's connected component, found by comparing all pairs of ``values``."""
    components = {value: {value} for value in values}
    for left, right in combinations(list(components), 2):
        if components[left] is not components[right] and is_linked(left, right):
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    id_value_pairs = [
        (row[0], value) for row, value in zip(rows, values) if row[0] is not None
    ]
    return [
        min(
            (row_id for row_id, other in id_value_pairs if other in components[value]),
            default=None,
        )
        for value in values
    ]


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    return sort_rows(map(tuple, (df.select(*columns) if columns else df).collect()))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=repr)
