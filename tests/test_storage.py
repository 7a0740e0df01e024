"""Tests for the warehouse, staged tables and text file I/O."""

import os
from pathlib import Path

import pytest

from arqueo.plans.migration.tables import MOVEMENTS, TRANSACTIONS
from arqueo.sources.files import BYTES_PER_BATCH, Folder
from arqueo.sources.scratch import scratch_scope, stage, stage_result
from arqueo.sources.tables import Table
from arqueo.sources.text_files import read_lines, scan_lines, write_deliveries
from arqueo.sources.warehouse import UniqueConstraintError, require_unique

LOG_TABLE = Table("log", "id bigint, text string")
KEYED_TABLE = Table("keyed", LOG_TABLE.ddl, key=("id",))


def make_df(spark, *rows: tuple):
    values = ", ".join(
        f"({'NULL' if key is None else key}, '{text}')" for key, text in rows
    )
    return spark.sql(
        f"SELECT CAST(id AS bigint) AS id, text FROM VALUES {values} AS rows(id, text)"
    )


def test_duplicate_batch_id_is_ignored(spark, warehouse):
    for text in ("first", "again"):
        assert warehouse.add(LOG_TABLE, make_df(spark, (1, text)), 1) == 1
    warehouse.add(LOG_TABLE, make_df(spark, (1, "next")), 2)
    assert sorted(row.text for row in warehouse.read(LOG_TABLE).collect()) == [
        "first",
        "next",
    ]
    assert [row.text for row in warehouse.read(LOG_TABLE, before=2).collect()] == [
        "first"
    ]


def test_compaction_preserves_upserts(spark, warehouse):
    expected = {None: "seed", 0: "seed", 9: "seed"}
    warehouse.seed(KEYED_TABLE, make_df(spark, *expected.items()))
    for batch_id in range(1, 20):
        key = batch_id % 4 or None
        expected[key] = str(batch_id)
        warehouse.add(KEYED_TABLE, make_df(spark, (key, batch_id)), batch_id)
    assert warehouse.replaced_since(KEYED_TABLE, 0)
    assert sorted(warehouse.read(KEYED_TABLE).collect(), key=str) == sorted(
        make_df(spark, *expected.items()).collect(), key=str
    )


def test_small_upserts_do_not_rewrite_large_table(spark, warehouse):
    warehouse.seed(
        KEYED_TABLE,
        spark.range(20_000).selectExpr("id", "md5(CAST(id AS string)) AS text"),
    )
    for batch_id in range(1, 18):
        warehouse.add(KEYED_TABLE, make_df(spark, (5, batch_id)), batch_id)
    assert not warehouse.replaced_since(KEYED_TABLE, 0)
    assert [
        row.text for row in warehouse.read(KEYED_TABLE).filter("id = 5").collect()
    ] == ["17"]


@pytest.mark.parametrize(("changes", "is_broadcast"), [(100, True), (500, False)])
def test_changed_keys_are_broadcast_only_below_threshold(
    spark, warehouse, small_tasks, capsys, changes, is_broadcast
):
    warehouse.seed(KEYED_TABLE, spark.range(1000).selectExpr("id", "'old' AS text"))
    warehouse.add(
        KEYED_TABLE, spark.range(changes).selectExpr("id", "'new' AS text"), 1
    )
    merged_df = warehouse.read(KEYED_TABLE)
    assert dict(merged_df.groupBy("text").count().collect()) == {
        "old": 1000 - changes,
        "new": changes,
    }
    merged_df.explain()
    assert ("Broadcast" in capsys.readouterr().out) == is_broadcast


@pytest.mark.parametrize(
    ("table", "wanted"),
    [(MOVEMENTS, "cuenta_id = 7"), (TRANSACTIONS, "fecha = '1970-01-08'")],
)
def test_account_or_date_filter_uses_data_skipping(spark, warehouse, table, wanted):
    columns = (
        "id",
        "id % 100 AS cuenta_id",
        "date_from_unix_date(CAST(id % 100 AS int)) AS fecha",
    )
    warehouse.seed(table, spark.range(0, 200_000, 1, 1).selectExpr(*columns))
    filtered_df = warehouse.read(table).filter(wanted)
    assert len(filtered_df.collect()) == 2000
    scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() <= 40_000


def test_require_unique_rejects_existing_values_and_duplicates_within_batch(spark):
    stored_df = make_df(spark, (1, "a"), (2, "a"))
    require_unique(make_df(spark, (3, "b")), stored_df, "text")
    for new_rows in ([(3, "a")], [(3, "b"), (4, "b")]):
        with pytest.raises(UniqueConstraintError):
            require_unique(make_df(spark, *new_rows), stored_df, "text")


def test_require_unique_detects_single_duplicate_in_large_batch(spark, small_tasks):
    stored_df = spark.range(500).union(spark.range(9))
    new_df = spark.range(500, 1000)
    require_unique(new_df, stored_df, "id")
    for duplicate_id in (77, 777):
        with pytest.raises(UniqueConstraintError, match=f"id {duplicate_id} "):
            require_unique(
                new_df.union(spark.range(duplicate_id, duplicate_id + 1)),
                stored_df,
                "id",
            )


def test_batch_size_limit_defers_files_without_data_loss(spark, tmp_path):
    session, batch_sizes = spark.newSession(), []
    session.conf.set(BYTES_PER_BATCH, "1")
    session.range(0, 30, 1, 3).write.parquet(str(tmp_path / "inbox"))
    writer = LOG_TABLE.read_stream(
        Folder(session, tmp_path / "inbox")
    ).writeStream.trigger(availableNow=True)
    writer.foreachBatch(lambda batch_df, _: batch_sizes.append(batch_df.count()))
    writer.start(checkpointLocation=str(tmp_path / "progress")).awaitTermination()
    assert batch_sizes == [10, 10, 10]


def test_failed_write_leaves_table_unchanged(spark, warehouse):
    warehouse.replace(LOG_TABLE, make_df(spark, (1, "kept")), 1)
    failing_df = spark.range(0, 100, 1, 4).selectExpr(
        "id", "IF(id = 99, raise_error('lost'), 'new') AS text"
    )
    with pytest.raises(Exception, match="lost"):
        warehouse.replace(LOG_TABLE, failing_df, 2)
    assert [row.text for row in warehouse.read(LOG_TABLE).collect()] == ["kept"]


def test_unpublished_draft_is_cleaned_up(spark, warehouse):
    with warehouse.draft(LOG_TABLE) as draft:
        assert draft.write(make_df(spark, (1, "aside"))) == 1
        assert warehouse.read(LOG_TABLE).isEmpty()
    assert not list(Path(warehouse.root.path).rglob("*.parquet"))


def test_staged_files_remain_in_checkpoint_dir_until_scope_exits(spark):
    with scratch_scope():
        staged_file = Path(stage(spark.range(3)).inputFiles()[0].removeprefix("file:"))
        assert staged_file.exists() and spark.conf.get("spark.checkpoint.dir") in str(
            staged_file
        )
    assert not staged_file.exists()


def test_stage_result_keeps_output_and_deletes_intermediate_files(spark):
    intermediate_dfs = []

    def compute():
        intermediate_dfs.append(stage(spark.range(3)))
        return intermediate_dfs[0].filter("id > 0")

    assert stage_result(spark, compute).count() == 2
    assert not Path(intermediate_dfs[0].inputFiles()[0].removeprefix("file:")).exists()


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    files = {
        "b.csv": [f"b{number}" for number in range(3000)],
        "a á.csv": ["", "ñ", "", "x"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_bytes("\r\n".join(lines).encode())
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    expected = [
        (name, number, text)
        for name in sorted(files)
        for number, text in enumerate(files[name], 1)
    ]
    rows = read_lines(session, str(tmp_path)).orderBy("linea").collect()
    assert [(row.archivo, row.numero, row.texto) for row in rows] == expected
    assert [row.linea for row in rows] == list(range(1, len(expected) + 1))


def test_file_stream_ingests_files_regardless_of_modification_time(spark, tmp_path):
    input_dir, ingested_lines = tmp_path / "inbox", []
    input_dir.mkdir()
    writer = scan_lines(spark.readStream, str(input_dir)).writeStream.trigger(
        availableNow=True
    )
    writer.foreachBatch(
        lambda batch_df, _: ingested_lines.extend(
            row.texto for row in batch_df.collect()
        )
    )
    for name, mtime in (("new", 1_700_000_000), ("old", 1_000_000_000)):
        (input_dir / name).write_text(name)
        os.utime(input_dir / name, (mtime, mtime))
        writer.start(checkpointLocation=str(tmp_path / "progress")).awaitTermination()
    assert ingested_lines == ["new", "old"]


def test_delivery_files_round_trip(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    lines = [
        (name, number, f"{number}\r")
        for name, count in (("a/b=%20+", 500), ("c", 1))
        for number in range(1, count + 1)
    ]
    write_deliveries(
        session.createDataFrame(lines, "archivo string, numero bigint, texto string"),
        str(tmp_path / "out"),
    )
    assert sorted(
        map(
            tuple,
            read_lines(session, str(tmp_path / "out"), "\n").drop("linea").collect(),
        )
    ) == sorted(lines)
