"""Tests for streaming subscribers with mid-batch failures, out-of-order events and bounded state."""

from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import monotonically_increasing_id

from arqueo.plans.atm.audit_log import CONFIRMED, REQUESTED
from arqueo.plans.messages.duckdb_sql import MESSAGE_VIEWS
from arqueo.plans.messages.tables import NOTIFICATIONS
from arqueo.plans.messages.topics import EVENTS
from arqueo.sources.tables import ACCOUNTS, ARRIVAL_ORDER, ATM_LOG, CLIENTS, MESSAGES
from arqueo.streaming import duckdb_sql, queries
from arqueo.streaming.cash import (
    LATE_CONFIRMED_WITHDRAWALS,
    BURST_VERSIONS,
    UNCONFIRMED_WITHDRAWALS,
    BurstDetector,
    ConfirmationMonitor,
)
from arqueo.streaming.deduplication import BoundedStateDeduplicator
from arqueo.streaming.figures import (
    ACCOUNTING_TOTALS,
    REPORTED_BALANCES,
    Accounting,
    BalanceTracker,
)
from arqueo.streaming.replay import replay
from arqueo.streaming.subscriber import BatchSubscriber
from arqueo.streaming.topics import Notifier
from tests.compare import assert_matches_sql, connect_duckdb, collect_records
from tests.faults import SimulatedCrash, stop_before_writing

NOON = datetime(2026, 1, 1, 12)


def make_withdrawal_messages(spark, *events: tuple[str, int, int]):
    """Build one withdrawal message per (event ID, event time, arrival time), with times in minutes after NOON."""
    rows = [
        (
            message_id,
            NOON + timedelta(minutes=arrival_minute),
            EVENTS.name,
            EVENTS.header,
            body,
        )
        for message_id, (event_id, event_minute, arrival_minute) in enumerate(events)
        for time in [(NOON + timedelta(minutes=event_minute)).isoformat()]
        for body in [
            f'{{"eventoId":"{event_id}","tipo":"RETIRO","cuentaId":1,"monto":10,"ocurridoEn":"{time}"}}'
        ]
    ]
    return spark.createDataFrame(rows, MESSAGES.ddl)


def publish(subscriber: BatchSubscriber, messages_df) -> None:
    warehouse = subscriber.warehouse
    warehouse.add(MESSAGES, messages_df, warehouse.new_batch())
    subscriber.catch_up(warehouse.read_stream(MESSAGES))


def test_batch_failing_before_write_is_retried(spark, odd_dir, warehouse):
    with replay(MESSAGES, MESSAGES.read(spark, odd_dir), ARRIVAL_ORDER) as feed:
        for batch_id in feed.releases():
            if batch_id == 1:
                with stop_before_writing(warehouse, NOTIFICATIONS), pytest.raises(
                    StreamingQueryException
                ):
                    Notifier(warehouse).catch_up(feed.stream)
            else:
                Notifier(warehouse).catch_up(feed.stream)
        Notifier(warehouse).catch_up(feed.stream)
    assert_matches_sql(
        warehouse.read(NOTIFICATIONS).drop("mensaje_id"),
        duckdb_sql.NOTIFICATIONS_SQL,
        odd_dir,
    )


def test_batch_failing_after_write_is_counted_exactly_once(spark, odd_dir, warehouse):
    class CrashAfterWriteAccounting(Accounting):
        def store(self, batch_df, batch_id):
            super().store(batch_df, batch_id)
            raise SimulatedCrash

    static_dfs = ACCOUNTS.read(spark, odd_dir), CLIENTS.read(spark, odd_dir)
    with replay(
        MESSAGES, MESSAGES.read(spark, odd_dir), ARRIVAL_ORDER, batches=2
    ) as feed:
        for _ in feed.releases():
            with pytest.raises(StreamingQueryException):
                CrashAfterWriteAccounting(warehouse, *static_dfs).catch_up(feed.stream)
            Accounting(warehouse, *static_dfs).catch_up(feed.stream)
    assert_matches_sql(
        warehouse.read(ACCOUNTING_TOTALS), duckdb_sql.ACCOUNTING_TOTALS_SQL, odd_dir
    )


def test_late_withdrawal_merges_two_bursts(spark, warehouse):
    detector = BurstDetector(warehouse)
    publish(
        detector,
        make_withdrawal_messages(
            spark,
            *((f"e{minute}", minute, minute) for minute in (0, 1, 2, 20, 21, 22, 32)),
        ),
    )
    assert [row.withdrawals for row in detector.bursts().collect()] == [3, 3]
    publish(
        detector, make_withdrawal_messages(spark, ("late", 11, 9000), ("e1", 1, 9001))
    )
    assert collect_records(detector.bursts()) == [
        dict(
            cuenta_id=1,
            started=NOON,
            ended=NOON + timedelta(minutes=22),
            withdrawals=7,
            total_monto=70,
        )
    ]


def test_burst_spanning_batches_counts_each_withdrawal_once(spark, warehouse):
    detector = BurstDetector(warehouse)
    for batch_id, minutes in enumerate(
        [(9, 500, 501, 502), (18, 27), (18,), (0, 37), ()]
    ):
        events = [(f"e{batch_id}-{minute}", minute, batch_id) for minute in minutes]
        publish(
            detector,
            make_withdrawal_messages(spark, *events, ("e0-9", 9, batch_id + 1)),
        )
    bursts = detector.bursts().orderBy("started").collect()
    assert [
        (row.started - NOON, row.ended - NOON, row.withdrawals) for row in bursts
    ] == [
        (timedelta(minutes=0), timedelta(minutes=27), 5),
        (timedelta(minutes=500), timedelta(minutes=502), 3),
    ]


def test_dedup_state_expires_after_one_hour(spark, warehouse):
    deduplicator = BoundedStateDeduplicator(warehouse)
    for batch in (
        [("a", 0), ("a", 1), ("b", 59)],
        [("a", 59), ("c", 100)],
        [("a", 101), ("b", 101)],
    ):
        publish(
            deduplicator,
            make_withdrawal_messages(
                spark, *((event_id, 0, arrival) for event_id, arrival in batch)
            ),
        )
    emitted_rows = warehouse.read(deduplicator.PASSED).collect()
    assert sorted(
        (row.evento_id, (row.recibido_en - NOON).seconds // 60) for row in emitted_rows
    ) == [
        ("a", 0),
        ("a", 101),
        ("b", 59),
        ("c", 100),
    ]
    assert deduplicator.remembered().count() == 3


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
def test_bounded_state_dedup_keeps_all_events_and_allows_only_late_duplicates(
    spark, request, folder
):
    folder = request.getfixturevalue(folder)
    expected_sql = f"""WITH {MESSAGE_VIEWS}
        SELECT evento_id, f.recibido_en, 1 + count(*) FILTER (d.recibido_en >= f.recibido_en + INTERVAL 1 HOUR)
        FROM first_events f JOIN delivered_events d USING (evento_id) GROUP BY ALL"""
    expected = {
        event_id: rest
        for event_id, *rest in connect_duckdb(folder).execute(expected_sql).fetchall()
    }
    result = queries.bounded_memory_dedup_stream(spark, folder).collect()
    assert len(result) == len(expected)
    for event_id, first_received, emitted_count in result:
        assert (
            first_received == expected[event_id][0]
            and 1 <= emitted_count <= expected[event_id][1]
        )


def test_confirmations_can_arrive_before_requests(spark, odd_dir, warehouse):
    shuffled_df = ATM_LOG.read(spark, odd_dir).withColumn(
        "turn", F.hash("linea_id", monotonically_increasing_id())
    )
    with replay(ATM_LOG, shuffled_df, ["turn"], batches=4) as feed:
        feed.deliver_to(ConfirmationMonitor(warehouse))
    assert_matches_sql(
        ConfirmationMonitor(warehouse).unconfirmed(),
        duckdb_sql.UNCONFIRMED_REQUESTS_SQL,
        odd_dir,
    )


def test_state_store_holds_ids_without_payload(spark, warehouse):
    notifier = Notifier(warehouse)
    publish(notifier, make_withdrawal_messages(spark, ("a", 0, 0), ("a", 0, 1)))
    state_df = spark.read.format("statestore").load(
        f"{warehouse.root.path}/_progress/{notifier.name}"
    )
    assert [(*row.key, *row.value) for row in state_df.collect()] == [("a", 2)]


def test_selecting_event_ids_parses_only_id_and_timestamp(spark):
    ids_df = EVENTS.deliveries(make_withdrawal_messages(spark, ("a", 0, 0))).select(
        "evento_id"
    )
    assert (
        ids_df._jdf.queryExecution()
        .optimizedPlan()
        .toString()
        .count("substring_index(cuerpo")
        == 2
    )
    assert ids_df.collect() == [("a",)]


def test_hot_account_is_aggregated_before_join(spark, warehouse, monkeypatch):
    written_dfs = []
    warehouse.seed(
        REPORTED_BALANCES,
        spark.range(9).selectExpr("id AS cuenta_id", "1L AS event_count"),
    )
    monkeypatch.setattr(
        warehouse, "add", lambda _, df, batch_id: written_dfs.append(df)
    )
    monkeypatch.setattr(warehouse, "spark", spark.newSession())
    warehouse.spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    events_df = warehouse.spark.range(3000).selectExpr(
        "IF(id % 3 = 0, 0, id) AS cuenta_id",
        "1.00 AS saldo_resultante",
        "CAST(id AS string) AS evento_id",
        "TIMESTAMP_NTZ '2026-01-01' AS ocurrido_en",
    )
    BalanceTracker(warehouse).store(events_df, 1)
    join_subplan = (
        written_dfs[0]
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("LeftSemi")[1]
    )
    assert "Aggregate" in join_subplan.split("Range")[0]
    assert written_dfs[0].filter("cuenta_id = 0").first().event_count == 1001


def test_small_batch_after_long_history_writes_incrementally(spark, warehouse):
    def make_atm_log(start: int, end: int, kind: str):
        time_expr = (
            "TIMESTAMP_NTZ '2026-01-01' + make_dt_interval(0, CAST(id DIV 3 AS int))"
        )
        return spark.range(start, end).selectExpr(
            *(
                "id AS linea_id",
                "'T' AS terminal",
                "CAST(id AS string) AS referencia",
                f"'{kind}' AS kind",
            ),
            *(
                "'RETIRO' AS tipo",
                "1L AS cuenta_id",
                "1.00 AS monto",
                f"{time_expr} AS ocurrido_en",
            ),
            f"{time_expr} AS registrado_en",
        )

    monitor = ConfirmationMonitor(warehouse)
    detector = BurstDetector(warehouse)
    for batch_id, batch_df in enumerate(
        [make_atm_log(0, 600, REQUESTED), make_atm_log(7, 8, CONFIRMED)], 1
    ):
        monitor.store(batch_df, batch_id)
        detector.store(batch_df, batch_id)
    assert [
        warehouse.read_batch(table, 2).count()
        for table in (
            UNCONFIRMED_WITHDRAWALS,
            LATE_CONFIRMED_WITHDRAWALS,
            BURST_VERSIONS,
        )
    ] == [0, 1, 1]
    assert (monitor.unconfirmed().count(), detector.bursts().count()) == (599, 200)
