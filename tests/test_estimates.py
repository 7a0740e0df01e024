"""Validate sketches against exact results, and models against held-out data and simple baselines."""

import os
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from decimal import Decimal
from random import Random
from statistics import fmean

import pytest

from arqueo.plans.atm.duckdb_sql import TERMINAL_DAYS_SQL
from arqueo.plans.atm.forecast import backtest_cash_forecast
from arqueo.plans.atm.queries import atm_cash_forecast, atm_terminal_daily_report
from arqueo.plans.insights import anomalies, queries, sketches
from arqueo.plans.insights.movement_models import predict_movement_types
from arqueo.plans.migration.duckdb_sql import MOVEMENTS_SQL, normalised
from arqueo.plans.migration.movements import MOVEMENT_TYPES
from arqueo.sources.tables import ACCOUNTS, PAYMENTS, WITHDRAWALS
from tests.compare import connect_duckdb


@pytest.fixture(params=["data_dir", "odd_dir"])
def bank(request) -> str:
    return request.getfixturevalue(request.param)


def movements(data_dir: str, columns: str) -> list[tuple]:
    return (
        connect_duckdb(data_dir)
        .execute(f"SELECT {columns} FROM ({MOVEMENTS_SQL})")
        .fetchall()
    )


def test_percentiles_are_observed_amounts_within_rank_tolerance(spark, bank):
    amounts_sql = "SELECT tipo, date_trunc('month', creado_en)::DATE, list(monto ORDER BY monto) FROM pagos GROUP BY ALL"
    amounts_by_group = {
        (payment_type, month): amounts
        for payment_type, month, amounts in connect_duckdb(bank)
        .execute(amounts_sql)
        .fetchall()
    }
    result = queries.payment_amount_quantiles(spark, bank).collect()
    assert len(result) == 4 * len(amounts_by_group)
    for row in result:
        amounts, quantile = amounts_by_group[row.tipo, row.month], row.percentile / 100
        assert row.monto in amounts and row.payments == len(amounts)
        assert row.at_threshold == sum(amount >= 1_000_000 for amount in amounts)
        assert bisect_left(amounts, row.monto) <= (quantile + 0.001) * len(amounts) + 1
        assert bisect_right(amounts, row.monto) >= (quantile - 0.001) * len(amounts) - 1


def test_percentiles_stay_accurate_beyond_sketch_capacity(spark):
    payments_df = spark.range(0, 2_000_000, 1, 8).selectExpr(
        "'PAGO' AS tipo",
        "TIMESTAMP_NTZ '2026-01-01' AS creado_en",
        "CAST(id * 7919 % 2000000 AS decimal(18,2)) AS monto",
    )
    for row in sketches.estimate_amount_percentiles(payments_df, 1).collect():
        assert abs(row.monto / 2_000_000 - Decimal(row.percentile) / 100) < 0.001


def test_approx_distinct_account_counts_are_within_five_percent(spark, bank):
    accounts_by_period = defaultdict(list)
    for account_id, day in movements(bank, "cuenta_id, fecha"):
        for period in (day.isoformat()[:7], day.isoformat()[:4], "all"):
            accounts_by_period[period].append(account_id)
    result = {
        row.period: row for row in queries.active_accounts_approx(spark, bank).collect()
    }
    assert {period: row.movements for period, row in result.items()} == {
        period: len(account_ids) for period, account_ids in accounts_by_period.items()
    }
    for period, account_ids in accounts_by_period.items():
        assert result[period].accounts == pytest.approx(
            len(set(account_ids)), rel=0.05, abs=2
        )


def test_busiest_account_estimates_are_within_error_bounds(spark, bank):
    counts = Counter(account_id for (account_id,) in movements(bank, "cuenta_id"))
    total = counts.total()
    result = queries.busiest_accounts_approx(spark, bank).collect()
    assert {
        account_id for account_id, count in counts.items() if count > 0.002 * total
    } <= {row.cuenta_id for row in result}
    for account_id, estimate, reported_total in result:
        assert reported_total == total and counts[account_id] >= 0.001 * total >= abs(
            estimate - counts[account_id]
        )


def test_finds_busiest_accounts_when_cardinality_exceeds_sketch_capacity(spark):
    movements_df = spark.range(0, 1_000_000, 1, 8).selectExpr(
        "IF(id % 3 = 0, -1, IF(id % 300 = 1, -2, id)) AS cuenta_id"
    )
    estimates = {
        row.cuenta_id: row.movements
        for row in sketches.estimate_busiest_accounts(movements_df).collect()
    }
    assert estimates == {
        -1: pytest.approx(333_334, abs=1000),
        -2: pytest.approx(3334, abs=1000),
    }


def test_classifier_matches_or_beats_first_word_baseline_on_held_out_year(
    spark, data_dir
):
    rows = movements(
        data_dir,
        f"linea, anio, tipo_movimiento, split_part({normalised('descripcion')}, ' ', 1)",
    )
    latest_year = max(row[1] for row in rows)
    label_counts = defaultdict(Counter)
    for _, year, label, word in rows:
        if year < latest_year and label in MOVEMENT_TYPES:
            label_counts[word][label] += 1
    held_out = {
        line: (label, word)
        for line, year, label, word in rows
        if year == latest_year and label in MOVEMENT_TYPES
    }
    baseline_accuracy = fmean(
        label == max(MOVEMENT_TYPES, key=label_counts[word].__getitem__)
        for label, word in held_out.values()
    )

    result = queries.movement_type_classifier(spark, data_dir).collect()
    test_rows = [row for row in result if row.role == "TEST"]
    assert {row.linea for row in test_rows} == set(held_out)
    assert len(result) - len(test_rows) == sum(
        row[2] == "no_clasificado" for row in rows
    )
    assert all(
        row.predicted in MOVEMENT_TYPES and 0 <= row.confidence <= 1 for row in result
    )
    assert (
        fmean(row.predicted == row.tipo_movimiento for row in test_rows)
        >= baseline_accuracy
    )


def test_classifier_excludes_latest_year_from_training(spark):
    schema = (
        "linea long, anio int, tipo_movimiento string, descripcion string, monto int"
    )
    latest_year_rows = [
        (1, 2025, "compra", "Café", 5),
        (2, 2025, "no_clasificado", "😀", 0),
    ]
    assert [
        row.predicted
        for row in predict_movement_types(
            spark.createDataFrame(latest_year_rows, schema)
        ).collect()
    ] == [None, None]
    with_history_df = spark.createDataFrame(
        [*latest_year_rows, (3, 2024, "pago", "Luz", 9)], schema
    )
    assert [
        row.predicted for row in predict_movement_types(with_history_df).collect()
    ] == ["pago", "pago"]


def test_segment_inertia_does_not_exceed_most_frequent_type_baseline(spark, bank):
    def compute_inertia(labels: list[int]) -> float:
        clusters = defaultdict(list)
        for label, vector in zip(labels, feature_vectors):
            clusters[label].append(vector)
        return sum(
            (share - fmean(shares)) ** 2
            for cluster in clusters.values()
            for shares in zip(*cluster)
            for share in shares
        )

    counts = defaultdict(Counter)
    for account_id, movement_type in movements(bank, "cuenta_id, tipo_movimiento"):
        if movement_type in MOVEMENT_TYPES:
            counts[account_id][movement_type] += 1
    result = queries.account_segments(spark, bank).collect()
    feature_vectors = [
        tuple(row[f"{movement_type}_share"] for movement_type in MOVEMENT_TYPES)
        for row in result
    ]
    assert len(result) == len(counts) and {row.segment for row in result} <= {
        0,
        1,
        2,
        3,
    }
    for row, vector in zip(result, feature_vectors):
        assert vector == tuple(
            counts[row.cuenta_id][movement_type] / row.movements
            for movement_type in MOVEMENT_TYPES
        )
    assert (
        compute_inertia([row.segment for row in result])
        <= compute_inertia([vector.index(max(vector)) for vector in feature_vectors])
        + 1e-9
    )


def test_cash_forecast_beats_terminal_mean_baseline(spark, samples):
    sample_dir = os.path.join(samples, "sf0.1")
    report = (
        connect_duckdb(sample_dir)
        .execute(f"SELECT terminal, fecha, cash_paid FROM ({TERMINAL_DAYS_SQL})")
        .fetchall()
    )
    actuals = {(terminal, day): cash_paid for terminal, day, cash_paid in report}
    days = sorted({row[1] for row in report})
    first_test_day = days[-1] - timedelta(13)
    terminal_means = Counter()
    for terminal, day, cash_paid in report:
        if day < first_test_day:
            terminal_means[terminal] += (
                float(cash_paid) / (first_test_day - days[0]).days
            )
    result = atm_cash_forecast(spark, sample_dir).collect()
    assert len(result) == 14 * len(terminal_means)
    assert all(
        row.actual == actuals.get((row.terminal, row.fecha), 0) and row.forecast >= 0
        for row in result
    )
    squared_error = sum((float(row.actual) - row.forecast) ** 2 for row in result)
    assert squared_error < 0.9 * sum(
        (float(row.actual) - terminal_means[row.terminal]) ** 2 for row in result
    )


def test_cash_forecast_has_no_leakage_from_test_period(spark, data_dir):
    report_df = atm_terminal_daily_report(spark, data_dir)
    perturbed_df = report_df.withColumn(
        "cash_paid",
        report_df.cash_paid * (1 + (report_df.fecha >= "2026-03-25").cast("int")),
    )
    forecasts = [
        sorted(backtest_cash_forecast(df).drop("actual").collect())
        for df in (report_df, perturbed_df)
    ]
    assert forecasts[0] and forecasts[0] == forecasts[1]


def test_injected_anomalies_below_amount_threshold_score_highest(spark):
    rng, start = Random(3), datetime(2026, 1, 1)
    base_amounts = {account_id: 10 ** rng.uniform(3, 4.2) for account_id in range(40)}

    def make_payment(
        payment_id: int, account_id: int, multiplier: float, hour: int, payee_id: int
    ) -> tuple:
        amount = Decimal(round(base_amounts[account_id] * multiplier))
        return (
            payment_id,
            str(payment_id),
            "TRANSFERENCIA",
            account_id,
            payee_id,
            amount,
            None,
            None,
            start + timedelta(payment_id % 80, hours=hour),
        )

    normal_rows = [
        make_payment(n, n % 40, rng.lognormvariate(0, 0.3), rng.randrange(9, 18), n % 3)
        for n in range(2400)
    ]
    anomalous_rows = [
        make_payment(9000 + account_id, account_id, 30, 3, 777)
        for account_id in range(10)
    ]
    operations_df = anomalies.get_account_operations(
        spark.createDataFrame(normal_rows + anomalous_rows, PAYMENTS.ddl),
        WITHDRAWALS.empty(spark),
    )
    scores = anomalies.compute_anomaly_scores(
        operations_df, ACCOUNTS.empty(spark), 1_000_000
    ).collect()
    assert len(scores) == len(normal_rows + anomalous_rows)
    assert {row.operation_id for row in scores if row.missed_by_threshold} == {
        row[0] for row in anomalous_rows
    }


def test_every_operation_has_finite_anomaly_score(spark, bank):
    scores = queries.payment_anomaly_scores(spark, bank).collect()
    expected_count = (
        PAYMENTS.read(spark, bank).count() + WITHDRAWALS.read(spark, bank).count()
    )
    assert (
        len({(row.source, row.operation_id) for row in scores})
        == len(scores)
        == expected_count
    )
    assert all(0 <= row.score < float("inf") for row in scores)
