"""Resample documents to match target domain and source weights, using only DataFrame functions.

A document's membership is its classifier probability for each domain, and 1 for its source. Sampled
at a given ``rate``, its expected contribution to each is rate × tokens × membership. Projected
gradient descent fits one nonnegative rate per document to the targets by least squares. Rates are
never collected: each iteration runs two aggregations that return only a few totals per target.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from math import ceil, log2

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    floor,
    greatest,
    isnull,
    least,
    lit,
    map_from_arrays,
    sequence,
    struct,
    when,
)

from arqueo.llm.domain_classifier import DomainModel, predict_domain_posteriors
from arqueo.llm.frames import hash_uniform, stage_lookup_table, row_key
from arqueo.sources.scratch import stage_with_metrics

_ROWS_PER_ARRAY = 1 << 16


@dataclass(frozen=True)
class MixtureTargets:
    """Target token shares of ``domains`` and ``sources`` in a mixture of ``size`` times the input's tokens.

    Unlisted domains and sources split the remainder. An unlisted source whose input share exceeds
    ``largest_source`` is capped at that share, if the smaller sources can make up the difference.
    ``highest_rate`` is the maximum sampling rate per document. ``ridge`` weights the penalty on
    non-uniform rates relative to target error; a feasible share is missed by about this much.
    """

    domains: Mapping[str, float]
    sources: Mapping[str | None, float] = field(default_factory=dict)
    largest_source: float = 1.0
    size: float = 1.0
    highest_rate: float = 4.0
    ridge: float = 1e-4

    def __post_init__(self):
        if min(self.largest_source, self.size, self.highest_rate, self.ridge) <= 0:
            raise ValueError(
                "largest_source, size, highest_rate and ridge must be positive"
            )


def plan_mixture(
    documents: DataFrame, model: DomainModel, targets: MixtureTargets
) -> DataFrame:
    """Return each row's ``doc_id``, ``source``, ``n_tokens``, domain ``posteriors``, fitted ``rate`` and ``n_copies``.

    Rates stay as close to uniform as the targets allow. Infeasible targets are approximated, and
    targets with no matching documents are ignored. ``n_copies`` is the rate rounded up or down using
    a row hash, so that its expected value equals the rate.

    Rows with null text or no tokens have rate 0. Null sources and ids are treated as ordinary values.
    Duplicate rows are all counted and get the same ``n_copies``. Empty input returns no rows.
    """
    plan = _build_sampling_plan(documents, model, targets)
    # Explode in two steps to keep arrays small for heavily duplicated rows.
    plan = plan.withColumn(
        "done", explode(sequence(lit(0), col("n_rows") - 1, lit(_ROWS_PER_ARRAY)))
    )
    plan = plan.withColumn(
        "done", expr(f"explode(sequence(1, least(n_rows - done, {_ROWS_PER_ARRAY})))")
    )
    posteriors = map_from_arrays(
        lit(list(model.domains)).cast("array<string>"), "posteriors"
    )
    return plan.select(
        "key.doc_id",
        "source",
        "n_tokens",
        posteriors.alias("posteriors"),
        "rate",
        "n_copies",
    )


def resample_documents(
    documents: DataFrame, model: DomainModel, targets: MixtureTargets
) -> DataFrame:
    """Resample rows per ``plan_mixture``, keeping all columns and adding or overwriting a 0-based ``copy`` index."""
    overrides = stage_lookup_table(
        _build_sampling_plan(documents, model, targets)
        .filter("n_copies <> 1")
        .select("key", "n_copies")
    )
    keyed = documents.select(
        struct("*").alias("row"), row_key("text", "source").alias("key")
    )
    sampled = (
        keyed.join(overrides, "key", "left")
        .fillna({"n_copies": 1})
        .filter("n_copies > 0")
    )
    copies = sampled.select(
        "row", explode(sequence(lit(0), col("n_copies") - 1)).alias("copy")
    )
    return copies.select(col("row").withField("copy", col("copy")).alias("row")).select(
        "row.*"
    )


def _build_sampling_plan(
    documents: DataFrame, model: DomainModel, targets: MixtureTargets
) -> DataFrame:
    weighted = predict_domain_posteriors(documents, model).withColumn(
        "mass", expr("CAST(n_tokens AS double) * n_rows")
    )
    df, metrics = stage_with_metrics(weighted, tokens=F.sum("mass"))
    rate, total_tokens = lit(0.0), metrics["tokens"]
    if total_tokens:
        constraints = [(lit(1.0), 1.0)]
        for i, domain in enumerate(model.domains):
            if domain in targets.domains:
                constraints.append((col("posteriors")[i], targets.domains[domain]))
        for source, share in _compute_source_shares(df, total_tokens, targets).items():
            constraints.append((col("source").eqNullSafe(source).cast("double"), share))
        memberships, shares = zip(*constraints)
        rate = _fit_sampling_rate(
            df.withColumn("mass", col("mass") / total_tokens),
            memberships,
            np.array(shares),
            targets,
        )
    df = df.withColumn(
        "rate", when(col("n_tokens") > 0, F.round(rate, 6)).otherwise(0.0)
    )
    return df.withColumn("n_copies", floor(col("rate") + hash_uniform("key")))


def _compute_source_shares(
    df: DataFrame, total_tokens: float, targets: MixtureTargets
) -> dict[str | None, float]:
    """Return target shares by source. Fewer than ``1 / largest_source`` can exceed the cap, bounding the collect."""
    has_target = col("source").isin(list(targets.sources)) | (
        isnull("source") & lit(None in targets.sources)
    )
    shares = df.groupBy("source").agg((F.sum("mass") / total_tokens).alias("share"))
    input_shares = dict(
        shares.filter(has_target | (col("share") > targets.largest_source)).collect()
    )
    capped = dict.fromkeys(
        sorted(input_shares, key=repr), targets.largest_source
    ) | dict(targets.sources)
    is_feasible = (1 - sum(input_shares.values())) * targets.highest_rate >= (
        1 - sum(capped.values())
    ) * targets.size
    return capped if is_feasible else dict(targets.sources)


def _fit_sampling_rate(
    df: DataFrame,
    memberships: Sequence[Column],
    shares: np.ndarray,
    targets: MixtureTargets,
) -> Column:
    """Fit rates in [0, ``highest_rate``] that minimise ‖totals − target‖² + ``ridge`` × Σ mass × (rate − uniform)².

    A row's gradient is its memberships times the residuals. Projection is lazy (Zinkevich, 2003):
    each rate is the uniform rate minus the accumulated steps, clipped to its bounds, so only one dual
    variable per target is stored and no rates are. Steps are preconditioned by the Gram matrix of the
    unclipped rows, and a line search picks the step size that maximises the dual objective.
    """
    n_targets = len(memberships)
    target = targets.size * shares
    df = df.select(
        "mass", *(membership.alias(f"m{i}") for i, membership in enumerate(memberships))
    )
    membership_cols = [col(name) for name in df.columns[1:]]

    def weighted_sum(
        weights: np.ndarray, columns: Sequence[Column] = membership_cols
    ) -> Column:
        return sum(column * weight for column, weight in zip(columns, weights.tolist()))

    def project_rate(shift: Column) -> Column:
        return least(
            greatest(targets.size - shift, lit(0.0)), lit(float(targets.highest_rate))
        )

    # Evaluate all step sizes in one pass. The smallest cannot overshoot, so every iteration improves the objective.
    duals, step_sizes = np.zeros(n_targets), [
        2.0**-k for k in range(-1, ceil(log2(1 + n_targets / targets.ridge)) + 1)
    ]
    while True:
        shifted = df.withColumn("shift", weighted_sum(duals))
        free_mass = when(
            expr(f"{targets.size}D - shift").between(0, targets.highest_rate),
            col("mass"),
        ).otherwise(0)
        current = shifted.withColumns(
            {"rate": project_rate(col("shift")), "free": free_mass}
        )
        total_exprs = [f"sum(mass * rate * m{a})" for a in range(n_targets)]
        gram_exprs = [
            f"sum(free * m{a} * m{b})"
            for a in range(n_targets)
            for b in range(n_targets)
        ]
        totals, *gram = np.reshape(
            current.selectExpr(*total_exprs, *gram_exprs).first(), (-1, n_targets)
        )
        residual = totals - target - targets.ridge * duals
        if np.abs(residual).max() <= targets.ridge * targets.size / 10:
            break
        step = np.linalg.solve(gram + targets.ridge * np.eye(n_targets), residual)
        trials = shifted.select(
            "mass",
            "shift",
            weighted_sum(step).alias("step"),
            explode(lit(step_sizes)).alias("by"),
        )
        trials = trials.withColumn("shift", expr("shift + by * step")).withColumn(
            "rate", project_rate(col("shift"))
        )
        costs = trials.groupBy("by").agg(
            expr(f"sum(mass * (power(rate - {targets.size}D, 2) / 2 + rate * shift))")
        )
        candidates = (
            (duals + step_size * step, cost) for step_size, cost in costs.collect()
        )
        duals, _ = max(
            candidates,
            key=lambda trial: trial[1]
            - trial[0] @ (target + targets.ridge * trial[0] / 2),
        )
    return project_rate(weighted_sum(duals, memberships))
