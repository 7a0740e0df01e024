"""Validate and apply client profile and status changes, and build the version history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, isnotnull, isnull, struct, when

from arqueo.functions.numbers import null_to_zero
from arqueo.functions.text import trim_padding
from arqueo.operators.joins import lookup
from arqueo.operators.running import (
    group_size,
    latest,
    previous_non_null,
    row_number,
    with_sliced_running_measures,
)
from arqueo.operators.slicing import hot_key_slice_id, with_slices
from arqueo.plans.clients.screening import (
    PROFILE_CHANGE,
    STATUS_CHANGE,
    validate_requests,
)
from arqueo.plans.clients.tables import FIELD_GROUPS, STORED_CLIENTS
from arqueo.plans.ledger.vocabulary import APPLIED, INVALID
from arqueo.sources.scratch import stage
from arqueo.sources.tables import REQUEST_ORDER


def change_outcomes(requests: DataFrame, clients: DataFrame) -> DataFrame:
    """Add a result code to each profile or status change. A client is not found if the change predates registration."""
    registered_clients = clients.to(STORED_CLIENTS.schema).selectExpr(
        "cliente_id", "alta_segun AS since", "true AS known"
    )
    joined = lookup(
        validate_requests(requests, PROFILE_CHANGE, STATUS_CHANGE),
        registered_clients,
        ["cliente_id"],
        spread_nulls_by="solicitud_id",
    )
    is_unknown_client = isnull("known") | (struct(*REQUEST_ORDER) < col("since"))
    result_code = (
        when(~col("valid"), INVALID)
        .when(is_unknown_client, "NO_ENCONTRADO")
        .otherwise(APPLIED)
    )
    return joined.withColumn("resultado", result_code)


def apply_client_changes(outcomes: DataFrame, clients: DataFrame) -> DataFrame:
    """Return the updated row for every client with an applied change.

    Each field group has a version column identifying the request that last set it, so a
    late-arriving change updates only the groups that no newer request has set.
    """
    request_order = struct(*REQUEST_ORDER).alias("order")
    latest_changes = (
        _get_applied_changes(outcomes)
        .groupBy("cliente_id")
        .agg(
            count("*").alias("new_changes"),
            *(
                F.max(
                    when(value.isNotNull(), struct(request_order, value.alias("value")))
                ).alias(f"new_{version_col}")
                for version_col, value in _updates_by_field_group().items()
            ),
        )
    )
    updates = {"changes": null_to_zero("changes") + col("new_changes")}
    for version_col, fields in FIELD_GROUPS.items():
        incoming = col(f"new_{version_col}")
        is_newer = incoming.isNotNull() & (
            isnull(version_col) | (incoming["order"] > col(version_col))
        )
        updates[version_col] = when(is_newer, incoming["order"]).otherwise(
            col(version_col)
        )
        updates.update(
            {
                field: when(is_newer, incoming["value"][field]).otherwise(col(field))
                for field in fields
            }
        )
    updated_at = greatest(
        *(col(version_col)["recibida_en"] for version_col in FIELD_GROUPS)
    )
    return (
        clients.join(latest_changes, "cliente_id")
        .withColumns(updates)
        .withColumn("actualizado_en", updated_at)
    )


def build_profile_history(outcomes: DataFrame, clients: DataFrame) -> DataFrame:
    """Return every client version with its validity period (SCD Type 2). Version 0 is the stored row."""
    baseline = clients.select(
        "cliente_id",
        *(struct(*fields).alias(group) for group, fields in FIELD_GROUPS.items()),
    )
    changes = _get_applied_changes(outcomes).select(
        "cliente_id",
        *REQUEST_ORDER,
        *(value.alias(group) for group, value in _updates_by_field_group().items()),
    )
    # The stored row has null ordering columns, so it sorts before all changes.
    events = stage(changes.unionByName(baseline, allowMissingColumns=True))
    slice_id = hot_key_slice_id(events, ["cliente_id"], REQUEST_ORDER)
    measures = {f"now_{group}": latest(col(group)) for group in FIELD_GROUPS}
    measures |= {
        f"was_{group}": previous_non_null(col(group)) for group in FIELD_GROUPS
    }
    states = with_sliced_running_measures(
        with_slices(events, slice_id), ["cliente_id"], REQUEST_ORDER, **measures
    )
    versions = states.filter(
        " OR ".join(f"NOT (now_{group} <=> was_{group})" for group in FIELD_GROUPS)
    )
    ranked_versions = with_sliced_running_measures(
        versions.drop(*FIELD_GROUPS),
        ["cliente_id"],
        REQUEST_ORDER,
        descending=True,
        age=row_number(),
        versions=group_size(),
        valid_to=previous_non_null(col("recibida_en")),
    )
    return ranked_versions.selectExpr(
        "cliente_id",
        "CAST(versions - age AS int) AS version",
        "solicitud_id",
        "recibida_en AS valid_from",
        "valid_to",
        *(f"now_{group}.*" for group in FIELD_GROUPS),
    )


def _get_applied_changes(outcomes: DataFrame) -> DataFrame:
    applied = outcomes.filter(
        col("operacion").isin(PROFILE_CHANGE, STATUS_CHANGE)
        & (col("resultado") == APPLIED)
    )
    return applied.withColumn("nombre", trim_padding("nombre"))


def _updates_by_field_group() -> dict[str, Column]:
    """Map each field group to a struct of its new values, which is null if the change does not set that group."""
    is_profile_change = col("operacion") == PROFILE_CHANGE
    conditions = (
        is_profile_change,
        is_profile_change & isnotnull("segmento"),
        ~is_profile_change,
    )
    return {
        group: when(condition, struct(*fields))
        for condition, (group, fields) in zip(conditions, FIELD_GROUPS.items())
    }
