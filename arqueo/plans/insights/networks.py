"""Graph analysis with accounts as nodes and transfers as edges."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from arqueo.functions.dates import periods_since_year_one
from arqueo.functions.numbers import total
from arqueo.operators.graphs import connected_components, earliest_arrivals
from arqueo.operators.joins import lookup
from arqueo.plans.ledger.vocabulary import TRANSFER
from arqueo.sources.scratch import stage


def get_transfers(payments: DataFrame) -> DataFrame:
    """Return transfers as edges from ``source`` to ``target``, excluding self-transfers."""
    transfers = payments.filter(
        (col("tipo") == TRANSFER) & (col("cuenta_origen") != col("cuenta_destino"))
    )
    return transfers.withColumnsRenamed(
        {"cuenta_origen": "source", "cuenta_destino": "target"}
    )


def find_connected_components(transfers: DataFrame) -> DataFrame:
    """Return each account's connected component and its totals. ``group_id`` is the component's lowest account id."""
    outgoing_totals = transfers.groupBy(col("source").alias("node")).agg(
        count("*").alias("sent"), F.sum("monto").alias("monto")
    )
    components = stage(connected_components(transfers.select("source", "target")))
    component_stats = (
        components.join(outgoing_totals, "node", "left")
        .groupBy("component")
        .agg(
            F.min("node").alias("group_id"),
            count("*").alias("group_accounts"),
            F.sum("sent").alias("group_transfers"),
            total("monto").alias("group_monto"),
        )
    )
    return lookup(components, component_stats, ["component"]).select(
        col("node").alias("cuenta_id"), *component_stats.columns[1:]
    )


def trace_large_transfers(transfers: DataFrame, threshold: int) -> DataFrame:
    """Find the accounts reachable by time-ordered paths from a transfer of at least ``threshold``.

    Returns each account's first flagged incoming transfer, plus the count and total of all of them.
    """
    edges = transfers.withColumns(
        {
            "at": periods_since_year_one("creado_en", timedelta.resolution),
            "direct": col("monto") >= threshold,
        }
    )
    arrivals = earliest_arrivals(
        edges.filter("NOT direct").selectExpr(
            "source", "target", "at", "pago_id AS edge"
        ),
        edges.filter("direct").selectExpr("target AS node", "at AS reached"),
    )
    flagged = lookup(
        edges, arrivals.withColumnRenamed("node", "source"), ["source"]
    ).filter("direct OR reached < at")
    return (
        flagged.groupBy(col("target").alias("cuenta_id"))
        .agg(
            expr("min(struct(creado_en AS reached_at, pago_id, direct)) AS first"),
            count("*").alias("flagged_transfers"),
            total("monto").alias("flagged_monto"),
        )
        .select("cuenta_id", "first.*", "flagged_transfers", "flagged_monto")
    )
