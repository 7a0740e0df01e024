"""Customer notifications, per-account inboxes and recent message feeds."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    lit,
    map_from_arrays,
    struct,
    try_element_at,
    when,
)

from arqueo.functions.numbers import format_pesos
from arqueo.functions.text import concat_parts
from arqueo.operators.ranking import collect_by_position, top_per_key
from arqueo.plans.ledger.vocabulary import (
    BILL_PAYMENT,
    CLOSING,
    DEPOSIT,
    OPENING,
    WITHDRAWAL,
)
from arqueo.plans.messages.topics import TRANSFER_RECEIVED, TRANSFER_SENT, Topic
from arqueo.sources.scratch import stage
from arqueo.sources.tables import ARRIVAL_ORDER

# Notification titles by event type.
TITLES = {
    WITHDRAWAL: "Retiro realizado",
    DEPOSIT: "Deposito recibido",
    TRANSFER_SENT: "Transferencia enviada",
    TRANSFER_RECEIVED: "Transferencia recibida",
    BILL_PAYMENT: "Pago realizado",
    OPENING: "Cuenta abierta",
    CLOSING: "Cuenta cerrada",
}
DEFAULT_TITLE = "Movimiento en tu cuenta"


def build_notifications(events: DataFrame) -> DataFrame:
    """Build a notification title and message for each event. The message is null if a required value is missing."""
    event_type = col("tipo")
    account_id = col("cuenta_id")
    balance = format_pesos("saldo_resultante")
    title_map = map_from_arrays(lit(list(TITLES)), lit(list(TITLES.values())))
    title = coalesce(try_element_at(title_map, event_type), lit(DEFAULT_TITLE))
    movement_message = concat_parts(
        title,
        " por ",
        format_pesos("monto"),
        " en tu cuenta ",
        account_id,
        ". Saldo disponible: ",
        balance,
        ".",
    )
    message = (
        when(
            event_type == OPENING,
            concat_parts(
                "Tu cuenta ",
                account_id,
                " ya esta operativa. Saldo inicial: ",
                balance,
                ".",
            ),
        )
        .when(
            event_type == CLOSING,
            concat_parts("Tu cuenta ", account_id, " fue cerrada."),
        )
        .otherwise(movement_message)
    )
    return events.select(
        "evento_id",
        "cuenta_id",
        title.alias("titulo"),
        message.alias("mensaje"),
        "canal",
        *ARRIVAL_ORDER,
    )


def build_inboxes(notifications: DataFrame, limit: int = 20) -> DataFrame:
    """Return each account's notification count and latest ``limit`` notifications. Scans the input twice."""
    account_notifications = notifications.filter("cuenta_id IS NOT NULL")
    totals = account_notifications.groupBy("cuenta_id").agg(
        count("*").alias("total"), F.max("recibido_en").alias("last_received")
    )
    latest_notifications = (
        top_per_key(
            account_notifications,
            ["cuenta_id"],
            [desc(name) for name in ARRIVAL_ORDER],
            limit,
        )
        .groupBy("cuenta_id")
        .agg(
            collect_by_position(struct("evento_id", "titulo", "mensaje")).alias(
                "latest"
            )
        )
    )
    return totals.join(latest_notifications, "cuenta_id")


def build_recent_feeds(
    messages: DataFrame, feeds: Mapping[str, Topic], limit: int = 200
) -> DataFrame:
    """Return each feed's latest ``limit`` items and total item count. Redeliveries do not affect the ranking."""
    feed_dfs = (
        topic.first_deliveries(messages).selectExpr(
            f"'{name}' AS feed",
            f"{topic.id_column} AS id",
            "tipo",
            "cuenta_id",
            "monto",
            *ARRIVAL_ORDER,
        )
        for name, topic in feeds.items()
    )
    all_items = stage(reduce(DataFrame.union, feed_dfs))
    totals = all_items.groupBy("feed").agg(count("*").alias("total_seen"))
    latest_items = top_per_key(
        all_items, ["feed"], [desc(name) for name in ARRIVAL_ORDER], limit
    )
    return latest_items.join(totals, "feed").select(
        "feed",
        "position",
        "id",
        "tipo",
        "cuenta_id",
        "monto",
        "recibido_en",
        "total_seen",
    )
