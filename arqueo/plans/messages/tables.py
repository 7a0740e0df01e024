"""Output table definitions for received messages."""

from arqueo.plans.messages.topics import ALERTS, EVENTS
from arqueo.sources.tables import MESSAGES, Table

# Every valid delivery goes to a decoded table; all other messages are quarantined with their raw body.
DECODED_TABLES = {EVENTS: EVENTS.table("eventos"), ALERTS: ALERTS.table("alertas")}
QUARANTINED_MESSAGES = Table("cuarentena_mensajes", f"{MESSAGES.ddl}, status string")

# Deduplicated by id and maintained by the streaming subscribers.
NOTIFICATIONS = Table(
    "notificaciones",
    """evento_id string, cuenta_id bigint, titulo string, mensaje string, canal string, recibido_en timestamp_ntz,
    mensaje_id bigint""",
)
RECORDED_ALERTS = ALERTS.table("alertas_registradas")
