"""Streaming wrappers for the batch jobs, whose journals already make batch replays idempotent."""

from pyspark.sql import DataFrame

from arqueo.plans.clients.jobs import Registry
from arqueo.plans.deliveries.intake import DeliveryLoader
from arqueo.plans.deliveries.merge import apply_deliveries
from arqueo.plans.ledger.jobs import Ledger
from arqueo.sources.text_files import number_lines, with_read_order
from arqueo.streaming.subscriber import BatchSubscriber


class LedgerStream(BatchSubscriber):
    """Settles a stream of requests that arrive in request order."""

    name = "libro_mayor"

    def __init__(self, ledger: Ledger):
        super().__init__(ledger.warehouse)
        self.ledger = ledger

    def store(self, batch_df: DataFrame, batch_number: int) -> None:
        self.ledger.post(batch_df)


class ClientChangeStream(BatchSubscriber):
    """Merges a stream of client changes that may arrive out of order."""

    name = "cambios_de_clientes"

    def __init__(self, registry: Registry):
        super().__init__(registry.warehouse)
        self.registry = registry

    def store(self, batch_df: DataFrame, batch_number: int) -> None:
        self.registry.merge_changes(batch_df)


class DeliveryStream(BatchSubscriber):
    """Ingests files from a ``scan_lines`` stream of ``folder`` and updates the detail and summary tables."""

    name = "entregas"

    def __init__(self, loader: DeliveryLoader, folder: str):
        super().__init__(loader.warehouse)
        self.intake = loader
        self.folder = folder

    def materialise(self, batch_df: DataFrame) -> DataFrame:
        return super().materialise(with_read_order(batch_df))

    def store(self, batch_df: DataFrame, batch_number: int) -> None:
        self.intake.ingest(number_lines(batch_df, self.folder))
        apply_deliveries(self.warehouse)
