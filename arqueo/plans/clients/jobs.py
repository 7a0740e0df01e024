"""The warehouse job that maintains the client registry.

As in the ledger, outcomes are written first and the registry is derived from them. If a run is
interrupted between the two writes, the next call completes it and no request is applied twice.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from arqueo.plans.clients.changes import change_outcomes, apply_client_changes
from arqueo.plans.clients.registration import build_new_clients, registration_outcomes
from arqueo.plans.clients.tables import CLIENT_OUTCOMES, STORED_CLIENTS
from arqueo.plans.ledger.vocabulary import APPLIED
from arqueo.sources.scratch import scratch_scope
from arqueo.sources.warehouse import Audit, Warehouse, require_unique


class Registry:
    """Registers and updates clients in a warehouse."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse

    def start_with(self, clients: DataFrame) -> "Registry":
        """Seed the registry with initial clients, unless it is already populated."""
        self.warehouse.seed(STORED_CLIENTS, clients)
        return self

    def register(self, requests: DataFrame) -> None:
        """Apply the registrations in ``requests``. Duplicate requests are processed only once."""

        def require_unique_rut(outcomes: DataFrame) -> None:
            require_unique(build_new_clients(outcomes), self.clients(), "rut")

        self._apply(requests, registration_outcomes, require_unique_rut)

    def merge_changes(self, requests: DataFrame) -> None:
        """Apply the profile and status changes in ``requests``, which may arrive out of order."""
        self._apply(requests, change_outcomes)

    def clients(self) -> DataFrame:
        return self.warehouse.read(STORED_CLIENTS)

    def outcomes(self) -> DataFrame:
        """Return every processed request with its result code."""
        return self.warehouse.read(CLIENT_OUTCOMES)

    def refusals(self) -> DataFrame:
        """Return the rejected requests with their result codes."""
        return self.outcomes().filter(col("resultado") != APPLIED)

    def _apply(
        self,
        requests: DataFrame,
        compute_outcomes: Callable[[DataFrame, DataFrame], DataFrame],
        audit: Audit | None = None,
    ) -> None:
        unfinished_batch_id = self.warehouse.unfinished_batch(
            CLIENT_OUTCOMES, STORED_CLIENTS
        )
        if unfinished_batch_id is not None:
            self._complete(unfinished_batch_id)
        new_requests = self.warehouse.unrecorded(
            CLIENT_OUTCOMES, requests, "solicitud_id"
        )
        batch_id = self.warehouse.new_batch()
        with scratch_scope():
            self.warehouse.add(
                CLIENT_OUTCOMES,
                compute_outcomes(new_requests, self.clients()),
                batch_id,
                audit,
            )
        self._complete(batch_id)

    def _complete(self, batch_id: int) -> None:
        outcomes = self.warehouse.read_batch(CLIENT_OUTCOMES, batch_id)
        updated_clients = apply_client_changes(
            outcomes, self.warehouse.read(STORED_CLIENTS, before=batch_id)
        )
        self.warehouse.add(
            STORED_CLIENTS,
            updated_clients.unionByName(
                build_new_clients(outcomes), allowMissingColumns=True
            ),
            batch_id,
        )
