"""Compare the distributed ledger with a serial reference implementation on the same requests."""

from datetime import datetime
from decimal import Decimal

import pytest

from arqueo.plans.ledger import queries
from arqueo.plans.messages.audits import build_expected_events
from arqueo.sources.tables import ACCOUNTS, CLIENTS, PAYMENTS, REQUESTS, WITHDRAWALS
from tests.odd_bank import write_table
from tests.serial_ledger import SerialLedger

ACCOUNT_COLUMNS = (
    "cuenta_id",
    "cliente_id",
    "tipo",
    "estado",
    "saldo_final",
    "cerrada_en",
)
OUTCOME_COLUMNS = ("solicitud_id", "operacion", "resultado", "cuenta_id", "saldo")


@pytest.fixture(params=["data_dir", "odd_dir"])
def bank(request) -> str:
    return request.getfixturevalue(request.param)


def test_edge_case_data_covers_all_result_codes(odd_dir):
    assert (
        len({row["resultado"] for row in SerialLedger(odd_dir).results.values()}) == 17
    )


def make_requests_df(spark, operation: str, *rows: tuple[int, int, str | None]):
    defaults = dict(
        recibida_en=datetime(2026, 4, 1),
        operacion=operation,
        cuenta_id=1,
        glosa="bill",
        terminal="T1",
    )
    requests = [
        defaults
        | dict(solicitud_id=request_id, monto=Decimal(amount), referencia=reference)
        for request_id, amount, reference in rows
    ]
    return spark.createDataFrame(requests, REQUESTS.ddl)
