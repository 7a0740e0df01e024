"""Ledger jobs and reports over the tables in a data directory. Jobs write to a new warehouse."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from arqueo.functions.numbers import MONEY, TOTAL, null_to_zero
from arqueo.plans.clients.jobs import Registry
from arqueo.plans.ledger import reports
from arqueo.plans.ledger.contested import find_key_conflicts
from arqueo.plans.ledger.vocabulary import (
    ACCOUNT_CHANGES,
    ALL_OPERATIONS,
    APPLIED,
    OPENING,
    PAYMENT_OPERATIONS,
    WITHDRAWAL,
    effective_status,
)
from arqueo.sources.tables import (
    CLIENT_REQUESTS,
    PAYMENTS,
    REQUESTS,
    STORED_ACCOUNTS,
    WITHDRAWALS,
)
from arqueo.sources.warehouse import Warehouse
