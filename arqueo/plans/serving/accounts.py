"""Serving views for accounts and clients."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    greatest,
    least,
    lit,
    lower,
    sort_array,
    struct,
    when,
)

from arqueo.functions.numbers import MONEY, TOTAL, null_to_zero
from arqueo.functions.text import trim_padding
from arqueo.operators.paging import PAGE_SIZE, page_columns, build_page_documents
from arqueo.operators.running import group_size, row_number, with_running_measures
from arqueo.plans.ledger.vocabulary import (
    ACTIVE,
    DEBT_TYPES,
    SAVINGS_TYPES,
    effective_status,
)
from arqueo.settings import FIRST_ONLINE_ACCOUNT, CashLimits


def get_account_details(accounts: DataFrame) -> DataFrame:
    """Return each account with its effective status, balance, and migrated and active flags."""
    return accounts.select(
        "cuenta_id",
        col("nombre").alias("titular"),
        "tipo",
        effective_status().alias("estado"),
        null_to_zero("saldo_final").alias("saldo"),
        (col("cuenta_id") < FIRST_ONLINE_ACCOUNT).alias("migrada"),
        (effective_status() == ACTIVE).alias("operativa"),
    )


def paginate_accounts(accounts: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Paginate the output of ``get_account_details``, ordered by account ID."""
    details = get_account_details(accounts)
    numbered = with_running_measures(
        details, [], ["cuenta_id"], place=row_number(), count=group_size()
    )
    return numbered.withColumns(
        page_columns(col("place"), col("count"), page_size)
    ).select(
        "cuenta_id",
        "pagina",
        "position",
        *details.columns[1:],
        "total_elementos",
        "total_paginas",
        "ultima",
    )


def max_withdrawable(balance: Column, cash_limits: CashLimits) -> Column:
    """Return the maximum ATM withdrawal for a balance, rounded down to a multiple of the banknote denomination."""
    clamped_balance = greatest(least(balance, lit(cash_limits.maximum)), lit(0))
    return (clamped_balance - clamped_balance % cash_limits.denomination).cast(MONEY)


def compute_available_cash(
    accounts: DataFrame, cash_limits: CashLimits = CashLimits()
) -> DataFrame:
    """Return each account's balance and current maximum ATM withdrawal."""
    balance = null_to_zero("saldo_final")
    return accounts.select(
        "cuenta_id",
        balance.alias("saldo_disponible"),
        max_withdrawable(balance, cash_limits).alias("maximo_retirable"),
        lit(cash_limits.denomination).cast(MONEY).alias("denominacion"),
    )


def paginate_holdings(accounts: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Paginate each client's accounts by account ID, with one row per page to keep row size bounded."""
    holdings = accounts.filter("cliente_id IS NOT NULL").select(
        "cliente_id", "cuenta_id", _holding_struct().alias("holding")
    )
    return build_page_documents(
        holdings, ["cliente_id"], ["cuenta_id"], col("holding"), page_size
    )


def build_client_positions(clients: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return each client with all their accounts sorted by ID, and their total savings and debt.

    A client's accounts are collected into one array, which must fit in a single task's memory.
    ``paginate_holdings`` has no such limit.
    """
    balance = null_to_zero("saldo_final")
    account_type = col("tipo")
    client_holdings = (
        accounts.filter("cliente_id IS NOT NULL")
        .groupBy("cliente_id")
        .agg(
            sort_array(collect_list(_holding_struct())).alias("accounts"),
            count_if(effective_status() == ACTIVE).alias("active_accounts"),
            F.sum(when(account_type.isin(*SAVINGS_TYPES), balance)).alias("savings"),
            F.sum(when(account_type.isin(*DEBT_TYPES), balance)).alias("debt"),
        )
    )
    return clients.join(client_holdings, "cliente_id", "left").select(
        "cliente_id",
        "rut",
        "segmento",
        coalesce("accounts", array()).alias("accounts"),
        null_to_zero("active_accounts").alias("active_accounts"),
        *(null_to_zero(name).cast(TOTAL).alias(name) for name in ("savings", "debt")),
    )


def name_contains(search_term: str) -> Column:
    """Match client names that contain the trimmed search term. Matching is case-insensitive, with no wildcards."""
    return lower("nombre").contains(lower(trim_padding(lit(search_term))))


def search_clients(clients: DataFrame, search_terms: Sequence[str]) -> DataFrame:
    """Return the clients whose name contains each search term, ranked by name. Searches are numbered from 1."""
    match_exprs = (
        when(name_contains(term), search_no)
        for search_no, term in enumerate(search_terms, 1)
    )
    candidates = clients.select(
        explode(array(*match_exprs)).alias("search_no"), "cliente_id", "nombre", "rut"
    )
    matches = candidates.filter("search_no IS NOT NULL")
    numbered = with_running_measures(
        matches, ["search_no"], ["nombre", "cliente_id"], position=row_number()
    )
    return numbered.select("search_no", "cliente_id", "position", "nombre", "rut")


def _holding_struct() -> Column:
    return struct(
        "cuenta_id",
        "tipo",
        effective_status().alias("estado"),
        null_to_zero("saldo_final").alias("saldo"),
    )
