"""Parsing of the ATM audit log into typed rows, and aggregation of terminal activity."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    get,
    lit,
    split,
    substr,
    when,
)

from arqueo.functions.numbers import MONEY, total
from arqueo.operators.projection import evaluate_once
from arqueo.operators.ranking import first_per_key

ENQUIRY = "CONSULTA_SALDO"
REQUESTED = "RETIRO_SOLICITADO"
CONFIRMED = "RETIRO_CONFIRMADO"
LOG_ORDER = ("registrado_en", "linea_id")

# Patterns for the three line formats. Each extends the previous one.
_AMOUNT = r"\d{1,16}(?:\.\d\d?)?"
_TERMINAL_AND_ACCOUNT = r" terminal=[^ ]++ cuenta=\d{1,18}"
_WITHDRAWAL = rf"{_TERMINAL_AND_ACCOUNT} monto={_AMOUNT} referencia=[^ ]++"
_RECEIPT = rf"{_WITHDRAWAL} saldo={_AMOUNT} duplicado=(?:true|false)"
_WELL_FORMED = rf"^(?:{ENQUIRY}{_TERMINAL_AND_ACCOUNT}|{REQUESTED}{_WITHDRAWAL}|{CONFIRMED}{_RECEIPT})\z"


def parse_log(raw_log: DataFrame) -> DataFrame:
    """Add each line's ``kind`` and parsed fields, all null for malformed lines. Also supports streaming input."""
    tokens = col("words")

    def extract_field(index: int, name: str) -> Column:
        return substr(get(tokens, index), lit(len(name) + 2))

    tokenized_log = evaluate_once(
        raw_log, words=when(col("texto").rlike(_WELL_FORMED), split("texto", " "))
    )
    return tokenized_log.select(
        *raw_log.columns,
        get(tokens, 0).alias("kind"),
        extract_field(1, "terminal").alias("terminal"),
        extract_field(2, "cuenta").cast("bigint").alias("cuenta_id"),
        extract_field(3, "monto").cast(MONEY).alias("monto"),
        extract_field(4, "referencia").alias("referencia"),
        (extract_field(6, "duplicado") == "true").alias("is_replay"),
    )


def get_well_formed_lines(parsed_log: DataFrame) -> DataFrame:
    """Return the deduplicated well-formed lines. Duplicates are exact copies, so ``distinct`` is sufficient."""
    return parsed_log.filter("kind IS NOT NULL").drop("texto").distinct()


def get_cash_payouts(parsed_log: DataFrame) -> DataFrame:
    """Return the earliest confirmation for each reference, which is when the cash was dispensed."""
    return first_per_key(
        parsed_log.filter(col("kind") == CONFIRMED).drop("texto"),
        ["referencia"],
        LOG_ORDER,
    )


def aggregate_terminal_days(parsed_log: DataFrame) -> DataFrame:
    """Aggregate activity counts and cash dispensed per terminal and day."""
    day = col("registrado_en").cast("date").alias("fecha")
    kind = col("kind")
    activity = (
        get_well_formed_lines(parsed_log)
        .groupBy("terminal", day)
        .agg(
            count_if(kind == ENQUIRY).alias("enquiries"),
            count_if(kind == REQUESTED).alias("requests"),
            count_if(kind == CONFIRMED).alias("confirmations"),
            count_if("is_replay").alias("replays"),
            count_distinct("cuenta_id").alias("accounts"),
        )
    )
    cash_totals = (
        get_cash_payouts(parsed_log)
        .groupBy("terminal", day)
        .agg(total("monto").alias("cash_paid"))
    )
    return activity.join(cash_totals, ["terminal", "fecha"], "left").fillna(
        0, "cash_paid"
    )
