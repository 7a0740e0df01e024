"""Strict parsing of integers and amounts, and exact money arithmetic."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    call_function,
    coalesce,
    concat,
    expr,
    format_number,
    greatest,
    length,
    lit,
    overlay,
    regexp_extract,
    regexp_like,
    regexp_replace,
    repeat,
    replace,
    reverse,
    trim,
    when,
)

from arqueo.functions.text import PADDING_PATTERN

MONEY = "decimal(18,2)"
TOTAL = "decimal(28,2)"

_INTEGER = rf"^{PADDING_PATTERN}[+-]?\d++{PADDING_PATTERN}\z"
_AMOUNT = rf"^{PADDING_PATTERN}([+-]?(?:\d++(?:\.\d*+)?|\.\d++)(?:[eE][+-]?\d++)?){PADDING_PATTERN}\z"
# Exceeds the maximum scale of any decimal type.
_EXPONENT_MARGIN = 40
# Matches plain notation, zero with an exponent, or an exponent below -999,999 (megabytes of zeros if expanded).
_DIRECT_CAST_PATTERN = (
    r"^-?[1-9]\d*+(?:\.\d++)?\z|^[+-]?(?:[0.]++[eE]|[\d.]++[eE]-0*+\d{7})"
)


def parse_integer(text: Column | str) -> Column:
    """Parse optionally signed ASCII digits as a 32-bit integer. Anything else, including ``7.0``, returns null."""
    return when(regexp_like(text, lit(_INTEGER)), trim(text).try_cast("int"))


def extract_amount_literal(text: Column | str) -> Column:
    """Return the numeric literal without padding or inner spaces, or an empty string if it is not a number."""
    return regexp_extract(replace(text, lit(" ")), _AMOUNT, 1)


def to_decimal(literal: Column, decimal_type: str) -> Column:
    """Cast an ``extract_amount_literal`` result to ``decimal_type``, rounding half away from zero.

    Returns null on overflow. Casting expands the exponent first, so scientific-notation values
    that must round to zero are short-circuited: those with a zero mantissa, and those whose
    exponent shifts every digit beyond the maximum scale.
    """
    exponent = regexp_replace(literal, "^[^eE]*+.", "").try_cast("double")
    is_negligible = ~literal.rlike("^[^eE]*[1-9]") | (
        exponent + length(literal) < -_EXPONENT_MARGIN
    )
    rounds_to_zero = (literal.contains("e") | literal.contains("E")) & is_negligible
    return when(rounds_to_zero, "0").when(literal != "", literal).try_cast(decimal_type)


def sign_before_rounding(literal: Column, rounded: Column) -> Column:
    """Return the sign of the unrounded amount: ``-0.001`` is negative although it rounds to zero."""
    is_zero = (rounded == 0) & ~literal.rlike("^[^eE]*[1-9]")
    return when(is_zero, 0).when(literal.startswith("-"), -1).otherwise(1)


def plain_notation(literal: Column) -> Column:
    """Convert an ``extract_amount_literal`` result to plain notation, preserving its precision.

    For example, ``-1.50e1`` becomes ``-15.0``. Literals that would need a million zeros are left
    unchanged. Subexpressions are referenced as few times as possible, because codegen repeats
    each reference and the JVM does not JIT-compile methods larger than 8000 bytes.
    """
    exponent = regexp_replace(literal, r"^[^eE]*+[eE]?([+-]?)", r"$1\0").try_cast("int")
    scale = length(regexp_extract(literal, r"\.(\d*)", 1)) - exponent
    zero = lit("0")
    digits = concat(
        repeat(zero, scale + 1),
        regexp_replace(literal, r"[eE].*|\D", ""),
        repeat(zero, -scale),
    )
    unsigned = reverse(
        overlay(reverse(digits), lit("."), greatest(scale + 1, lit(1)), 0)
    )
    signed = concat(
        when(literal.startswith("-"), "-").otherwise(""),
        regexp_replace(unsigned, r"^0+\B|\.$", ""),
    )
    return when(literal.rlike(_DIRECT_CAST_PATTERN), literal).otherwise(signed)


def null_to_zero(amount: Column | str) -> Column:
    """Replace a null amount with zero."""
    return coalesce(amount, lit(0))


def total(amount: Column | str) -> Column:
    """Sum the amounts as a ``TOTAL`` aggregate, returning zero for empty input."""
    return null_to_zero(F.sum(amount)).cast(TOTAL)


def to_cents(amount: Column) -> Column:
    """Convert a ``MONEY`` amount to integer cents."""
    return (amount * 100).cast("bigint")


def from_cents(cents: Column) -> Column:
    """Convert integer cents to a ``TOTAL`` amount."""
    return (cents.cast("decimal(28,0)") * expr("0.01")).cast(TOTAL)


def mean_amount(amount_sum: Column, count: Column) -> Column:
    """Compute ``amount_sum / count``, rounded half away from zero to cents.

    Uses integer division to avoid the double rounding that decimal division would introduce.
    """
    cents = call_function("div", F.abs(amount_sum) * 200 + count, count * 2)
    return from_cents(when(amount_sum < 0, -cents).otherwise(cents)).cast(MONEY)


def format_pesos(amount: Column | str) -> Column:
    """Format as whole pesos with half-even rounding and dots as thousands separators: ``$1.234.568``."""
    return concat(
        lit("$"), replace(format_number(bround(amount, 0), 0), lit(","), lit("."))
    )
