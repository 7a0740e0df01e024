"""Validation of Chilean tax numbers (RUT): seven or eight digits, a hyphen and a modulo-11 check digit."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    lpad,
    substring,
    substring_index,
    translate,
    upper,
    when,
)

# Digit weights, from right to left.
_WEIGHTS = (2, 3, 4, 5, 6, 7, 2, 3)
# The check digit for each remainder of the weighted sum, from 0 to 10.
_CHECK_DIGITS = "0K987654321"


def clean_rut(text: Column | str) -> Column:
    """Remove dots and spaces from a RUT and convert it to uppercase."""
    return upper(translate(text, ". ", ""))


def expected_check_digit(rut: Column) -> Column:
    """Compute the check digit for a cleaned RUT, or return null if it is malformed."""
    digits = lpad(substring_index(rut, "-", 1), len(_WEIGHTS), "0")
    weighted_sum = sum(
        substring(digits, -pos, 1).try_cast("int") * weight
        for pos, weight in enumerate(_WEIGHTS, 1)
    )
    return when(
        rut.rlike(r"^\d{7,8}-[\dK]\z"),
        substring(lit(_CHECK_DIGITS), weighted_sum % 11 + 1, 1),
    )


def is_valid_rut(rut: Column) -> Column:
    """Check whether a cleaned RUT is well formed and has the correct check digit. Never returns null."""
    return coalesce(rut.endswith(expected_check_digit(rut)), lit(False))
