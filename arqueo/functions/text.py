"""String helpers for trimming, accent folding and building messages."""

import sys
import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    coalesce,
    concat,
    concat_ws,
    format_string,
    left,
    length,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_like,
    regexp_replace,
    split,
    substring,
    transform,
    translate,
    when,
)

# Padding is any character up to U+0020; Spark's built-in ``trim`` does not remove tabs.
PADDING_PATTERN = r"[\x00-\x20]*+"
_PADDING = "".join(map(chr, range(0x21)))

# Hangul syllables decompose algorithmically: 19 leading consonants, 21 vowels, 28 finals (including none).
_HANGUL_SYLLABLES = r"[\uAC00-\uD7A3]"
_FIRST_SYLLABLE = 0xAC00
_FIRST_LEAD = 0x1100
_FIRST_VOWEL = 0x1161
_NO_ENDING = 0x11A7
_VOWELS, _ENDINGS = 21, 28


def trim_padding(text: Column | str) -> Column:
    """Strip leading and trailing spaces and control characters."""
    return btrim(text, lit(_PADDING))


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def is_blank(text: Column | str) -> Column:
    """Check whether the text is null or empty after trimming. Never returns null.

    Most values short-circuit on their first byte.
    """
    return (null_to_empty(text) < "!") & (trim_padding(null_to_empty(text)) == "")


def normalize_text(text: Column | str) -> Column:
    """Trim, lowercase and strip accents from the text for use as a lookup key."""
    accented, unaccented = _build_accent_table()
    lowered = lower(trim_padding(text))
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lowered).otherwise(
        regexp_replace(translate(lowered, accented, unaccented), r"\p{M}", "")
    )


def equals_normalized(text: Column | str, word: str) -> Column:
    """Check whether ``normalize_text(text)`` equals ``word``, which must consist of unaccented letters.

    Uses a regex to avoid the cost of normalizing every value.
    """
    accented, unaccented = _build_accent_table()
    char_classes = (
        letter
        + "".join(char for char, base in zip(accented, unaccented) if base == letter)
        for letter in word
    )
    pattern = "".join(rf"[{char_class}]\p{{M}}*" for char_class in char_classes)
    return regexp_like(
        text, lit(rf"(?iu)^{PADDING_PATTERN}\p{{M}}*{pattern}{PADDING_PATTERN}\z")
    )


def normalised(text: Column | str) -> Column:
    """Return the canonical decomposition (NFD) of the trimmed, lowercased text, without combining marks.

    Extends ``normalize_text`` with Hangul decomposition, which needs a lambda and so falls outside
    whole-stage code generation. Apply it to distinct values after grouping.
    """
    normalized = normalize_text(text)
    decomposed = array_join(transform(split(normalized, ""), _decompose_hangul), "")
    return when(regexp_like(text, lit(_HANGUL_SYLLABLES)), decomposed).otherwise(
        normalized
    )


def truncate_text(text: Column | str, max_length: int) -> Column:
    """Limit the text to ``max_length`` characters, including a trailing ellipsis if truncated."""
    return when(
        length(text) > max_length, concat(substring(text, 1, max_length - 1), lit("…"))
    ).otherwise(substring(text, 1, max_length))


def concat_parts(*parts: Column | str) -> Column:
    """Concatenate string literals and columns, returning null if any column is null."""
    return concat(
        *(lit(part) if isinstance(part, str) else part.cast("string") for part in parts)
    )


def concat_notes(*notes: Column) -> Column:
    """Join the non-null notes with semicolons, or return null if there are none."""
    return nullif(concat_ws("; ", *notes), lit(""))


@cache
def _build_accent_table() -> tuple[str, str]:
    """Return two aligned strings: the characters that decompose into one base plus marks, and their bases."""
    base_by_char = {}
    for character in filter(
        unicodedata.decomposition, map(chr, range(sys.maxunicode + 1))
    ):
        decomposed = unicodedata.normalize("NFD", character)
        base = "".join(
            part
            for part in decomposed
            if not unicodedata.category(part).startswith("M")
        )
        if len(base) == 1 and base != character and character == character.lower():
            base_by_char[character] = base
    return "".join(base_by_char), "".join(base_by_char.values())


def _decompose_hangul(character: Column) -> Column:
    index = F.ascii(character) - _FIRST_SYLLABLE
    lead = _FIRST_LEAD + (index / (_VOWELS * _ENDINGS)).cast("int")
    vowel = _FIRST_VOWEL + (index / _ENDINGS).cast("int") % _VOWELS
    final_index = index % _ENDINGS
    jamo = format_string("%c%c%c", lead, vowel, _NO_ENDING + final_index)
    return when(
        character.rlike(_HANGUL_SYLLABLES),
        left(jamo, when(final_index == 0, 2).otherwise(3)),
    ).otherwise(character)
