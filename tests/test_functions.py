"""Tests for scalar parsing and formatting functions."""

import csv
import sys
import unicodedata
from collections.abc import Callable
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import col, split

from arqueo.functions.csv_line import split_fields
from arqueo.functions.dates import parse_date
from arqueo.functions.numbers import (
    MONEY,
    extract_amount_literal,
    mean_amount,
    parse_integer,
    format_pesos,
    plain_notation,
    to_decimal,
)
from arqueo.functions.rut import clean_rut, is_valid_rut
from arqueo.functions.text import equals_normalized, is_blank, normalised, truncate_text
from arqueo.plans.messages.topics import EVENTS
from arqueo.sources.tables import MESSAGES
from tests.compare import assert_same_records, collect_records


def assert_maps(
    spark: SparkSession, transform: Callable[[Column], Column], cases: dict
) -> None:
    input_df = spark.createDataFrame([(text,) for text in cases], "text string")
    assert dict(input_df.select("text", transform(col("text"))).collect()) == cases


def test_parse_date_is_day_first_and_rejects_invalid_dates(spark):
    valid = {
        "2024-06-30": date(2024, 6, 30),
        "2024/10/15": date(2024, 10, 15),
        "03-04-2024": date(2024, 4, 3),
        "\t29/02/2024 ": date(2024, 2, 29),
        "\x002024/02/29\x1f\n": date(2024, 2, 29),
    }
    invalid = [
        None,
        "",
        "2024-13-01",
        "2024-02-30",
        "07/25/2025",
        "2024-6-3",
        "2024-06/30",
        "0000-01-01",
        "2024",
    ]
    invalid += [
        "2024-06-30x",
        "2024-06-30T10:00",
        "２０２４-06-30",
        "20240-06-30",
        "+024-06-30",
        "2024-06- 3",
    ]
    assert_maps(spark, parse_date, valid | dict.fromkeys(invalid))


def test_parse_integer_accepts_only_ascii_digits_in_int32_range(spark):
    valid = {
        "+7": 7,
        "007": 7,
        "\x00 -12\t": -12,
        "2147483647": 2**31 - 1,
        "-2147483648": -(2**31),
    }
    invalid = [
        None,
        "",
        "7.0",
        "7.",
        "1 2",
        "2147483648",
        "1e3",
        "٣",
        "+",
        "7\x7f",
        " 7",
    ]
    assert_maps(spark, parse_integer, valid | dict.fromkeys(invalid))


def test_amounts_round_half_away_from_zero(spark):
    valid = {
        "1 500": "1500",
        ".5": "0.5",
        "340.": "340",
        "2e3": "2000",
        "-2.345": "-2.35",
        "0.005": "0.01",
    }
    valid |= {
        "\t+1E-2 ": "0.01",
        "1e-999999999": "0",
        "0e999999999": "0",
        "0" * 60 + "1": "1",
        "1." + "4" * 60: "1.44",
    }
    valid |= {
        f"5{'0' * 1000}e-1000": "5",
        f"0.{'0' * 2000}25E2001": "2.5",
        f"1e-{'9' * 400}": "0",
    }
    invalid = [
        None,
        "",
        "1,5",
        "5d",
        "NaN",
        "-",
        ".",
        "1e",
        "1e16",
        "1e999999999",
        "9999999999999999.995",
        "1\t2",
        "٣",
    ]
    cases = {text: Decimal(value) for text, value in valid.items()} | dict.fromkeys(
        invalid
    )
    assert_maps(
        spark, lambda text: to_decimal(extract_amount_literal(text), MONEY), cases
    )


def test_plain_notation_preserves_decimal_scale(spark):
    literals = [
        "-3e2",
        "-1200.50",
        "-1.50e1",
        "-.5",
        "-340.",
        "-007",
        "-0.001",
        "-12e-4",
        "-1.2345E+2",
        "-1e-1000",
    ]
    assert_maps(
        spark, plain_notation, {text: f"{Decimal(text):f}" for text in literals}
    )


def test_mean_amount_avoids_double_rounding(spark):
    cases = {
        "0.01/2": "0.01",
        "-0.01/2": "-0.01",
        "0.04/3": "0.01",
        "49999999.99/10000000000": "0.00",
    }
    amount, count = (
        split("text", "/")[index].cast(data_type)
        for index, data_type in enumerate([MONEY, "bigint"])
    )
    assert_maps(
        spark,
        lambda _: mean_amount(amount, count),
        {text: Decimal(mean) for text, mean in cases.items()},
    )


def test_format_pesos_rounds_half_to_even(spark):
    cases = {
        "1234567.89": "$1.234.568",
        "2.50": "$2",
        "3.50": "$4",
        "-2500": "$-2.500",
        "-0.40": "$0",
        None: None,
    }
    cases["9999999999999999.49"] = "$9.999.999.999.999.999"
    assert_maps(spark, lambda text: format_pesos(text.cast(MONEY)), cases)


def test_normalisation_matches_unicodedata_for_all_decomposable_characters(spark):
    def normalise_in_python(text: str) -> str:
        decomposed = unicodedata.normalize("NFD", text.lower())
        return "".join(
            char
            for char in decomposed
            if not unicodedata.category(char).startswith("M")
        )

    jvm_supported_chars = (
        c
        for c in map(chr, range(sys.maxunicode + 1))
        if unicodedata.ucd_3_2_0.category(c) != "Cn"
    )
    decomposable_chars = [
        c for c in jvm_supported_chars if unicodedata.normalize("NFD", c) != c
    ]
    cases = {f"a{c}b": normalise_in_python(f"a{c}b") for c in decomposable_chars}
    assert_maps(
        spark,
        normalised,
        cases | {" DEPÓSITO\t": "deposito", "depósito": "deposito", None: None},
    )


def test_is_blank_matches_only_null_empty_or_padding(spark):
    blank = [None, "", " \t\x00"]
    non_blank = ["!", " a", "\x7f", "\u00a0", "😀"]
    assert_maps(
        spark, is_blank, dict.fromkeys(blank, True) | dict.fromkeys(non_blank, False)
    )


def test_equals_normalized_ignores_case_and_accents(spark):
    matching = [
        "unknown",
        "\tUNKNÓWN ",
        "u\u0301ñknown",
        "\u0301unknown",
        "un\u212anown",
    ]
    non_matching = ["", "unknowns", "un known", "unknown \u0301"]
    assert_maps(
        spark,
        lambda text: equals_normalized(text, "unknown"),
        dict.fromkeys(matching, True) | dict.fromkeys(non_matching, False),
    )


def test_truncate_text_counts_code_points(spark):
    assert_maps(
        spark,
        lambda text: truncate_text(text, 3),
        {"abc": "abc", "abcd": "ab…", "😀😀😀": "😀😀😀", None: None},
    )


def test_validates_rut_format_and_check_digit(spark):
    # Test values for check digit validation, not real client tax IDs.
    valid = [
        "12345678-5",
        "11111111-1",
        "9876543-3",
        "12.345.678-5",
        "16789012-1",
        "10000013-k",
    ]
    invalid = [
        "12345678-4",
        "15234567-8",
        "123-4",
        "abcdefgh-1",
        "12345678",
        "12345678-5\n",
        "",
        None,
    ]
    cases = dict.fromkeys(valid, True) | dict.fromkeys(invalid, False)
    assert_maps(spark, lambda text: is_valid_rut(clean_rut(text)), cases)


def test_split_fields_parses_valid_csv_and_rejects_malformed_quoting(spark):
    well_formed = [
        "a,b",
        ",,",
        '"a,b",c',
        '"say ""hi""",',
        '"",""""',
        "#a,\\",
        ' a ,"b"',
        '"' + '""x' * 20_000 + '",z',
    ]
    malformed = ['"a,b', 'a"b,c', '"a"b,c', ' "a",b', '"a" ,b', '"""']
    cases = {line: next(csv.reader([line])) for line in well_formed} | dict.fromkeys(
        malformed
    )
    assert_maps(spark, split_fields, cases)


@pytest.mark.parametrize(
    ("status", "bodies"),
    [
        (
            "EVENT",
            [
                '{"eventoId":""}',
                ' {"x":{"monto":"a"}, "eventoId" : "\\u00f3", "monto": 1.5e3, "tipo": null}\n',
                '{"eventoId":"a","cuentaId":-9223372036854775808,"ocurridoEn":"2026-01-01T00:00:00.123456789"}',
            ],
        ),
        (
            "NO_ID",
            ["{}", '{"eventoId":null}', '{"EVENTOID":"a"}', '{"x":{"eventoId":"a"}}'],
        ),
        (
            "UNREADABLE",
            [
                None,
                "",
                "null",
                "[]",
                '[{"eventoId":"a"}]',
                '{"eventoId":"a"} x',
                "{},{}",
                "{'eventoId':'a'}",
            ],
        ),
        (
            "UNREADABLE",
            [
                f'{{"eventoId":"a",{field}}}'
                for field in (
                    *(
                        '"tipo":5',
                        '"canal":{}',
                        '"referencia":true',
                        '"monto":"1"',
                        '"monto":1e16',
                        '"monto":[1]',
                    ),
                    *(
                        '"cuentaId":"1"',
                        '"cuentaId":1.5',
                        '"cuentaId":9223372036854775808',
                        '"ocurridoEn":5',
                    ),
                    *(
                        '"ocurridoEn":"2026-01-01"',
                        '"ocurridoEn":"2026-02-30T00:00:00"',
                    ),
                    '"ocurridoEn":"2026-01-01T00:00:00Z"',
                )
            ],
        ),
    ],
)
def test_message_decoding_enforces_schema(spark, status, bodies):
    messages_df = spark.createDataFrame(
        [(0, None, EVENTS.name, EVENTS.header, body) for body in bodies], MESSAGES.ddl
    )
    assert dict(
        EVENTS.inspect(messages_df).select("cuerpo", "status").collect()
    ) == dict.fromkeys(bodies, status)


@pytest.mark.parametrize("duplicate_keys", ["false", "true"])
def test_message_decoding_ignores_extra_fields_and_preserves_amount_precision(
    spark, duplicate_keys
):
    session = spark.newSession()
    session.conf.set("spark.sql.variant.allowDuplicateKeys", duplicate_keys)
    extra_fields = [
        '"x":{"k":1,"k":2}',
        '"x":1,"x":2',
        f'"x":{"7" * 1200}',
        '"x":{"monto":1,"monto":2}',
        '"x":"\\"1"',
    ]
    amounts = dict.fromkeys(extra_fields) | {
        '"monto":1.23456789012345678e15': Decimal("1234567890123456.78")
    }
    expected = {
        f'{{"eventoId":"a",{field}}}': ("EVENT", amount)
        for field, amount in amounts.items()
    }
    invalid_fields = [
        '"monto":[0,"5"]',
        '"tipo":{"k":1,"k":2}',
        '"x":01',
        '"x":1.',
        '"x":-',
        '"x":[1,]',
        '"x":NaN',
    ]
    invalid_fields.append('"x":1}],"values":[{"eventoId":"b"')
    rows = [
        (0, None, EVENTS.name, EVENTS.header, f'{{"eventoId":"a",{field}}}')
        for field in (*amounts, *invalid_fields)
    ]
    decoded_rows = EVENTS.inspect(session.createDataFrame(rows, MESSAGES.ddl)).collect()
    assert {
        row.cuerpo: (row.status, row.monto)
        for row in decoded_rows
        if row.status != "UNREADABLE"
    } == expected


def test_compact_json_decoding_matches_full_parser(spark):
    defaults = dict.fromkeys(("eventoId", "tipo"), '"a"') | dict.fromkeys(
        ("cuentaId", "monto", "saldoResultante"), "5"
    )
    defaults |= dict.fromkeys(("referencia", "canal"), '"a"') | {
        "ocurridoEn": '"2026-01-01T00:00"'
    }
    literals = [
        '""',
        '"a:b,}"',
        '"ó"',
        '"\\""',
        '"\t"',
        "null",
        "-0",
        "-1.5",
        "1.005",
        "01",
        "1.",
        "1e2",
    ]
    literals += ["9" * digits for digits in (16, 17, 18, 19)]
    literals += [
        '"2026-02-30T00:00"',
        '"2026-01-01T24:00"',
        '"0000-01-01T00:00"',
        '"2026-09-06T00:30:00.1234567"',
    ]
    bodies = [
        "{"
        + ",".join(
            f'"{name}":{value}' for name, value in (defaults | {field: literal}).items()
        )
        + "}"
        for field in defaults
        for literal in literals
    ]

    def decode_with_prefix(prefix: str) -> list[dict]:
        rows = [
            (index, None, EVENTS.name, EVENTS.header, prefix + body)
            for index, body in enumerate(bodies)
        ]
        decoded_df = EVENTS.inspect(spark.createDataFrame(rows, MESSAGES.ddl)).drop(
            "cuerpo"
        )
        return collect_records(
            decoded_df.withColumn("ocurrido_en", col("ocurrido_en").cast("string"))
        )

    assert_same_records(decode_with_prefix(""), decode_with_prefix(" "))
