"""Test parsing and cleaning functions against hand-written cases and Python reference results on random input."""

import random
from datetime import date

import pytest
from pyspark.sql.functions import struct

from tests import brute_force
from tidyward.functions import dates, numbers, phones, text
from tidyward.functions.names import deduplicate_names

# Synthetic fragments used to generate deliberately malformed numbers, labels, dates and phone numbers.
NUMBER_FRAGMENTS = [
    *"0000179..eE+- $~,d\t\n\xa0٣",
    "aprox",
    " APROX",
    "inf",
    "000000000",
    "922337203685477580",
]
LABEL_FRAGMENTS = [*"aBzÉéñÑü  -'(.2_$\\\t\n\x00\x07\x1c\x85\x9d\xa0́ ³中"]
DATE_FRAGMENTS = [
    "2024",
    "1900",
    "0000",
    "0001",
    "1582",
    "24",
    "02",
    "2",
    "10",
    "13",
    "29",
    "31",
    "0",
    " 7",
    "7\n",
]
PHONE_FRAGMENTS = ["+", "56", "012", "345", "678", "012345678", ".0", " ", "\xa0", "-"]


@pytest.fixture(scope="module")
def evaluate(table):
    def apply(column_fn, texts):
        return [
            row[0]
            for row in table("text string", [(item,) for item in texts])
            .select(column_fn("text"))
            .collect()
        ]

    return apply


def random_texts(fragments, max_fragments, count=6000):
    rng = random.Random(7)
    return [
        "".join(rng.choices(fragments, k=rng.randint(0, max_fragments)))
        for _ in range(count)
    ]


def date_like_texts():
    return [
        sep.join((a, b, c))
        for sep in "-/"
        for a in DATE_FRAGMENTS
        for b in DATE_FRAGMENTS
        for c in DATE_FRAGMENTS
    ]


@pytest.mark.parametrize(
    "reader, texts",
    [
        (numbers.plain_number, random_texts(NUMBER_FRAGMENTS, 6)),
        (numbers.amount, random_texts(NUMBER_FRAGMENTS, 6)),
        (numbers.first_number, random_texts(NUMBER_FRAGMENTS, 6)),
        (numbers.whole_number, random_texts(NUMBER_FRAGMENTS, 6, 30_000)),
        (text.strip, random_texts(LABEL_FRAGMENTS, 5)),
        (text.label, random_texts(LABEL_FRAGMENTS, 10)),
        (text.clean_label, random_texts(LABEL_FRAGMENTS, 10)),
        (text.without_controls, random_texts(LABEL_FRAGMENTS, 5)),
        (dates.mixed_date, date_like_texts()),
        (phones.phone_number, random_texts(PHONE_FRAGMENTS, 5)),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
@pytest.mark.parametrize("ansi", [True, False])
def test_parser_matches_python_reference(evaluate, set_option, reader, texts, ansi):
    set_option("spark.sql.ansi.enabled", ansi)
    expected = {item: getattr(brute_force, reader.__name__)(item) for item in texts}
    assert dict(zip(texts, evaluate(reader, texts))) == expected
    assert sum(value is not None for value in expected.values()) > 20
    assert evaluate(reader, [None]) == [None]


def test_bigint_parsing_is_exact_at_any_input_length(evaluate):
    cases = {
        "9007199254740993.0": 2**53 + 1,
        "9223372036854775807.000": 2**63 - 1,
        "-9223372036854775808": -(2**63),
        "9223372036854775808": None,
        "9.223372036854775807e18": 2**63 - 1,
        "7." + "0" * 60 + "1": None,
        "0." + "9" * 19: None,
        "0" * 60 + "7": 7,
        "7" + "0" * 60 + "e-60": 7,
        "0." + "0" * 60 + "7e61": 7,
        "-0.0e99999999999999": 0,
        "1e-99999999": None,
        "1e2147483647": None,
        "12e2147483646": None,
        "1e19": None,
        "1e99999999": None,
        "1e99999999999999999999": None,
    }
    assert dict(zip(cases, evaluate(numbers.whole_number, cases))) == cases


def test_long_texts_are_parsed_without_truncation(evaluate):
    padding = " " * 200_000
    assert evaluate(numbers.amount, [f"{padding}5{padding}aprox", f"5{padding}x"]) == [
        5.0,
        None,
    ]
    assert evaluate(numbers.first_number, [f"{padding}5", "9" * 200_000]) == [5.0, None]
    assert evaluate(text.label, ["a-b " * 50_000]) == [("A-B " * 50_000).strip()]
    assert evaluate(text.clean_label, ["ab, " * 50_000 + "c"]) == [
        "Ab, " * 50_000 + "C"
    ]


def test_parses_dose_quantity_and_unit(evaluate):
    cases = {
        "2.5 ML": (2.5, "ml"),
        "0,5mg": (5.0, "mg"),
        "12 gotas": (12.0, "g"),
        "2 x 400mg/5ml": (400.0, "mg"),
        "125mcg": (None, None),
        None: (None, None),
    }
    assert evaluate(
        lambda column: struct(*numbers.quantity_and_unit(column)), cases
    ) == list(cases.values())


def test_parses_range_bounds(evaluate):
    cases = {
        "35 - 90": (35, 90),
        "-4-4": (None, 4),
        "5-": (5, None),
        "10": (10, None),
        "<150": (None, None),
    }
    assert evaluate(
        lambda column: struct(*numbers.range_bounds(column)), cases
    ) == list(cases.values())


def test_computes_age_as_of_reference_date(evaluate):
    def compute_age(column):
        return dates.age_in_years(dates.mixed_date(column), date(2026, 1, 1))

    assert evaluate(compute_age, ["2008-01-10", "1/7/2026", "never"]) == [
        18.0,
        -0.5,
        None,
    ]


def test_percent_rounds_half_to_even(table):
    df = table(
        "part bigint, whole bigint", [(1, 4000), (3, 4000), (203, 20_000), (1, 0)]
    )
    assert [
        row[0] for row in df.select(numbers.percent("part", "whole", 2)).collect()
    ] == [0.02, 0.08, 1.02, None]


def test_corrupted_variants_share_a_fingerprint(evaluate):
    # One synthetic name with every type of corruption seen in the exports.
    variants = [
        "Lab Velquén",
        "LAB VELQUÃ\x89N",
        "lab  velquén",
        "Lab\x9d Velquen\x07",
        "\xa0Lab VelquÃ©n\t",
    ]
    assert set(evaluate(text.fingerprint, variants)) == {"labvelquen"}
    assert evaluate(text.repair_encoding, ["Ñirrevo", "São 中", "Ã\x91irrevo"]) == [
        "Ñirrevo",
        "São 中",
        "Ñirrevo",
    ]


def test_deduplicate_names_resolves_case_insensitive_collisions():
    assert deduplicate_names(["a", "A", "a_2", "b"], taken=["B"]) == [
        "a",
        "A_2",
        "a_2_2",
        "b_2",
    ]


def test_case_normalization_only_affects_letters(evaluate):
    cases = {
        "grado-Ⅱ": "Grado-Ⅱ",
        "GRADO ⅱb": "Grado ⅱB",
        "ⓐ. Ⓐx .ⅳ": "ⓐ. ⒶX .ⅳ",
        "a \u0345": "A \u0345",
    }
    assert (
        evaluate(text.label, cases)
        == evaluate(text.clean_label, cases)
        == list(cases.values())
    )
