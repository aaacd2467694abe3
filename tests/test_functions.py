"""Tests for column expressions on handwritten examples and randomly generated text."""

import random
from datetime import date

import pytest
from pyspark.sql.functions import col, lit, struct, transform

from patentloom.analytics.owners import name_key
from patentloom.functions import cells, patents, text
from patentloom.functions.csv_text import (
    split_csv_fields,
    split_csv_records,
    has_unclosed_quote,
)
from patentloom.session import create_small_df
from tests.support.csv_model import read_records
from tests.support.page_model import scrub


def evaluate(spark, column_fn, inputs, input_type="string") -> list:
    input_df = create_small_df(
        spark, list(enumerate(inputs)), f"n int, value {input_type}"
    )
    return [
        value
        for _, value in sorted(input_df.select("n", column_fn(col("value"))).collect())
    ]


EXAMPLES = {
    text.strip: {" \x1c a b\r\n　": "a b", "​a": "​a", " ": "", None: None},
    text.scrub: {"a;;b\n\tc\r": "a  b  c\r"},
    text.squeeze: {" a \n b ": "a b"},
    text.words: {
        "Li-ion 9V  CELL": ["li", "ion", "v", "cell"],
        "Kelvin café": ["elvin", "caf"],
        None: [],
    },
    cells.present: {"NA": None, "": None, " NA": " NA", "none": "none", None: None},
    cells.integer_value: {
        "007": 7,
        "12.7": 12,
        "-3.9": -3,
        "1e3": 1000,
        " +5\n": 5,
        ".5": 0,
        "5.": 5,
        "999999999999999": 10**15 - 1,
        **dict.fromkeys(
            [
                "1e15",
                "12d",
                "12f",
                "0x1p3",
                "1_0",
                "inf",
                "NaN",
                "D12",
                ".",
                "",
                " 5",
                "٣",
            ]
        ),
    },
    cells.readable_count: {
        "007": 7,
        "999999999": 999_999_999,
        **dict.fromkeys(["", "1,204", "12.0", "5\n", "1234567890"]),
    },
    cells.valid_date: {
        "2004-02-29": date(2004, 2, 29),
        "0001-01-01": date(1, 1, 1),
        **dict.fromkeys(
            ["2003-02-30", "2009-6-1", "1998", "0", "0000-01-01", "2001-01-01 "]
        ),
    },
    patents.compact_citation_number: {"US 1 A †\n *": "US1A†*", "\tUS2\tB ": "US2\tB"},
    patents.citation_origin: {
        "US1A†*": "examiner",
        "US2B‡†": "third_party",
        "US3C‡": "family_to_family",
        "US4": "",
    },
    patents.document_key: {
        "US332B2*": "US332",
        "US1A": "US1",
        "USD12S†": "USD12",
        "US1A12": "US1A12",
        "USA": "USA",
        "US1b2": "US1b2",
    },
    patents.literature_title: {" *Doe † * ": "Doe †"},
    patents.parenthesised_count: {
        "Cited By ( 7 )": 7,
        "A (3) B (4)": 3,
        "(12": 12,
        "(5(6)": 5,
        "(-2147483648)": -(2**31),
        **dict.fromkeys(
            ["Cited By (1,234)", "Cited By", "()", "(2147483648)", "(1.0)"]
        ),
    },
    patents.claims_heading_count: {
        "Claims (20)": 20,
        "Claims": 0,
        "claims (3)": 0,
        "Claims (1234567890) Claims (2)": 2,
        None: 0,
    },
    patents.page_url: {
        "US1": "https://patents.example/patent/US1/en?oq=US1",
        None: None,
    },
    name_key: {
        "Acme  Co., Ltd.": "ACME",
        "Co Ltd": "CO",
        "Zinc": "ZINC",
        "Inc Works b.v.": "INC WORKS",
        "é.": "é",
        ".": "",
    },
}


@pytest.mark.parametrize("function", EXAMPLES, ids=lambda function: function.__name__)
def test_column_function_returns_expected_values(spark, function):
    assert evaluate(spark, function, EXAMPLES[function]) == list(
        EXAMPLES[function].values()
    )


def random_texts(alphabet, n: int, max_length: int, seed: int = 1) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(alphabet, k=rng.randint(0, max_length))) for _ in range(n)
    ]


def test_fold_fragments_matches_incremental_cleaning(spark):
    def clean_incrementally(fragments):
        cleaned = ""
        for fragment in fragments:
            cleaned = scrub(cleaned + fragment).strip()
        return cleaned

    fragment_lists = [
        random_texts("ab ;\n\t\r ", seed % 6, 4, seed) for seed in range(3000)
    ]
    assert evaluate(
        spark, text.fold_fragments, fragment_lists, "array<string>"
    ) == list(map(clean_incrementally, fragment_lists))


def parse_csv_texts(spark, texts, separator=","):
    def parse(content):
        separator_col = lit(separator)
        return transform(
            split_csv_records(content, separator_col),
            lambda record: struct(
                split_csv_fields(record, separator_col),
                has_unclosed_quote(record, separator_col),
            ),
        )

    return [list(map(tuple, records)) for records in evaluate(spark, parse, texts)]


@pytest.mark.parametrize("separator", ",;")
def test_csv_splitting_matches_reference_parser(spark, separator):
    texts = [None, *random_texts('a,;"""\n\r\\ ', 8000, 14)]
    assert parse_csv_texts(spark, texts, separator) == [
        read_records(content, separator) for content in texts
    ]


def test_field_with_many_quotes_does_not_overflow_stack(spark):
    field = 'a"\r,\n' * 200_000
    assert parse_csv_texts(spark, ['1,"' + field.replace('"', '""') + '"\n']) == [
        [(["1", field], False)]
    ]
