import pytest
from pyspark.sql import functions as F

from reelrank.functions import catalogue, hashing, text, vectors
from reelrank.sources.tables import constant_table


@pytest.fixture
def evaluate(spark):
    def apply(function, dtype: str, values: list) -> list:
        df = constant_table(spark, [[value] for value in values], f"value {dtype}")
        return [row[0] for row in df.select(function(F.col("value"))).collect()]

    return apply


def test_stable_hash_matches_for_numeric_and_string_input(evaluate):
    assert evaluate(hashing.stable_hash, "long", [42]) == [728752383503378226]
    assert evaluate(hashing.stable_hash, "string", ["42"]) == [728752383503378226]


def test_trailing_zeros(evaluate):
    assert evaluate(hashing.trailing_zeros, "long", [0, 1, 8, -8, 2**59]) == [
        32,
        0,
        3,
        3,
        59,
    ]


def test_year_is_extracted_only_from_end_of_title(evaluate):
    titles = ["Some Title (1995)", "Weird", "Late (1995)\n", None]
    assert evaluate(catalogue.release_year, "string", titles) == [
        1995,
        None,
        None,
        None,
    ]
    assert evaluate(catalogue.title_without_year, "string", titles) == [
        "Some Title",
        *titles[1:],
    ]


def test_parse_json_object_accepts_only_single_valid_object(evaluate):
    # Synthetic JSON documents; the invalid ones are intentional.
    valid = ["{}", ' {"a": "x"}\n', '{"a": "x", "a": "y"}', '{"b": [1, {"c": null}]}']
    invalid = [
        "",
        "null",
        "5",
        '[{"a": "x"}]',
        '{"a": "x",}',
        '{"a": NaN}',
        "{'a': 'x'}",
        "{}{}",
    ]
    invalid += ["{},{}", "{}]", '{},{"_end": "guess"}]', '{"a": "raw\ttab"}', None]
    parsed = evaluate(
        lambda json_col: text.parse_json_object(json_col, "a string"),
        "string",
        valid + invalid,
    )
    assert [value is not None for value in parsed] == [True] * len(valid) + [
        False
    ] * len(invalid)


def test_regex_patterns_handle_very_long_texts(evaluate):
    long_array = "[" + ",".join(['"a\\nb"'] * 50_000) + "]"
    assert evaluate(text.json_string_array, "string", [long_array]) == [
        ["a\nb"] * 50_000
    ]
    long_text = "a" + " " * 500_000 + "b"
    assert evaluate(text.strip, "string", [f" {long_text}\u0085"]) == [long_text]


def test_unit_length_preserves_zero_vector(evaluate):
    normalized = evaluate(
        vectors.unit_length, "array<double>", [[3.0, -4.0], [0.0, 0.0]]
    )
    assert normalized == [[0.6, -0.8], [0.0, 0.0]]
