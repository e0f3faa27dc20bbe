from reelrank.operators.metadata import parse_responses
from reelrank.sources.tables import constant_table

# Synthetic response bodies mapped to their expected rejection reason (None if valid).
EXPECTED_REASONS = {
    "{}": None,
    '{"genres": null, "credits": null}': None,
    '{"genres": [], "credits": {"cast": null, "crew": [7, {"job": "Writer"}]}}': None,
    '{"genres": [{"name": "Saga", "id": 1, "id": 2}]}': None,
    '{"genres": "Drama"}': "missing_name",
    '{"genres": "[]"}': "missing_name",
    '{"genres": ["{\\"name\\": \\"Saga\\"}"]}': "missing_name",
    '{"credits": {"cast": {"name": "x"}}}': "missing_name",
    '{"credits": {"crew": 3}}': "missing_name",
    '{"credits": []}': "missing_name",
    '[{"genres": []}]': "bad_json",
}


def test_only_missing_and_null_arrays_are_treated_as_empty(spark):
    rows = [(body, body, 200) for body in EXPECTED_REASONS]
    responses_df = constant_table(
        spark, rows, "sent string, body string, http_status int"
    )
    assert (
        dict(parse_responses(responses_df).select("sent", "reason").collect())
        == EXPECTED_REASONS
    )
