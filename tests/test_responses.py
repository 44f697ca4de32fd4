"""Tests for response validation and flattening. All bodies, including the malformed ones, are synthetic."""

import pytest

from ebbmark.operators import responses
from ebbmark.schemas import RESPONSES
from tests.builders import frame, metadata_body, observations_body, rows_of

VALID_BODY = observations_body(
    ("2024-01-01", "3.7"), ("2024-02-01", "."), ("2024-03-01", " 3.80")
)

OBSERVATION_OUTCOMES = {
    VALID_BODY: "accepted",
    '{"observations": []}': "accepted",
    '\n{ "extra": [1],\n "observations": [ {"value": "", "x": null, "date": "2024-02-29"} ] }\n': "accepted",
    '{"count": 1, "count": 1, "observations": []}': "accepted",
    None: "bad_body",
    "": "bad_body",
    "<html>Bad gateway</html>": "bad_body",
    VALID_BODY[:-1]: "bad_body",
    VALID_BODY + " trailing": "bad_body",
    VALID_BODY + ",1]": "bad_body",
    VALID_BODY + VALID_BODY: "bad_body",
    f"[{VALID_BODY}]": "bad_body",
    "{'observations': []}": "bad_body",
    '{"observations": [],}': "bad_body",
    '{"observations": [], "count": NaN}': "bad_body",
    '{"Observations": []}': "bad_body",
    '{"observations": null}': "bad_body",
    '{"observations": "[]"}': "bad_body",
    '{"observations": {"date": "2024-01-01", "value": "1"}}': "bad_body",
    '{"observations": [null]}': "bad_observation",
    '{"observations": [7]}': "bad_observation",
    '{"observations": [{"date": "2024-01-01"}]}': "bad_observation",
    '{"observations": [{"Date": "2024-01-01", "value": "1"}]}': "bad_observation",
    observations_body(("2024-01-01", 3.7)): "bad_observation",
    observations_body(("2024-01-01", 4)): "bad_observation",
    observations_body(("2024-01-01", True)): "bad_observation",
    observations_body(("2024-01-01", None)): "bad_observation",
    observations_body(("2024-01-01", ["1"])): "bad_observation",
    observations_body(("2024-01-01", "1"), ("2023-02-29", "1")): "bad_observation",
    observations_body(("2024-1-1", "1")): "bad_observation",
    observations_body(("2024-01-01 ", "1")): "bad_observation",
    observations_body(("2024-01-01T00:00:00", "1")): "bad_observation",
}

METADATA_OUTCOMES = {
    metadata_body("A.X"): "accepted",
    metadata_body("A.X", title="", notes=None, popularity=3): "accepted",
    metadata_body("A.X")[:-2] + ", 7]}": "accepted",
    metadata_body("A.X")[:-2] + ', {"id": 1, "id": 2}, 7]}': "accepted",
    metadata_body("A.X")[:-1]: "bad_body",
    '{"series": []}': "bad_body",
    '{"seriess": []}': "bad_record",
    '{"seriess": [{"id": "A.X"}]}': "bad_record",
    metadata_body("A.X", title=None): "bad_record",
    metadata_body("A.X", units=1): "bad_record",
    metadata_body("A.X", notes=1): "bad_record",
    metadata_body("A.X", notes={"text": "x"}): "bad_record",
}


def landed(bodies, statuses=None):
    statuses = statuses or [200] * len(bodies)
    return frame(
        RESPONSES,
        [
            (i, "run", "2025-06-16", "A.X", *row)
            for i, row in enumerate(zip(statuses, bodies))
        ],
    )


def collect_outcomes(validated_df):
    return [outcome for _, outcome in rows_of(validated_df, "response_id", "outcome")]


def test_validate_observations_classifies_each_body():
    outcomes = collect_outcomes(
        responses.validate_observations(landed(OBSERVATION_OUTCOMES))
    )
    assert dict(zip(OBSERVATION_OUTCOMES, outcomes)) == OBSERVATION_OUTCOMES


def test_validate_metadata_classifies_each_body():
    outcomes = collect_outcomes(responses.validate_metadata(landed(METADATA_OUTCOMES)))
    assert dict(zip(METADATA_OUTCOMES, outcomes)) == METADATA_OUTCOMES


def test_non_2xx_response_is_rejected_despite_valid_body():
    validated_df = responses.validate_observations(
        landed([VALID_BODY] * 5, [None, 199, 200, 299, 300])
    )
    assert collect_outcomes(validated_df) == [
        "http_error",
        "http_error",
        "accepted",
        "accepted",
        "http_error",
    ]


def test_responses_are_deduplicated_and_raw_values_preserved():
    validated_df = responses.validate_observations(
        landed([VALID_BODY]).union(landed([VALID_BODY]))
    )
    exploded_df = responses.explode_observations(validated_df)
    assert rows_of(exploded_df, "array_index", "value") == [
        (0, "3.7"),
        (1, "."),
        (2, " 3.80"),
    ]
    assert rows_of(
        responses.numeric_observations(exploded_df),
        "array_index",
        "observation_date",
        "value",
    ) == [
        (0, "2024-01-01", 3.7),
        (2, "2024-03-01", 3.8),
    ]


def test_metadata_record_uses_series_id_from_body_and_unescapes_text():
    notes = ' "Quoted"\nand 数 '
    validated_df = responses.validate_metadata(
        landed([metadata_body("B.Y", notes=notes)])
    )
    assert rows_of(validated_df, "series_id", "record.series_id", "record.notes") == [
        ("A.X", "B.Y", notes)
    ]


def test_failing_series_counts_only_attempts_since_last_success():
    def get_failures(*statuses):
        validated_df = responses.validate_observations(
            landed([VALID_BODY] * len(statuses), statuses)
        )
        return rows_of(
            responses.failing_series(validated_df),
            "failed_attempts",
            "last_http_status",
            "last_accepted_at",
        )

    assert get_failures(500, 200) == []
    assert get_failures(500, 200, 429, None) == [(2, None, "2025-06-16")]
    assert get_failures(503) == [(1, 503, None)]


OVERSIZED_JSON_VALUES = {
    "string": '"' + "x" * 21_000_000 + '"',
    "number": "9" * 1100,
    "nesting": "[" * 1100 + "]" * 1100,
}


@pytest.mark.parametrize("kind", OVERSIZED_JSON_VALUES)
def test_oversized_unknown_field_does_not_affect_validation(kind):
    def pad_body(body):
        return f'{{"extra": {OVERSIZED_JSON_VALUES[kind]}, {body[1:]}'

    bodies = [
        VALID_BODY,
        observations_body(("2024-01-01", 3.7)),
        VALID_BODY[:-1],
        VALID_BODY + ",{}",
        VALID_BODY.replace('"."', "NaN"),
    ]
    validated_df = responses.validate_observations(landed(list(map(pad_body, bodies))))
    assert rows_of(validated_df, "response_id", "outcome", "observation_count") == [
        (0, "accepted", 3),
        (1, "bad_observation", None),
        *((response_id, "bad_body", None) for response_id in (2, 3, 4)),
    ]
    metadata_df = responses.validate_metadata(
        landed([pad_body(metadata_body("A.X", notes=notes)) for notes in (None, 1)])
    )
    assert rows_of(metadata_df, "outcome", "record.title") == [
        ("accepted", "A title"),
        ("bad_record", None),
    ]
