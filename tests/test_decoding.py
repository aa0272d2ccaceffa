"""Test JSON parsing of tower messages and weather API responses. The malformed payloads are synthetic."""

from mastwatch.analytics.messages import (
    count_dead_letter_reasons,
    decode_messages,
    profile_payload_fields,
    route_messages,
)
from mastwatch.sources.weather import decode_responses
from tests.support import (
    make_df,
    make_message,
    raw_message,
    collect_dicts,
    make_response,
    collect_tuples,
)


def collect_decoded(spark, messages, transform=decode_messages):
    return collect_dicts(
        transform(make_df(spark, "tower_messages", messages)).orderBy("message_id")
    )


def test_payload_is_malformed_unless_single_json_object(spark):
    valid_json = make_message()["payload"]
    payloads = [
        None,
        "",
        " ",
        "null",
        "7",
        '"text"',
        f"[{valid_json}]",
        valid_json[:-1],
        valid_json + valid_json,
        f"{valid_json},{valid_json}",
    ]
    payloads += [
        valid_json + " x",
        valid_json + "]",
        valid_json + "}",
        valid_json.replace('"', "'"),
        '{"tower_id": NaN}',
        "{tower_id: 1}",
    ]
    payloads += [
        '{"operator": "raw\ttab"}',
        '{"tower_id": 1 "area": 2}',
        '{"tower_id": "x",}',
        '{"note": "}',
        "}",
    ]
    assert profile_payload_fields(
        make_df(spark, "tower_messages", map(raw_message, payloads))
    ).isEmpty()
    rows = collect_decoded(spark, map(raw_message, payloads))
    assert [row["payload"] for row in rows if not row["malformed"]] == []
    assert {row["tower_id"] for row in rows} == {None}


def test_valid_edge_case_objects_are_not_malformed(spark):
    payloads = [
        "{}",
        ' \n{"tower_id": 1}\t',
        '{"note": "it\'s ] and }"}',
        '{"nested": {"a": [1, {"b": null}]}}',
    ]
    assert [
        row["malformed"] for row in collect_decoded(spark, map(raw_message, payloads))
    ] == [False] * len(payloads)


def test_type_mismatch_nulls_only_the_affected_field(spark):
    mistyped_fields = [
        ("tower_id", "1"),
        ("tower_id", 2**63),
        ("connected_users", 1.5),
        ("connected_users", 2**31),
        ("signal_strength", "-70"),
        ("signal_strength", "NaN"),
        ("lat", {"degrees": 30}),
        ("latency_ms", [40]),
        ("is_anomaly", 1),
    ]
    for (name, _), row in zip(
        mistyped_fields,
        collect_decoded(
            spark, [make_message(**{name: value}) for name, value in mistyped_fields]
        ),
    ):
        assert (row[name], row["operator"], row["is_peak_hour"], row["malformed"]) == (
            None,
            "Orange",
            False,
            False,
        )


def test_parses_fields_after_large_unknown_field(spark):
    (row,) = collect_decoded(
        spark, [make_message(remark="é" * 100_000, firmware="4.2")]
    )
    assert row["firmware"] == "4.2"


def test_missing_ts_falls_back_to_timestamp(spark):
    messages = [make_message(ts=ts, timestamp="other") for ts in ("own", "", None)] + [
        make_message(ts="")
    ]
    assert [row["ts"] for row in collect_decoded(spark, messages)] == [
        "own",
        "other",
        "other",
        None,
    ]


def test_every_message_has_exactly_one_route(spark):
    messages = [
        make_message(tower_id=None, call_drop_rate=7.0, ts="soon"),
        make_message(signal_strength=99, latency_ms=None),
        make_message(latency_ms=None),
        raw_message("{}"),
        raw_message("{"),
    ]
    routes = [row["route"] for row in collect_decoded(spark, messages, route_messages)]
    assert routes == ["valid", "out_of_range", "incomplete", "incomplete", "malformed"]


def test_message_is_counted_once_per_dead_letter_reason(spark):
    messages = [
        make_message(),
        make_message(signal_strength=-130, connected_users=None),
        raw_message(None),
    ]
    reasons_df = count_dead_letter_reasons(make_df(spark, "tower_messages", messages))
    assert collect_tuples(reasons_df, "reason", "operator", "messages") == [
        ("malformed", None, 1),
        ("signal_low", "Orange", 1),
        ("users_missing", "Orange", 1),
    ]


def test_profile_distinguishes_json_types_and_keeps_last_duplicate_key(spark):
    payloads = [
        '{"a": 1, "b": "1", "\\u0061": [true]}',
        '{"a": null, "B": {"c": 1}, "b": "true"}',
        "{}",
        "{}",
        "[1]",
    ]
    profile_df = profile_payload_fields(
        make_df(spark, "tower_messages", map(raw_message, payloads))
    )
    assert collect_tuples(profile_df, "field_name", "json_type", "message_share") == [
        ("B", "object", 0.25),
        ("a", "array", 0.25),
        ("a", "null", 0.25),
        ("b", "string", 0.5),
    ]


def test_profile_classifies_double_overflow_as_number(spark):
    profile_df = profile_payload_fields(
        make_df(
            spark,
            "tower_messages",
            [raw_message('{"a": 1e999, "b": -1e999, "c": "Infinity"}')],
        )
    )
    assert collect_tuples(profile_df, "field_name", "json_type") == [
        ("a", "number"),
        ("b", "number"),
        ("c", "string"),
    ]


def test_weather_lookup_fails_only_on_bad_status_or_malformed_body(spark):
    responses = [
        make_response(rain=2, cloud_cover=2**32 - 1),
        make_response(rain="2", cloud_cover=50),
        make_response() | {"payload": "{}"},
        make_response(status=429, rain=2),
        make_response(status=None, rain=2),
        make_response() | {"payload": '{"current": {"rain": 2}'},
    ]
    rows = collect_dicts(
        decode_responses(make_df(spark, "weather_responses", responses)).orderBy(
            "response_id"
        )
    )
    assert [(row["failed"], row["rain"], row["cloud_cover"]) for row in rows] == [
        (False, 2.0, 2**32 - 1),
        (False, None, 50),
        (False, None, None),
        *[(True, None, None)] * 3,
    ]
