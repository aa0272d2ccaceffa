"""Generate small synthetic tables that cover the edge cases the schemas allow.

One hot tower has a third of the rows and is co-located with ten others. Values fall exactly on thresholds and
timestamps on window boundaries. The data includes NaNs, infinities, nulls, duplicates, resent rows, pre-1970
timestamps, and towers at the pole and on the date line. Some payloads and CSV lines are deliberately malformed.
"""

import json
import math
import random
from datetime import datetime, timedelta, timezone

HOT_TOWER_ID = 10

_EVENING_START = datetime(2026, 2, 10, 22, tzinfo=timezone.utc)
_MORNING_START = datetime(2026, 2, 11, 8, tzinfo=timezone.utc)
_OPERATORS = (
    ["Orange"] * 6
    + ["Vodafone"] * 4
    + ["e&", "WE", "orange", " WE", "", 'a "b", c', None]
)
_RADIOS = (
    ["LTE"] * 2
    + ["UMTS"] * 4
    + ["GSM"] * 3
    + ["NR", "lte", "UMTS ", "", 'x,"y"\\', "two\nlines", None]
)
_LOCATIONS = [(30.0, 31.0)] * 4 + [(-33.5, -70.25), (10.0, 179.999), (89.995, 45.0)]
_NULL_OR_NON_FINITE = [None, math.nan, math.inf, -math.inf]


def make_edge_case_tables(seed=7):
    rng = random.Random(seed)
    towers = [_random_tower(rng, tower_id) for tower_id in [*range(-2, 140), 2**40 + 4]]
    active_towers = towers[:24] + towers[-1:]
    hot_tower = next(tower for tower in towers if tower["tower_id"] == HOT_TOWER_ID)
    for colocated_tower in (hot_tower, *towers[18:21], *towers[40:47]):
        colocated_tower.update(operator="Orange", area=1, lat=30.001, lon=31.001)

    def pick_tower():
        return hot_tower if rng.random() < 1 / 3 else rng.choice(active_towers)

    cells = [
        _random_cell(
            rng,
            (
                pick_tower()
                if rng.random() < 0.6
                else _random_tower(rng, rng.randrange(200))
            ),
        )
        for _ in range(400)
    ]
    duplicate_id_towers = [
        _random_tower(rng, _maybe_edge_case(rng, rng.randrange(140), [None]))
        for _ in range(30)
    ]
    return {
        "tower_readings": _random_readings(rng, pick_tower),
        "tower_messages": _assign_ids(
            rng, "message_id", [_random_message(rng, pick_tower()) for _ in range(1200)]
        ),
        "tower_inventory": _assign_ids(rng, "entry_id", towers + duplicate_id_towers),
        "cell_registry": _assign_ids(rng, "record_id", cells),
        "registry_lines": _assign_ids(rng, "line_id", _make_export_lines(rng, cells)),
        "weather_responses": _assign_ids(
            rng,
            "response_id",
            [_random_response(rng, pick_tower()) for _ in range(200)],
        ),
        "weather_observations": _assign_ids(
            rng,
            "observation_id",
            [_random_observation(rng, pick_tower()) for _ in range(160)],
        ),
    }


def _maybe_edge_case(rng, default, edge_cases, probability=0.08):
    return rng.choice(edge_cases) if rng.random() < probability else default


def _assign_ids(rng, id_column, rows):
    ids = rng.sample(range(len(rows)), len(rows))
    return [row | {id_column: row_id} for row, row_id in zip(rows, ids)]


def _random_time(rng, start, minutes):
    boundary = start + timedelta(minutes=5 * rng.randrange(minutes // 5))
    return boundary + timedelta(
        microseconds=rng.choice([0, 0, 1, -1, 10_000_000, rng.randrange(300_000_000)])
    )


def _random_tower(rng, tower_id):
    lat, lon = rng.choice(_LOCATIONS)
    return {
        "tower_id": tower_id,
        "operator": rng.choice(_OPERATORS),
        "radio": rng.choice(_RADIOS),
        "net": _maybe_edge_case(rng, rng.randint(1, 4), [0, 5, 10, 11, None], 0.2),
        "lat": _maybe_edge_case(
            rng,
            min(90.0, lat + rng.uniform(-0.012, 0.012)),
            [lat, lat, 0.0, 95.0, math.nan],
        ),
        "lon": _maybe_edge_case(
            rng,
            (lon + rng.uniform(-0.012, 0.012) + 180) % 360 - 180,
            [lon, lon, -0.0, math.inf],
        ),
        "range_m": _maybe_edge_case(
            rng, rng.randint(300, 1500), [0, -5, None, 35_000, 2**40], 0.15
        ),
        "area": _maybe_edge_case(
            rng, rng.choice([1, 1, 2]), [None, 0, 3, 4, 2**35], 0.25
        ),
    }


def _random_measurement(rng, tower):
    tower_fields = {
        name: _maybe_edge_case(rng, tower[name], [None], 0.02)
        for name in ("tower_id", "operator", "radio", "area")
    }
    return tower_fields | {
        "lat": _maybe_edge_case(rng, tower["lat"], [0.0, *_NULL_OR_NON_FINITE], 0.03),
        "lon": _maybe_edge_case(rng, tower["lon"], [0.0, *_NULL_OR_NON_FINITE], 0.03),
        "signal_strength": _maybe_edge_case(
            rng,
            rng.gauss(-75, 2),
            [
                -120.0,
                -120.01,
                -140.0,
                -90.0,
                -90.01,
                -110.0,
                0.0,
                0.01,
                *_NULL_OR_NON_FINITE,
            ],
            0.15,
        ),
        "latency_ms": _maybe_edge_case(
            rng, rng.uniform(20, 230), [0.0, -1.0, 200.0, 200.01, *_NULL_OR_NON_FINITE]
        ),
        "connected_users": _maybe_edge_case(
            rng, rng.randrange(1200), [0, -1, 800, 801, 2**31 - 1, None]
        ),
        "call_drop_rate": _maybe_edge_case(
            rng,
            rng.uniform(0, 0.09),
            [0.05, 0.03, 0.1, 0.0, -0.0, 1.0, 1.5, -1.0, *_NULL_OR_NON_FINITE],
            0.2,
        ),
        "is_peak_hour": rng.choice([True, False, False, None]),
        "is_anomaly": rng.choice([True, False, False, None]),
    }


def _random_readings(rng, pick_tower):
    rows = []
    for _ in range(4000):
        event_time = _random_time(rng, _EVENING_START, 200)
        delay = timedelta(
            seconds=rng.choice([0, 0, 0, 0.149999, 0.15, -3, 10, 60, 610, 7200])
        )
        bad_event_times = [
            None,
            _random_time(rng, datetime(1969, 12, 31, 23, 30, tzinfo=timezone.utc), 60),
        ]
        bad_event_times += [
            event_time + delay - timedelta(days=1, microseconds=rng.choice([0, 1]))
        ]
        timestamps = {
            "event_time": _maybe_edge_case(rng, event_time, bad_event_times),
            "received_at": event_time + delay,
        }
        rows.append(_random_measurement(rng, pick_tower()) | timestamps)
    stuck_sensor_fields = {
        "tower_id": 500,
        "signal_strength": -80.0,
        "latency_ms": 9.0,
        "connected_users": 3,
    }
    for step in range(30):
        timestamp = _EVENING_START + timedelta(minutes=7 * step)
        drop_rate = 0.01 if step in (5, 12) else rng.choice(_NULL_OR_NON_FINITE)
        rows.append(
            rows[0]
            | stuck_sensor_fields
            | {
                "call_drop_rate": drop_rate,
                "event_time": timestamp,
                "received_at": timestamp,
            }
        )
    resent_rows = [
        row | {"received_at": row["received_at"] + timedelta(minutes=30)}
        for row in rng.sample(rows, 200)
    ]
    rows = _assign_ids(rng, "reading_id", rows + resent_rows)
    return rows + rng.choices(rows, k=200) + rows[:1] * 100


def _random_message(rng, tower):
    sent_at = _random_time(rng, _MORNING_START, 60)
    fields = {
        name: (
            _maybe_edge_case(rng, value, ["12", True, [1], {"a": 1}, 1.5, 2**40], 0.02)
            if not isinstance(value, str)
            else value
        )
        for name, value in _random_measurement(rng, tower).items()
        if value is not None
        and not (isinstance(value, float) and not math.isfinite(value))
    }
    timestamp_strings = [
        sent_at.isoformat(),
        f"{sent_at:%Y-%m-%d %H:%M:%S}",
        f"{sent_at:%Y-%m-%dT%H:%M:%S.%f}Z",
    ]
    timestamp_strings += [
        sent_at.astimezone(timezone(timedelta(hours=-3.5))).isoformat()
    ]
    edge_case_timestamps = ["1969-12-31 23:41:00"] * 8 + [
        "2026-02-30 08:00:00",
        "2026-02-11",
        "2026-02-11 08:00:00 ",
        "",
        None,
    ]
    fields |= rng.choice(
        [
            {},
            {"ts": ""},
            {"ts": None},
            {"firmware": "4.2", "backhaul_mbps": 80},
            {'Ré"x': "it's ]"},
        ]
    )
    fields[rng.choice(["ts", "timestamp"])] = _maybe_edge_case(
        rng, rng.choice(timestamp_strings), edge_case_timestamps, 0.2
    )
    payload = json.dumps(
        fields, ensure_ascii=rng.random() < 0.5, indent=rng.choice([None, 1])
    )
    edge_case_payloads = [
        None,
        "",
        "null",
        "7",
        f"[{payload}]",
        payload[:-1],
        payload + " x",
        payload + "]}",
        payload + payload,
        "{}",
        f" {payload}\n",
    ]
    return {
        "received_at": sent_at + timedelta(seconds=rng.choice([0, 1, 900])),
        "payload": _maybe_edge_case(rng, payload, edge_case_payloads),
    }


def _random_cell(rng, tower):
    return {
        "radio": _maybe_edge_case(rng, tower["radio"], _RADIOS, 0.3),
        "mcc": _maybe_edge_case(rng, 602, [603, None]),
        "net": _maybe_edge_case(rng, tower["net"], [1, 2, 10, None]),
        "area": tower["area"],
        "cell": _maybe_edge_case(rng, tower["tower_id"], [None]),
        "lon": _maybe_edge_case(rng, tower["lon"], [0.0, *_NULL_OR_NON_FINITE]),
        "lat": _maybe_edge_case(rng, tower["lat"], [0.0, 1e-7, *_NULL_OR_NON_FINITE]),
        "range_m": _maybe_edge_case(rng, tower["range_m"], [0, 1, None]),
        "updated": _maybe_edge_case(rng, rng.randrange(-3, 40) * 43_200, [None]),
    }


def _make_export_lines(rng, cells):
    def format_csv_field(value):
        text = "" if value is None else str(value).replace("\n", " ")
        return (
            '"' + text.replace('"', '""') + '"'
            if '"' in text or "," in text or rng.random() < 0.1
            else text
        )

    lines = []
    for file_index, file_name in enumerate(
        ["a.csv", "b.csv", "no_area.csv", "headless.csv"]
    ):
        columns = [
            column
            for column in (*cells[0], "remark")
            if (file_name, column) != ("no_area.csv", "area")
        ]
        rng.shuffle(columns)
        csv_lines = [
            ",".join(
                rng.choice(["", " ", "\t"]) + column + rng.choice(["", " "])
                for column in columns
            )
        ]
        for row in cells[file_index::4]:
            fields = [
                format_csv_field(
                    _maybe_edge_case(
                        rng, row.get(column, 'a, "b"'), ["n/a", "30d", "1.5"], 0.02
                    )
                )
                for column in columns
            ]
            csv_lines.append(
                ",".join(
                    _maybe_edge_case(
                        rng, fields, [[], fields[:-2], [*fields, "spare", "9"]], 0.2
                    )
                )
            )
        first_line_no = 2 if file_name == "headless.csv" else 1
        lines += [
            {"file_name": file_name, "line_no": line_no, "line_text": text}
            for line_no, text in enumerate(csv_lines, first_line_no)
        ]
    return lines


def _random_weather(rng):
    return {
        "temperature": _maybe_edge_case(rng, rng.uniform(5, 30), [None]),
        "wind_speed": rng.choice([3.0, 7.5, 20.0, 20.1, 40.0, 40.1, None]),
        "rain": rng.choice([0.0, 0.0, 0.2, 1.0, 1.1, 5.0, 5.1, None]),
        "cloud_cover": rng.choice([0, 30, 80, 81, None]),
    }


def _random_response(rng, tower):
    field_names = ["temperature_2m", "wind_speed_10m", "rain", "cloud_cover"]
    values = [
        _maybe_edge_case(rng, value, ["9", 50.5, 2**32 - 1, [6]], 0.15)
        for value in _random_weather(rng).values()
    ]
    payload = json.dumps(
        {
            "current": _maybe_edge_case(
                rng, dict(zip(field_names, values)), [None, "none", [1], 5]
            ),
            "rain": 99,
        }
    )
    return {
        "lat": tower["lat"],
        "lon": tower["lon"],
        "fetched_at": _random_time(rng, _MORNING_START, 60),
        "http_status": _maybe_edge_case(rng, 200, [None, 201, 502]),
        "payload": _maybe_edge_case(
            rng, payload, [None, "", payload[:-1], f"[{payload}]", "<html>"]
        ),
    }


def _random_observation(rng, tower):
    weather = _random_weather(rng)
    return weather | {
        "tower_id": _maybe_edge_case(rng, tower["tower_id"], [None]),
        "operator": tower["operator"],
        "lat": tower["lat"],
        "lon": tower["lon"],
        "rain": _maybe_edge_case(rng, weather["rain"], _NULL_OR_NON_FINITE),
        "fetched_at": _random_time(rng, _EVENING_START - timedelta(hours=3), 380),
    }
