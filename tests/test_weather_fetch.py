"""Tests for tower sampling and weather fetching. The weather API is stubbed with local files and data URLs."""

import logging
import math
import random
from collections import Counter
from pathlib import Path
from urllib.error import HTTPError

import pandas as pd
from pyspark.sql.functions import col, concat, lit, when

from mastwatch.analytics.sampling import sample_entries, sample_stratified_by_area
from mastwatch.jobs.weather import sample_weather
from mastwatch.operators.columns import union_by_name
from mastwatch.plans.weather import weather_hourly_sample, weather_stratified_sample
from mastwatch.sources.csv_files import csv_table
from mastwatch.sources.weather import LiveWeather, RecordedWeather, make_url_builder
from tests.support import (
    collect_column,
    make_df,
    make_inferred_df,
    query_archive,
    collect_dicts,
    make_response,
    make_tower,
    collect_tuples,
    write_archive,
)


def test_hourly_sample_uses_latest_response_per_entry(spark, awkward_archive):
    candidates = query_archive(
        awkward_archive,
        """SELECT t.entry_id, t.tower_id, coalesce(NOT w.failed, false) AS saved, w.rain, w.cloud_cover,
            if(saved, w.fetched_at, NULL) AS fetched_at
        FROM tower_inventory t
        LEFT JOIN decoded_responses w ON w.lat = t.lat AND w.lon = t.lon AND isfinite(t.lat) AND isfinite(t.lon)
        QUALIFY row_number() OVER (PARTITION BY t.entry_id ORDER BY w.fetched_at DESC, w.response_id DESC) = 1""",
    )
    sampled_rows = collect_dicts(
        weather_hourly_sample(spark, awkward_archive).select(*candidates[0])
    )
    assert len(sampled_rows) == len({row["entry_id"] for row in sampled_rows}) == 100
    assert [row for row in sampled_rows if row not in candidates] == []
    assert {row["saved"] for row in sampled_rows} == {True, False}


def test_failed_lookups_are_logged_and_excluded_from_csv(spark, tmp_path, caplog):
    write_archive(
        tmp_path,
        tower_inventory=[make_tower(1), make_tower(2, lat=29.0)],
        weather_responses=[make_response(rain=2.5)],
    )
    weather_source = RecordedWeather(str(tmp_path / "weather_responses.parquet"))
    output_path = str(tmp_path / "latest")
    with caplog.at_level(logging.INFO, "mastwatch"):
        assert sample_weather(
            spark, str(tmp_path / "absent"), weather_source, output_path
        ).isEmpty()
        assert not Path(output_path).exists()
        sample_weather(
            spark,
            str(tmp_path / "tower_inventory.parquet"),
            weather_source,
            output_path,
        )
    assert all(
        message in caplog.text
        for message in (
            "No tower list",
            "No weather for tower 2",
            "1 of 2 drawn towers",
        )
    )
    (folder,) = csv_table(spark, output_path).locations()
    assert {
        line
        for path in Path(folder).glob("*.csv")
        for line in path.read_text().splitlines()
    } == {
        "tower_id,operator,lat,lon,temperature,wind_speed,rain,cloud_cover,fetched_at",
        "1,Orange,30.0,31.0,,,2.5,,2026-02-10T12:00:00.000000Z",
    }


def test_sampling_is_uniform(spark):
    towers_df = make_df(
        spark,
        "tower_inventory",
        [make_tower(tower_id, entry_id=tower_id) for tower_id in range(200)],
    ).coalesce(1)
    for sampler in (
        lambda seed: sample_entries(towers_df, 100, seed),
        lambda seed: sample_stratified_by_area(towers_df, 2, seed),
    ):
        sample_counts = Counter(
            collect_column(
                union_by_name(*(sampler(seed) for seed in range(10))), "tower_id"
            )
        )
        # Each tower's count is binomial with mean 5 and variance 2.5, so this chi-squared statistic is about 200 +/- 20.
        assert (
            140
            < sum((sample_counts[tower_id] - 5) ** 2 / 2.5 for tower_id in range(200))
            < 260
        )


def test_seeded_sample_is_independent_of_row_order_and_partitioning(spark, request):
    towers = [make_tower(tower_id, area=tower_id % 3) for tower_id in range(200)]
    expected = collect_tuples(
        sample_stratified_by_area(make_df(spark, "tower_inventory", towers), seed=7)
    )
    request.getfixturevalue("small_floods")
    assert (
        collect_tuples(
            sample_stratified_by_area(
                make_df(spark, "tower_inventory", random.sample(towers, 200)), seed=7
            )
        )
        == expected
    )


def test_stratified_sample_is_proportional_to_area_size(
    spark, awkward_archive, small_floods
):
    eligible_towers = query_archive(
        awkward_archive,
        """SELECT tower_id, area FROM current_towers
        WHERE area IS NOT NULL AND lat <> 0 AND lon <> 0 AND isfinite(lat) AND isfinite(lon)""",
    )
    area_sizes = Counter(row["area"] for row in eligible_towers)
    sampled_rows = collect_dicts(weather_stratified_sample(spark, awkward_archive))
    assert Counter(row["area"] for row in sampled_rows) == {
        area: math.ceil(size / 20) for area, size in area_sizes.items()
    }
    assert all(
        {"tower_id": row["tower_id"], "area": row["area"]} in eligible_towers
        for row in sampled_rows
    )
    assert all(row["area_towers"] == area_sizes[row["area"]] for row in sampled_rows)
    assert math.isclose(
        sum(row["weight"] for row in sampled_rows), len(eligible_towers)
    )


def test_url_includes_coordinates_and_requested_fields(spark):
    locations_df = make_inferred_df(spark, [{"lat": 30.5, "lon": -1e-5}])
    assert collect_column(
        make_url_builder("https://weather.invalid/now")(locations_df), "url"
    ) == [
        "https://weather.invalid/now?latitude=30.500000&longitude=-0.000010"
        "&current=temperature_2m,wind_speed_10m,rain,cloud_cover"
    ]


def test_lookup_errors_produce_failed_responses(spark, tmp_path):
    (tmp_path / "1.0").write_text('{"current": {"rain": 7, "cloud_cover": 90}}')
    (tmp_path / "2.0").write_bytes(b"<html>\xff")
    url = when(col("lat") < 4, concat(lit(f"{tmp_path.as_uri()}/"), "lat")).otherwise(
        "no address"
    )
    weather_source = LiveWeather(
        lambda locations_df: locations_df.withColumn("url", url),
        requests_per_second=1_000,
    )
    alerts_df = make_inferred_df(
        spark, [{"lat": lat, "lon": 31.0} for lat in (1.0, 1.0, 2.0, 3.0, 4.0, None)]
    )
    responses = collect_tuples(
        weather_source.current(alerts_df), "lat", "failed", "rain"
    )
    assert responses == [
        (1.0, False, 7.0),
        (2.0, True, None),
        (3.0, True, None),
        (4.0, True, None),
    ]


def test_requests_are_deduplicated_by_location_and_rate_limited_across_tasks(spark):
    weather_source = LiveWeather(
        lambda locations_df: locations_df.withColumn("url", lit("data:,{}")),
        40,
        connections=4,
    )
    locations_df = spark.range(400).selectExpr("double(id % 40) AS lat", "31.0d AS lon")
    fetch_times = collect_column(weather_source.current(locations_df), "fetched_at")
    assert len(fetch_times) == 40
    assert (fetch_times[-1] - fetch_times[0]).total_seconds() >= (40 - 4) / 40 - 0.01


def test_lookup_uses_five_second_timeout_and_records_http_error_status(monkeypatch):
    timeouts = []

    def fake_urlopen(url, timeout):
        timeouts.append(timeout)
        raise (
            TimeoutError
            if url == "slow"
            else HTTPError(url, 429, "Too Many Requests", {}, None)
        )

    monkeypatch.setattr("urllib.request.urlopen", fake_urlopen)
    requests_pdf = pd.DataFrame({"lat": 30.0, "lon": 31.0, "url": ["slow", "refused"]})
    (responses_pdf,) = LiveWeather(
        make_url_builder(""), requests_per_second=1_000
    ).fetcher()([requests_pdf])
    assert timeouts == [5.0, 5.0]
    assert (
        responses_pdf["http_status"].fillna(0).tolist() == [0, 429]
        and responses_pdf["payload"].isna().all()
    )
