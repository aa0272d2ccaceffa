"""Tests that compare sketch estimates with exact results."""

import math
import random
from collections import Counter

import pytest

from mastwatch.analytics.sketches import estimate_affected_towers
from mastwatch.jobs.history import store_tower_sketches
from mastwatch.plans import network
from mastwatch.sources.tables import Table
from tests.support import (
    time_at,
    make_df,
    query_archive,
    make_reading,
    collect_dicts,
    collect_tuples,
    write_archive,
)


@pytest.fixture(scope="module")
def crowded_archive(tmp_path_factory):
    """Build an archive with more towers than any sketch can track exactly, some near the noisy-source threshold."""
    rng = random.Random(1)
    tower_ids = [*range(60_000), *[-1] * 30_000, *[-2] * 470, *[-3] * 260]
    readings = [
        make_reading(
            time_at(seconds=rng.randrange(7_200)),
            tower_id=tower_id,
            area=tower_id // 2,
            latency_ms=201 + rng.expovariate(0.01),
        )
        for tower_id in rng.sample(tower_ids, len(tower_ids))
    ]
    return write_archive(tmp_path_factory.mktemp("crowded"), tower_readings=readings)


@pytest.fixture(params=["awkward_archive", "crowded_archive"])
def archive(request):
    return request.getfixturevalue(request.param)


def test_distinct_tower_estimates_are_within_five_percent(spark, archive):
    exact_counts = query_archive(
        archive,
        """SELECT grain, if(grain = 'hour', hour_start, timezone('UTC', event_date::TIMESTAMP)) AS period, operator,
            count(DISTINCT tower_id) AS towers
        FROM valid_readings, (VALUES ('hour'), ('day')) AS grains(grain)
        WHERE alerting AND tower_id IS NOT NULL AND event_time IS NOT NULL
        GROUP BY ALL""",
    )
    estimates = {
        row[:3]: row[3]
        for row in collect_tuples(network.affected_towers_approx(spark, archive))
    }
    assert len(estimates) == len(exact_counts)
    for row in exact_counts:
        estimate = estimates[row["grain"], row["period"], row["operator"]]
        assert abs(estimate - row["towers"]) <= max(2, 0.05 * row["towers"])


def test_estimates_are_unchanged_when_sketches_are_stored_twice(spark, tmp_path):
    readings_df = make_df(
        spark,
        "tower_readings",
        [
            make_reading(time_at(minute), tower_id=minute % 3, latency_ms=300.0)
            for minute in range(120)
        ],
    )
    sketch_table = Table(spark, str(tmp_path))
    for _ in range(2):
        store_tower_sketches(readings_df, sketch_table)
    estimates = collect_tuples(
        estimate_affected_towers(sketch_table.read()), "grain", "towers_estimate"
    )
    assert estimates == [("day", 3), ("hour", 3), ("hour", 3)]


def test_latency_quantiles_are_within_rank_error(spark, archive):
    groups = query_archive(
        archive,
        """SELECT operator, radio, hour_start, list_sort(list(latency_ms)) AS latencies
        FROM valid_readings WHERE event_time IS NOT NULL GROUP BY ALL""",
    )
    estimates = {
        row[:3]: row[3:]
        for row in collect_tuples(network.latency_quantiles_approx(spark, archive))
    }
    assert len(estimates) == len(groups)
    for *key, latencies in (group.values() for group in groups):
        count, *quantiles = estimates[tuple(key)]
        assert count == len(latencies) and quantiles == sorted(quantiles)
        for probability, estimate in zip((0.5, 0.95, 0.99), quantiles):
            index = math.ceil(probability * count) - 1
            rank_tolerance = int(0.002 * count + 1)
            assert (
                estimate
                in latencies[
                    max(0, index - rank_tolerance) : index + rank_tolerance + 1
                ]
            )


def test_noisy_sources_include_all_heavy_hitters_and_exclude_infrequent_sources(
    spark, archive
):
    alerts = query_archive(
        archive, "SELECT tower_id AS tower, area FROM valid_readings WHERE alerting"
    )
    exact_counts = Counter(
        source for alert in alerts for source in alert.items() if source[1] is not None
    )
    result_rows = collect_dicts(network.noisy_sources_approx(spark, archive))
    estimates = {
        (row["source_kind"], row["source_id"]): row["alerts_estimate"]
        for row in result_rows
    }
    heavy_hitters = {
        source for source, count in exact_counts.items() if count >= 0.005 * len(alerts)
    }
    assert heavy_hitters and heavy_hitters <= set(estimates)
    for source, estimate in estimates.items():
        assert exact_counts[source] >= 0.003 * len(alerts) and abs(
            estimate - exact_counts[source]
        ) <= 0.001 * len(alerts)
