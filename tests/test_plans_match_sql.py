"""Every plan with a reference SQL query must return exactly the same rows as that query."""

import random
import shutil

import pyarrow.parquet as pq
import pytest

from mastwatch.plans.catalog import get_all_plans
from mastwatch.plans.replay import BATCH_BYTES_SETTING, files_per_batch
from mastwatch.plans.sql import list_sql_plans, get_plan_sql
from mastwatch.schemas import ARCHIVE_TABLES
from tests.support import (
    assert_same_table,
    run_statement,
    settings,
    make_tower,
    write_archive,
)

# These plans return rows even when the input is empty.
FIXED_ROW_COUNT_PLANS = [
    "alert_threshold_sweep",
    "batch_layer_run",
    "cleaning_report",
    "late_readings_audit",
    "weather_kpi_correlation",
]


@pytest.fixture(scope="module")
def crowded_town(tmp_path_factory):
    """Write an archive with towers dense enough to force distance joins to match in blocks."""
    rng = random.Random(1)
    towers = [
        make_tower(
            tower_id,
            lat=30 + rng.uniform(0, 0.003),
            lon=31 + rng.uniform(0, 0.003),
            radio=rng.choice(["LTE", "GSM"]),
            range_m=rng.choice([5, 200, 450, 500, 500]),
        )
        for tower_id in range(1_000)
    ]
    return write_archive(tmp_path_factory.mktemp("town"), tower_inventory=towers)


@pytest.fixture(scope="module")
def feed_in_three_files(tmp_path_factory, sample_archive):
    """Copy the sample archive, splitting its messages into three files that each span the full time range."""
    archive_dir = tmp_path_factory.mktemp("interleaved")
    for name in set(ARCHIVE_TABLES) - {"tower_messages"}:
        shutil.copy(f"{sample_archive}/{name}.parquet", archive_dir)
    messages = pq.read_table(f"{sample_archive}/tower_messages.parquet")
    messages_dir = archive_dir / "tower_messages.parquet"
    messages_dir.mkdir()
    for part in range(3):
        pq.write_table(
            messages.take(list(range(part, len(messages), 3))),
            messages_dir / f"{part}.parquet",
        )
    return str(archive_dir)


def assert_plan_matches_sql(spark, name, data_dir):
    expected = run_statement(data_dir, get_plan_sql(name))
    assert expected.num_rows > 0
    assert_same_table(get_all_plans()[name](spark, data_dir).toArrow(), expected)


@pytest.mark.parametrize("name", list_sql_plans())
def test_matches_sql_on_sample_archive(spark, sample_archive, name):
    assert_plan_matches_sql(spark, name, sample_archive)


@pytest.mark.parametrize("name", list_sql_plans())
def test_matches_sql_on_edge_cases(spark, awkward_archive, small_floods, name):
    assert_plan_matches_sql(spark, name, awkward_archive)


@pytest.mark.parametrize("name", FIXED_ROW_COUNT_PLANS)
def test_matches_sql_on_empty_tables(spark, empty_archive, name):
    assert_plan_matches_sql(spark, name, empty_archive)


@pytest.mark.parametrize(
    "name",
    ["coverage_islands", "hops_to_lte", "lte_coverage_gaps", "upgrade_site_selection"],
)
def test_matches_sql_on_dense_tower_cluster(spark, crowded_town, name):
    assert_plan_matches_sql(spark, name, crowded_town)


@pytest.mark.parametrize(
    "name",
    ["alert_feed_stream", "direct_alert_serving_stream", "enriched_alerts_table"],
)
def test_matches_sql_when_feed_spans_multiple_batches(spark, feed_in_three_files, name):
    assert files_per_batch(spark, feed_in_three_files, "tower_messages") is None
    with settings(spark, {BATCH_BYTES_SETTING: "1000"}):
        assert files_per_batch(spark, feed_in_three_files, "tower_messages") == 1
        assert_plan_matches_sql(spark, name, feed_in_three_files)
