"""Test that results are unchanged when shuffle output is lost mid-job, as happens on executor failure."""

import threading
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pytest

import corpus_pipeline
from mastwatch.llm import plans
from tests.support import collect_tuples


@contextmanager
def losing_shuffles(spark):
    """Unregister all shuffle output once during each Spark job. Yields the set of affected job IDs."""
    status_tracker = spark.sparkContext.statusTracker()
    map_output_tracker = spark._jsc.sc().env().mapOutputTracker()
    affected_job_ids = set()
    stop_event = threading.Event()

    def inject_shuffle_loss():
        while not stop_event.wait(0.002):
            if new_job_ids := set(status_tracker.getActiveJobsIds()) - affected_job_ids:
                map_output_tracker.removeOutputsOnExecutor(
                    spark.conf.get("spark.executor.id")
                )
                affected_job_ids.update(new_job_ids)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_shuffle_loss)
        try:
            yield affected_job_ids
        finally:
            stop_event.set()
            future.result()


def count_retried_stages(spark, job_ids):
    status_tracker = spark.sparkContext.statusTracker()
    stage_ids = {
        stage_id
        for job in filter(None, map(status_tracker.getJobInfo, job_ids))
        for stage_id in job.stageIds
    }
    return sum(
        stage.currentAttemptId > 0
        for stage in filter(None, map(status_tracker.getStageInfo, stage_ids))
    )


@pytest.mark.parametrize("plan", [corpus_pipeline.run, plans.embedding_neighbours])
def test_results_are_unchanged_after_shuffle_loss(spark, small_corpus, plan):
    expected = collect_tuples(plan(spark, small_corpus))
    with losing_shuffles(spark) as affected_job_ids:
        actual = collect_tuples(plan(spark, small_corpus))
    assert expected and actual == expected
    assert count_retried_stages(spark, affected_job_ids) > 0
