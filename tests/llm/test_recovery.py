"""Check that corpus job results are unchanged when a simulated executor loss drops shuffle data."""

from concurrent.futures import ThreadPoolExecutor, wait

import pytest

import corpus_pipeline
from rollbook.llm import queries
from tests.support import LARGE_INPUT_CONF, assert_results_equal

JOBS = [
    corpus_pipeline.run,
    queries.document_shards,
    queries.language_model_scores,
    queries.similar_embeddings,
    queries.toxicity_scores,
    queries.url_verdicts,
]
# Any valid sequence packing is acceptable, so chunk positions may differ between runs.
NONDETERMINISTIC_COLUMNS = ("sequence_id", "offset")


def submit_all_jobs(spark, pool, source_dir: str) -> dict:
    def run_job(job):
        session = spark.newSession()
        for key, value in LARGE_INPUT_CONF.items():
            session.conf.set(key, value)
        return job(session, source_dir).drop(*NONDETERMINISTIC_COLUMNS).toArrow()

    return {job: pool.submit(run_job, job) for job in JOBS}


def count_retried_stages(tracker, job_ids) -> int:
    jobs = filter(None, map(tracker.getJobInfo, job_ids))
    stages = (
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    )
    return sum(stage.currentAttemptId > 0 for stage in stages if stage)


@pytest.fixture(scope="module")
def runs(spark, data_root):
    """Return baseline and fault-injected futures by job, plus the number of retried stages."""
    source_dir = str(data_root / "sf0.001")
    tracker = spark.sparkContext.statusTracker()
    map_output_tracker = spark.sparkContext._jsc.sc().env().mapOutputTracker()
    affected_ids, retries = set(), 0
    with ThreadPoolExecutor(len(JOBS)) as pool:
        wait((baseline := submit_all_jobs(spark, pool, source_dir)).values())
        with_faults = submit_all_jobs(spark, pool, source_dir)
        while wait(with_faults.values(), timeout=0.5).not_done:
            # Inject at most one fault per Spark job, since Spark aborts a stage that keeps failing.
            if (
                active_ids := set(tracker.getActiveJobsIds())
            ) and not active_ids & affected_ids:
                retries += count_retried_stages(tracker, affected_ids)
                map_output_tracker.removeOutputsOnExecutor(
                    spark.conf.get("spark.executor.id")
                )
                affected_ids = active_ids | set(tracker.getActiveJobsIds())
    return baseline, with_faults, retries


@pytest.mark.parametrize("job", JOBS)
def test_shuffle_data_loss_does_not_change_results(runs, job):
    baseline, with_faults, retries = runs
    assert retries > 0 and baseline[job].result().num_rows > 0
    assert_results_equal(with_faults[job].result(), baseline[job].result())
