"""Tests that queries over scored logs keep tasks small, even when the session has few shuffle partitions."""

import pytest

from authrisk.queries import logins, models, reports, threats
from authrisk.sources.inputs import Inputs
from tests.running import override_limits, rows_per_task, run_selected

TASK_ROWS = 50
SMALL_TASK_SETTINGS = {"smallInputBytes": 0, "hotKeyRows": 200, "taskRows": TASK_ROWS}

QUERIES = {
    "threshold_sweep": reports,
    "approx_score_quantiles": reports,
    "replay_engine_decisions": logins,
    "policy_replay": reports,
    "fit_score_weights": models,
    "trace_confirmed_attacks": threats,
    "calibrate_thresholds": models,
    "shadow_model_comparison": models,
    "blocked_device_retries": threats,
    "challenge_streaks": threats,
    "correlate_incidents": threats,
    "daily_decision_report": reports,
    "explain_login_decisions": reports,
    "local_time_risk": logins,
    "login_rule_score": logins,
}


@pytest.fixture(scope="module")
def widest_stage(request, spark, sample_dir):
    """Compute the maximum number of completed tasks in any stage of each selected query."""
    tracker = spark.sparkContext.statusTracker()

    def measure_max_stage_tasks(name):
        spark.sparkContext.setJobGroup(job_group := f"small tasks of {name}", name)
        getattr(QUERIES[name], name)(spark, sample_dir).collect()
        jobs = filter(
            None, map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
        )
        stages = filter(
            None,
            (
                tracker.getStageInfo(stage_id)
                for job in jobs
                for stage_id in job.stageIds
            ),
        )
        return max(stage.numCompletedTasks for stage in stages)

    with override_limits(spark, **SMALL_TASK_SETTINGS):
        return run_selected(request, measure_max_stage_tasks)


@pytest.mark.parametrize("name", QUERIES)
def test_query_runs_enough_tasks_for_login_count(spark, sample_dir, widest_stage, name):
    assert (
        widest_stage[name].result() * TASK_ROWS
        >= Inputs(spark, sample_dir).logins.count()
    )


def test_event_time_replay_join_limits_rows_per_task(spark, sample_dir, set_limits):
    set_limits(**SMALL_TASK_SETTINGS)
    assert (
        max(rows_per_task(reports.event_time_replay(spark, sample_dir))) < 2 * TASK_ROWS
    )
