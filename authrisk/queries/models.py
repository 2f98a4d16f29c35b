"""Queries that validate, apply, monitor and train the anomaly model."""

from pyspark.sql import DataFrame, SparkSession

from authrisk.analytics import models, verdicts
from authrisk.operators.logins import (
    apply_rules,
    decide_logins,
    login_features,
    add_login_history,
    score_logins,
)
from authrisk.plans import models as model_jobs
from authrisk.queries.trial import run_job
from authrisk.runtime import materialize_for_reuse
from authrisk.settings import Settings, Thresholds
from authrisk.sources.inputs import Inputs


def _with_model_folder(spark: SparkSession, data_dir: str) -> Inputs:
    """Return inputs with the uploaded models exported in the deployment layout, one file per model."""
    exported = run_job(model_jobs.export_models, Inputs(spark, data_dir))
    return Inputs(spark, data_dir, models=f"{exported.root}/models")


def _labelled_logins(inputs: Inputs) -> DataFrame:
    """Score the labelled logins. Unlabelled logins contribute to login history but skip model inference."""
    labelled = verdicts.attach_verdicts(
        apply_rules(add_login_history(inputs.logins)), inputs.read("login_labels")
    )
    return decide_logins(
        labelled.where("is_attack IS NOT NULL"), Thresholds(), inputs.schedule
    )


def validate_forests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every model file so that corrupt or unsafe models are never applied."""
    return run_job(
        model_jobs.validate_forests, _with_model_folder(spark, data_dir)
    ).read("model_verdicts")


def import_forests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the tree nodes of every valid model."""
    return (
        run_job(model_jobs.import_forests, _with_model_folder(spark, data_dir))
        .read("forest_nodes")
        .drop("depth")
    )


def model_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active model at each login and the number of failed loads since it was activated."""
    return run_job(model_jobs.model_as_of, Inputs(spark, data_dir)).read("login_models")


def forest_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current model's anomaly score for each login with a user, or no rows if there is no model."""
    inputs = Inputs(spark, data_dir)
    scored = inputs.schedule.current().score(login_features(inputs.logins))
    return scored.where("model_id IS NOT NULL").select("seq", "model_id", "ml_score")


def explain_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the feature that drives the current model's score for each anomalous login."""
    inputs = Inputs(spark, data_dir)
    return models.explain_model_scores(
        materialize_for_reuse(login_features(inputs.logins)), inputs.schedule.current()
    )


def shadow_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the login decisions each valid model would make with the actual decisions."""
    inputs = Inputs(spark, data_dir)
    return models.shadow_model_comparison(
        score_logins(inputs.logins, model=inputs.schedule), inputs.forests()
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure week-over-week drift in each feature's distribution, which indicates when to retrain."""
    return models.feature_drift(login_features(Inputs(spark, data_dir).logins))


def forest_leaf_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the login distribution over the current model's leaves, to find unused and crowded shallow leaves."""
    inputs = Inputs(spark, data_dir)
    return models.forest_leaf_coverage(inputs.logins, inputs.schedule.current())


def detection_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use analyst labels to evaluate how well rule, model and blended scores separate attacks from genuine logins."""
    return verdicts.detection_quality(
        _labelled_logins(Inputs(spark, data_dir)), ["rule_score", "ml_score", "score"]
    )


def calibrate_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return thresholds that cap the false positive rate at 1, 5, 10 and 25 percent, and the attacks each catches."""
    return verdicts.calibrate_thresholds(
        _labelled_logins(Inputs(spark, data_dir)), [1, 5, 10, 25]
    )


def train_isolation_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train an isolation forest on all logins, publish it as a model file and return its nodes."""
    return run_job(model_jobs.train_isolation_forest, Inputs(spark, data_dir)).read(
        "trained_nodes"
    )


def retrain_and_rescore(
    spark: SparkSession, data_dir: str, train_before: int = 1742169600
) -> DataFrame:
    """Train a forest on logins before `train_before` (default: 17 March 2025) and rescore the remaining logins."""
    tables = run_job(
        model_jobs.retrain_and_rescore,
        Inputs(spark, data_dir),
        Settings(train_before=train_before),
    )
    return tables.read("trial_decisions").select(
        "seq", "user_id", "rule_score", "ml_score", "score", "decision"
    )


def fit_score_weights(
    spark: SparkSession, data_dir: str, train_before: int = 1742774400
) -> DataFrame:
    """Fit on labels before `train_before` (default: 24 March 2025) and predict attack probabilities from then on."""
    tables = run_job(
        model_jobs.fit_score_weights,
        Inputs(spark, data_dir),
        Settings(train_before=train_before),
    )
    return tables.read("attack_probabilities")
