"""CI/CD reports: commit statuses, checks and deployments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repoledger.functions.json_fields import integer, text, timestamp
from repoledger.operators.filters import columns_equal
from repoledger.operators.joins import join_dimension
from repoledger.operators.ranking import with_position
from repoledger.operators.snapshots import latest_per_key
from repoledger.sources.events import DELIVERY_ORDER, read_deliveries

_CHECK_KEY = ("repo_id", "head_sha", "name")
_STATUS_ORDER = ("created_at", "status_id", "delivery_id")


def get_status_history(deliveries: DataFrame) -> DataFrame:
    """Return all statuses reported for each commit, ranked newest first."""
    newest_first = [F.desc(name) for name in _STATUS_ORDER]
    statuses = _read_commit_statuses(deliveries).select(
        "repo_id", "sha", "context", "state", *_STATUS_ORDER
    )
    return with_position(statuses, ["repo_id", "sha"], newest_first)


def combine_commit_statuses(deliveries: DataFrame) -> DataFrame:
    """Aggregate the latest status of each context into one ``state`` per commit.

    The order of precedence is failure, pending, success.
    """
    latest_per_context = (
        _read_commit_statuses(deliveries)
        .groupBy("repo_id", "sha", "context")
        .agg(F.max_by("state", F.struct(*_STATUS_ORDER)).alias("state"))
    )
    counts = latest_per_context.groupBy("repo_id", "sha").agg(
        F.count("*").alias("total_count"),
        F.count_if(F.col("state").isin("error", "failure")).alias("n_failed"),
        F.count_if(F.col("state") == "pending").alias("n_pending"),
    )
    state = (
        F.when(F.col("n_failed") > 0, "failure")
        .when(F.col("n_pending") > 0, "pending")
        .otherwise("success")
    )
    return counts.select(
        "repo_id", "sha", state.alias("state"), "total_count", "n_failed", "n_pending"
    )


def list_check_runs(
    deliveries: DataFrame,
    name: str | None = None,
    status: str | None = None,
    app_id: int | None = None,
    suite_id: int | None = None,
    latest_only: bool = True,
) -> DataFrame:
    """List the check runs that match the filters.

    With ``latest_only``, keep one run per commit and check name, preferring the most recently
    completed. A run's completed snapshot takes precedence over an in-progress one, regardless of
    arrival order. ``n_runs`` is the number of matching runs that each row represents.
    """
    snapshots = read_deliveries(
        deliveries,
        "check_run",
        run_id=integer("check_run.id"),
        head_sha=text("check_run.head_sha"),
        name=text("check_run.name"),
        status=text("check_run.status"),
        conclusion=text("check_run.conclusion"),
        app_id=integer("check_run.app.id"),
        suite_id=integer("check_run.check_suite.id"),
        started_at=timestamp("check_run.started_at"),
        completed_at=timestamp("check_run.completed_at"),
    )
    run_key = [*_CHECK_KEY, "run_id"]
    latest = latest_per_key(
        snapshots.dropna(subset=run_key), run_key, ["completed_at", *DELIVERY_ORDER]
    )
    filtered = latest.where(
        columns_equal(name=name, status=status, app_id=app_id, suite_id=suite_id)
    )
    runs = filtered.select(
        *run_key, "status", "conclusion", "app_id", "started_at", "completed_at"
    )
    if latest_only:
        return latest_per_key(
            runs, _CHECK_KEY, ["completed_at", "run_id"], n_runs=F.count("*")
        )
    return runs.withColumn("n_runs", F.lit(1).cast("bigint"))


def list_check_suites(deliveries: DataFrame, app_id: int | None = None) -> DataFrame:
    """List check suites with their total and completed run counts. ``completed`` is a terminal status."""
    is_completed = F.col("status").eqNullSafe("completed")
    suite_snapshots = read_deliveries(
        deliveries,
        "check_suite",
        suite_id=integer("check_suite.id"),
        head_sha=text("check_suite.head_sha"),
        app_id=integer("check_suite.app.id"),
        status=text("check_suite.status"),
        conclusion=text("check_suite.conclusion"),
    )
    suites = latest_per_key(
        suite_snapshots.dropna(subset="suite_id"),
        ["suite_id"],
        [is_completed, *DELIVERY_ORDER],
    )

    run_snapshots = read_deliveries(
        deliveries,
        "check_run",
        suite_id=integer("check_run.check_suite.id"),
        run_id=integer("check_run.id"),
        status=text("check_run.status"),
    )
    runs = (
        run_snapshots.dropna(subset="run_id")
        .groupBy("suite_id", "run_id")
        .agg(F.bool_or(is_completed).alias("completed"))
    )
    run_counts = runs.groupBy("suite_id").agg(
        F.count("*").alias("n_runs"), F.count_if("completed").alias("n_completed")
    )
    return (
        suites.where(columns_equal(app_id=app_id))
        .join(run_counts, "suite_id", "left")
        .fillna({"n_runs": 0, "n_completed": 0})
        .select(
            "suite_id",
            "repo_id",
            "head_sha",
            "app_id",
            "status",
            "conclusion",
            "n_runs",
            "n_completed",
        )
    )


def list_deployments(
    deliveries: DataFrame,
    sha: str | None = None,
    ref: str | None = None,
    task: str | None = None,
    environment: str | None = None,
) -> DataFrame:
    """List the deployments that match the filters, each with its latest state.

    Includes deployments that appear only in ``deployment_status`` deliveries.
    """
    snapshots = read_deliveries(
        deliveries,
        "deployment",
        "deployment_status",
        deployment_id=integer("deployment.id"),
        **{
            name: text(f"deployment.{name}")
            for name in ("sha", "ref", "task", "environment")
        },
        created_at=timestamp("deployment.created_at"),
        status_id=integer("deployment_status.id"),
        state=text("deployment_status.state"),
        state_at=timestamp("deployment_status.created_at"),
    )
    status_id = F.when(F.col("event_name") == "deployment_status", F.col("status_id"))
    status_order = F.when(
        status_id.isNotNull(), F.struct("state_at", "status_id", "delivery_id")
    )
    record = F.struct("repo_id", "sha", "ref", "task", "environment", "created_at")
    return (
        snapshots.dropna(subset="deployment_id")
        .groupBy("deployment_id")
        .agg(
            F.max_by(record, F.struct(*DELIVERY_ORDER)).alias("record"),
            F.max_by(F.struct("state", "state_at"), status_order).alias("status"),
            F.count_distinct(status_id).alias("n_statuses"),
        )
        .select("deployment_id", "record.*", "status.*", "n_statuses")
        .where(columns_equal(sha=sha, ref=ref, task=task, environment=environment))
    )


def get_deployment_history(deliveries: DataFrame) -> DataFrame:
    """Return each deployment's statuses, deduplicated to the latest delivery and ranked newest first."""
    key = ("deployment_id", "status_id")
    statuses = latest_per_key(
        _read_deployment_statuses(deliveries).dropna(subset=key), key, DELIVERY_ORDER
    )
    history = statuses.select(*key, "repo_id", "environment", "state", "state_at")
    return with_position(
        history, ["deployment_id"], [F.desc("state_at"), F.desc("status_id")]
    )


def compute_deployment_lead_times(deliveries: DataFrame) -> DataFrame:
    """Compute the seconds from a head commit's first push to its first successful deployment per environment."""
    statuses = _read_deployment_statuses(deliveries)
    key = ("repo_id", "sha", "environment")
    successes = statuses.where(F.col("state") == "success").dropna(
        subset=[*key, "state_at"]
    )
    first_deployments = successes.groupBy(*key).agg(
        F.min("state_at").alias("deployed_at")
    )
    pushes = read_deliveries(deliveries, "push", sha=text("after"))
    first_pushes = pushes.groupBy("repo_id", "sha").agg(
        F.min("received_at").alias("pushed_at")
    )
    lead_seconds = (F.unix_micros("deployed_at") - F.unix_micros("pushed_at")) / 1e6
    return join_dimension(first_deployments, first_pushes, ["repo_id", "sha"]).select(
        *key, "pushed_at", "deployed_at", lead_seconds.alias("lead_seconds")
    )


def _read_commit_statuses(deliveries: DataFrame) -> DataFrame:
    text_fields = {name: text(name) for name in ("sha", "context", "state")}
    statuses = read_deliveries(
        deliveries,
        "status",
        status_id=integer("id"),
        created_at=timestamp("created_at"),
        **text_fields,
    )
    return statuses.dropna(subset=["repo_id", "sha"])


def _read_deployment_statuses(deliveries: DataFrame) -> DataFrame:
    return read_deliveries(
        deliveries,
        "deployment_status",
        deployment_id=integer("deployment.id"),
        sha=text("deployment.sha"),
        environment=text("deployment.environment"),
        status_id=integer("deployment_status.id"),
        state=text("deployment_status.state"),
        state_at=timestamp("deployment_status.created_at"),
    )
