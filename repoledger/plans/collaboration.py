"""Jobs on issues, pull requests, builds, deployments and teams."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from repoledger.models import issue_labels, pull_merges
from repoledger.reports import builds, estimates, issues, networks, pulls
from repoledger.reports.issues import IssueFilter
from repoledger.reports.pulls import PullFilter
from repoledger.scratch import new_scratch_path
from repoledger.sources.tables import load_table

TRAINING_CUTOFF = datetime(2019, 9, 1, tzinfo=UTC)

ISSUE_LISTS = {
    "open": IssueFilter(),
    "bugs": IssueFilter(state="all", labels=("bug",), assignee="*", sort="comments"),
    "unplanned": IssueFilter(
        milestone="none",
        assignee="none",
        since=datetime(2019, 7, 1, tzinfo=UTC),
        sort="updated",
    ),
}
PULL_LISTS = {
    "open": PullFilter(),
    "closed_master": PullFilter(state="closed", base="master", sort="updated"),
    "popular": PullFilter(state="all", sort="popularity", direction="desc"),
}


def issue_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each repository's open issues, assigned bugs and recently active unplanned issues."""
    return issues.list_issues(load_table(spark, data_dir, "event_store"), ISSUE_LISTS)


def user_issue_inbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the open issues that each user created, is assigned to or is mentioned in."""
    return issues.build_issue_inboxes(load_table(spark, data_dir, "event_store"))


def issue_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the event timeline of each issue and pull request."""
    return issues.timelines(load_table(spark, data_dir, "event_store"))


def comment_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each repository's current issue, review and commit comments with their reactions."""
    return issues.list_comments(load_table(spark, data_dir, "event_store"))


def milestone_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each repository's open milestones by due date and by completeness."""
    return issues.list_milestones(load_table(spark, data_dir, "hook_store"))


def commit_issue_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the issues and pull requests that commit messages reference or close."""
    return issues.extract_issue_references(load_table(spark, data_dir, "event_store"))


def pull_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each repository's pull requests: open, closed against master, and most discussed."""
    return pulls.list_pulls(load_table(spark, data_dir, "event_store"), PULL_LISTS)


def pull_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reviewer's current verdict on each pull request."""
    return pulls.get_latest_reviewer_verdicts(load_table(spark, data_dir, "hook_store"))


def pull_merge_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check which open pull requests have passing builds, are approved and are ready to merge."""
    return pulls.check_merge_readiness(load_table(spark, data_dir, "hook_store"))


def approx_merge_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of pull request time to merge, per month."""
    return estimates.estimate_merge_time_quantiles(
        load_table(spark, data_dir, "event_store")
    )


def commit_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all build statuses reported for each commit, newest first."""
    return builds.get_status_history(load_table(spark, data_dir, "hook_store"))


def combined_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate build statuses into one combined state per commit."""
    return builds.combine_commit_statuses(load_table(spark, data_dir, "hook_store"))


def check_runs_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest check run for each commit and check name."""
    return builds.list_check_runs(load_table(spark, data_dir, "hook_store"))


def check_suite_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each check suite with its status and the progress of its runs."""
    return builds.list_check_suites(load_table(spark, data_dir, "hook_store"))


def deployment_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each deployment with its latest state."""
    return builds.list_deployments(load_table(spark, data_dir, "hook_store"))


def deployment_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status history of each deployment, newest first."""
    return builds.get_deployment_history(load_table(spark, data_dir, "hook_store"))


def push_to_deploy_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lead time from push to deployment for each head commit and environment."""
    return builds.compute_deployment_lead_times(
        load_table(spark, data_dir, "hook_store")
    )


def team_member_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each team's members, including transitive members from nested teams."""
    return networks.resolve_team_members(load_table(spark, data_dir, "hook_store"))


def pull_merge_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on pull requests before the cutoff and predict the merge probability of later ones."""
    events = load_table(spark, data_dir, "event_store")
    return pull_merges.backtest(
        events, TRAINING_CUTOFF, new_scratch_path(spark, "merge-model")
    ).predictions


def issue_label_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on issues before the cutoff and predict a label for each later one."""
    events = load_table(spark, data_dir, "event_store")
    return issue_labels.backtest(
        events, TRAINING_CUTOFF, new_scratch_path(spark, "label-model")
    ).predictions
