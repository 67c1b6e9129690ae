"""Tests for the models on held-out data and with insufficient training data."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import UTC, datetime

from repoledger.models import issue_labels, pull_merges, recommendations
from repoledger.plans.collaboration import TRAINING_CUTOFF
from repoledger.plans.discovery import STAR_TRAINING_CUTOFF
from repoledger.sources.tables import load_table
from tests.building import make_event, make_events_df
from tests.comparing import assert_same_rows, query_with_shared_sql, collect_rows

BEFORE_ALL_EVENTS = datetime(2019, 1, 1, tzinfo=UTC)


def test_merge_predictions_meet_auc_threshold_on_held_out_pull_requests(
    spark, large_dir, tmp_path
):
    events_df = load_table(spark, large_dir, "event_store")
    result = pull_merges.backtest(events_df, TRAINING_CUTOFF, str(tmp_path / "model"))
    held_out = query_with_shared_sql(
        """
        SELECT repo_id, integer_at(payload, 'number') AS number,
               first(flag_at(payload, 'pull_request.merged') ORDER BY event_id DESC) FILTER (action = 'closed')
        FROM repo_events
        WHERE type = 'PullRequestEvent' AND number IS NOT NULL AND created_at IS NOT NULL
        GROUP BY repo_id, number
        HAVING arg_min(created_at, event_id) FILTER (action = 'opened') >= TIMESTAMP '2019-09-01'
        """,
        large_dir,
    )
    assert_same_rows(result.predictions.drop("probability"), held_out)

    predictions = collect_rows(result.predictions.select("merged", "probability"))
    positives, negatives = (
        [probability for label, probability in predictions if label is target]
        for target in (True, False)
    )
    auc = sum(pos > neg for pos in positives for neg in negatives) / (
        len(positives) * len(negatives)
    )
    assert auc >= 0.70
    assert abs(result.metrics["area_under_roc"] - auc) < 0.01


def test_label_suggestions_outperform_majority_class_baseline(
    spark, large_dir, tmp_path
):
    events_df = load_table(spark, large_dir, "event_store")
    result = issue_labels.backtest(events_df, TRAINING_CUTOFF, str(tmp_path / "model"))
    held_out = query_with_shared_sql(
        f"""
        SELECT repo_id, integer_at(payload, 'issue.number') AS number,
               arg_min(name, event_id) FILTER (action = 'labeled' AND name IN {issue_labels.LABELS})
        FROM (SELECT *, text_at(payload, 'label.name') AS name FROM repo_events)
        WHERE type = 'IssuesEvent' AND number IS NOT NULL AND created_at IS NOT NULL
        GROUP BY repo_id, number
        HAVING arg_min(created_at, event_id) FILTER (action = 'opened') >= TIMESTAMP '2019-09-01'
        """,
        large_dir,
    )
    assert_same_rows(result.predictions.select("repo_id", "number", "label"), held_out)
    label_counts = Counter(label for *_, label in held_out if label)
    assert (
        result.metrics["accuracy"]
        >= max(label_counts.values()) / label_counts.total() + 0.15
    )


def test_classifiers_predict_uniform_probabilities_without_training_data(
    spark, tmp_path
):
    payload = {"action": "opened", "number": 1, "issue": {"number": 2}}
    events_df = make_events_df(
        spark,
        make_event(1, "PullRequestEvent", payload),
        make_event(2, "IssuesEvent", payload),
    )
    merge_result = pull_merges.backtest(
        events_df, BEFORE_ALL_EVENTS, str(tmp_path / "merges")
    )
    assert collect_rows(merge_result.predictions) == [(1, 1, None, 0.5)]
    label_result = issue_labels.backtest(
        events_df, BEFORE_ALL_EVENTS, str(tmp_path / "labels")
    )
    assert collect_rows(label_result.predictions) == [(1, 2, None, "bug", 0.25)]


def test_recommendations_exclude_starred_repos_and_outperform_popularity_baseline(
    spark, large_dir, tmp_path
):
    train_stars = defaultdict(set)
    held_out_stars = defaultdict(set)
    for user, repo, is_train in query_with_shared_sql(
        "SELECT actor_id, repo_id, min(created_at) < TIMESTAMP '2019-10-01' FROM repo_events"
        " WHERE type = 'WatchEvent' AND actor_id IS NOT NULL AND created_at IS NOT NULL GROUP BY ALL",
        large_dir,
    ):
        (train_stars if is_train else held_out_stars)[user].add(repo)
    events_df = load_table(spark, large_dir, "event_store")
    result = recommendations.backtest(
        events_df, STAR_TRAINING_CUTOFF, str(tmp_path / "model")
    )

    scores_by_user = defaultdict(dict)
    for user, _, repo, score in sorted(collect_rows(result.predictions)):
        scores_by_user[user][repo] = score
    candidates = set().union(*train_stars.values())
    assert set(scores_by_user) == set(train_stars)
    for user, scores in scores_by_user.items():
        assert len(scores) == 10
        assert set(scores) <= candidates - train_stars[user]
        assert list(scores.values()) == sorted(scores.values(), reverse=True)
    assert result.metrics["hits"] == sum(
        bool(held_out_stars[user] & set(scores))
        for user, scores in scores_by_user.items()
    )
    assert result.metrics["hits"] > result.metrics["most_starred_hits"]


def test_recommends_all_candidates_when_fewer_than_limit(spark, tmp_path):
    stars = [(1, 1), (2, 1), (2, 2), (3, 1), (3, 2), (3, 3)]
    events_df = make_events_df(
        spark,
        *(
            make_event(id_, "WatchEvent", repo=repo, actor={"id": user})
            for id_, (user, repo) in enumerate(stars)
        ),
    )
    result = recommendations.backtest(
        events_df, STAR_TRAINING_CUTOFF, str(tmp_path / "model")
    )
    assert_same_rows(
        result.predictions.drop("score"), [(1, 1, 2), (1, 2, 3), (2, 1, 3)]
    )
