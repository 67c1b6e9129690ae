"""Tests for optional report parameters: filtering, sorting and pagination."""

from __future__ import annotations

from datetime import UTC, datetime

import pytest

from repoledger.reports import (
    accounts,
    builds,
    feeds,
    history,
    issues,
    pulls,
    repositories,
    search,
)
from repoledger.reports.issues import IssueFilter
from repoledger.reports.pulls import PullFilter
from tests.building import (
    START,
    make_deliveries_df,
    make_event,
    make_df,
    push,
    make_events_df,
)
from tests.comparing import assert_same_rows, collect_rows

JUNE_2 = datetime(2019, 6, 2, tzinfo=UTC)


def june_timestamp(day):
    return f"2019-06-{day:02d}T00:00:00Z"


def collect_ranked_values(df, column):
    return [value for _, value in sorted(collect_rows(df.select("position", column)))]


def collect_ranked_per_request(df):
    numbers_by_request = {}
    for request, _, number in sorted(
        collect_rows(df.select("request", "position", "number"))
    ):
        numbers_by_request.setdefault(request, []).append(number)
    return numbers_by_request


@pytest.fixture(scope="module")
def issue_events(spark):
    issue_overrides = [
        {
            "labels": [{"name": "bug"}, {"name": "ui"}],
            "milestone": {"number": 4},
            "comments": 5,
            "body": "cache",
        },
        {
            "labels": [{"name": "bug"}],
            "assignee": {"login": "bo"},
            "body": "Cache, cache @Cy",
        },
        {
            "state": "closed",
            "user": {"login": "di"},
            "comments": 1,
            "body": "cache x@cy",
        },
    ]
    snapshots = [
        {
            "number": number,
            "state": "open",
            "created_at": june_timestamp(number),
            "updated_at": june_timestamp(4 - number),
        }
        | overrides
        for number, overrides in enumerate(issue_overrides, 1)
    ]
    return make_events_df(
        spark,
        *(
            make_event(issue["number"], "IssuesEvent", {"issue": issue})
            for issue in snapshots
        ),
    )


def test_issue_filters_and_sorts(issue_events):
    cases = {
        "default": (IssueFilter(), [2, 1]),
        "oldest": (IssueFilter(state="all", direction="asc"), [1, 2, 3]),
        "both labels": (IssueFilter(labels=("bug", "ui")), [1]),
        "milestone": (IssueFilter(milestone=4), [1]),
        "any milestone": (IssueFilter(milestone="*"), [1]),
        "assignee": (IssueFilter(assignee="bo"), [2]),
        "unassigned": (IssueFilter(state="all", assignee="none"), [3, 1]),
        "creator": (IssueFilter(state="closed", creator="di"), [3]),
        "mentioned": (IssueFilter(state="all", mentioned="CY"), [2]),
        "since": (IssueFilter(state="all", since=JUNE_2, sort="updated"), [1, 2]),
        "quietest": (
            IssueFilter(state="all", sort="comments", direction="asc"),
            [3, 1, 2],
        ),
    }
    issues_df = issues.list_issues(
        issue_events, {name: issue_filter for name, (issue_filter, _) in cases.items()}
    )
    assert collect_ranked_per_request(issues_df) == {
        name: numbers for name, (_, numbers) in cases.items()
    }


def test_invalid_option_error_lists_valid_options(issue_events):
    with pytest.raises(ValueError, match="created, updated, comments"):
        issues.list_issues(issue_events, {"wrong": IssueFilter(sort="stars")})


def test_pull_filters_and_sorts(spark):
    def make_pull_event(number):
        pull = {
            "state": "open",
            "created_at": june_timestamp(number),
            "comments": number,
            "head": {"label": f"ann:b{number}"},
        }
        return make_event(
            number, "PullRequestEvent", {"number": number, "pull_request": pull}
        )

    requests = {
        "head": PullFilter(head="ann:b1"),
        "longest": PullFilter(sort="long-running", direction="desc"),
        "least popular": PullFilter(sort="popularity"),
        "newest": PullFilter(),
    }
    pulls_df = pulls.list_pulls(
        make_events_df(spark, make_pull_event(1), make_pull_event(2)), requests
    )
    assert collect_ranked_per_request(pulls_df) == {
        "head": [1],
        "longest": [1, 2],
        "least popular": [1, 2],
        "newest": [2, 1],
    }


def test_comment_filters_and_sorts(spark):
    def make_comment_event(number, event_type="IssueCommentEvent"):
        return make_event(
            number,
            event_type,
            {"comment": {"id": number, "updated_at": june_timestamp(number)}},
        )

    events_df = make_events_df(
        spark,
        make_comment_event(1),
        make_comment_event(2),
        make_comment_event(3),
        make_comment_event(4, "CommitCommentEvent"),
    )
    comments_df = issues.list_comments(
        events_df, kind="issue", since=JUNE_2, sort="updated", direction="desc"
    )
    assert collect_ranked_values(comments_df, "comment_id") == [3, 2]


def test_repository_feed_pagination(spark):
    events_df = make_events_df(
        spark, *(push(event_id, repo=1 + event_id % 2) for event_id in range(10))
    )
    assert collect_ranked_values(
        feeds.build_repository_feeds(events_df, repo_id=1, page=2, page_size=2),
        "event_id",
    ) == [4, 2]


def test_feed_page_filters_by_organization_or_user(spark):
    events_df = make_events_df(
        spark, push(1, org={"id": 5}), push(2, actor={"id": 2}), push(3, public=False)
    )

    def collect_event_ids(**options):
        return [
            row[0] for row in collect_rows(feeds.get_feed_page(events_df, **options))
        ]

    assert collect_event_ids(org_id=5) == collect_event_ids(page=2, page_size=1) == [1]
    assert collect_event_ids(actor_id=1, public_only=False) == [3, 1]


def test_account_cursor_returns_matching_page(spark):
    events_df = make_events_df(
        spark,
        *(push(event_id, actor={"id": event_id * 10}) for event_id in range(1, 6)),
    )
    second_page_df = accounts.paginate_accounts(events_df, page_size=2).where(
        "page = 2"
    )
    assert_same_rows(
        second_page_df.select("account_id", "since_id"), [(30, 20), (40, 20)]
    )
    cursor_page_df = accounts.list_accounts_after(
        events_df, "user", since_id=20, page_size=2
    )
    assert collect_rows(cursor_page_df.select("account_id")) == [(30,), (40,)]


def test_received_feed_defaults_to_starred_repositories(spark):
    star_event = make_event(
        1, "WatchEvent", actor={"id": 2}, created_at=june_timestamp(2)
    )
    events_df = make_events_df(
        spark,
        star_event,
        push(2, created_at=june_timestamp(1)),
        push(3, created_at=june_timestamp(3)),
    )
    assert collect_rows(
        feeds.build_received_feeds(events_df).select("user_id", "event_id")
    ) == [(2, 3)]


def test_received_feed_returns_full_page_after_excluding_own_events(spark):
    other_user_events = [push(event_id, actor={"id": 2}) for event_id in (1, 2, 3)]
    events_df = make_events_df(
        spark,
        *other_user_events,
        push(4, public=False, actor={"id": 2}),
        *(push(event_id) for event_id in range(10, 20)),
    )
    follows_df = make_df(
        spark,
        [(1, 1, START), (2, 1, START)],
        "user_id BIGINT, repo_id BIGINT, since TIMESTAMP",
    )
    received_df = feeds.build_received_feeds(events_df, follows_df, page_size=2).select(
        "user_id", "event_id", "total_count"
    )
    assert_same_rows(received_df, [(1, 3, 3), (1, 2, 3), (2, 19, 10), (2, 18, 10)])
    with_private_df = feeds.build_received_feeds(
        events_df, follows_df.where("user_id = 1"), page_size=2, public_only=False
    )
    assert collect_ranked_values(with_private_df, "event_id") == [4, 3]


def test_check_run_filters(spark):
    def make_check_run_payload(run_id, status, app_id=1, **overrides):
        return {
            "check_run": {
                "id": run_id,
                "head_sha": "a",
                "name": "lint",
                "status": status,
                "app": {"id": app_id},
                **overrides,
            }
        }

    deliveries_df = make_deliveries_df(
        spark,
        "check_run",
        make_check_run_payload(1, "completed", completed_at=june_timestamp(1)),
        make_check_run_payload(1, "queued"),
        make_check_run_payload(2, "queued", 2),
    )

    def collect_check_runs(**options):
        return sorted(
            collect_rows(
                builds.list_check_runs(deliveries_df, **options).select(
                    "run_id", "status"
                )
            )
        )

    assert collect_check_runs() == [(1, "completed")]
    assert collect_check_runs(latest_only=False) == [(1, "completed"), (2, "queued")]
    assert (
        collect_check_runs(status="queued")
        == collect_check_runs(app_id=2)
        == [(2, "queued")]
    )
    assert collect_check_runs(name="build") == []


def test_deployment_filters(spark):
    environments = enumerate(["staging", "production"])
    deliveries_df = make_deliveries_df(
        spark,
        "deployment",
        *(
            {"deployment": {"id": deployment_id, "environment": environment}}
            for deployment_id, environment in environments
        ),
    )
    assert collect_rows(
        builds.list_deployments(deliveries_df, environment="production").select(
            "deployment_id"
        )
    ) == [(1,)]


def test_release_tag_and_latest_only_filters(spark):
    def make_release_event(number, **overrides):
        release = {
            "id": number,
            "tag_name": f"v{number}",
            "published_at": june_timestamp(number),
            **overrides,
        }
        return make_event(number, "ReleaseEvent", {"release": release})

    events_df = make_events_df(
        spark,
        make_release_event(1),
        make_release_event(2),
        make_release_event(3, prerelease=True),
    )
    assert collect_rows(
        repositories.list_releases_with_assets(events_df, latest_only=True).select(
            "tag_name"
        )
    ) == [("v2",)]
    assert collect_rows(
        repositories.list_releases_with_assets(events_df, tag="v1").select("is_latest")
    ) == [(False,)]


def test_commit_history_filters(spark):
    def make_commit(day, author):
        return {
            "id": f"c{day}",
            "timestamp": june_timestamp(day),
            "author": {"name": author},
            "modified": ["a.py", "b.py"],
        }

    deliveries_df = make_deliveries_df(
        spark,
        "push",
        {
            "ref": "refs/heads/dev",
            "commits": [
                make_commit(1, "Ann"),
                make_commit(2, "Ann"),
                make_commit(3, "Bo"),
            ],
        },
    )
    history_df = history.get_path_history(
        deliveries_df, "refs/heads/dev", path="a.py", author="Ann", since=JUNE_2
    )
    assert collect_ranked_values(history_df, "sha") == ["c2"]

    events_df = make_events_df(spark, push(1, 2), push(2, created_at=june_timestamp(3)))
    assert collect_ranked_values(
        history.get_branch_history(events_df, author="Ann", until=JUNE_2), "sha"
    ) == ["1-1", "1-0"]


def test_issue_search_qualifiers_and_sorts(issue_events):
    assert collect_ranked_values(
        search.find_issues(issue_events, ["CACHE"]), "number"
    ) == [2, 1, 3]
    assert collect_ranked_values(
        search.find_issues(issue_events, ["cache"], labels=["bug"], sort="comments"),
        "number",
    ) == [1, 2]
    assert collect_ranked_values(
        search.find_issues(issue_events, ["cache"], author="di"), "number"
    ) == [3]
    assert search.find_issues(issue_events, ["c.che"]).isEmpty()


def test_repository_search_qualifiers(spark):
    repo_overrides = [
        {"language": "C"},
        {"language": "C", "fork": True},
        {"language": "Go"},
    ]
    snapshots = [
        {
            "repository": {
                "id": repo_id,
                "name": "cache",
                "forks_count": repo_id,
                **overrides,
            }
        }
        for repo_id, overrides in enumerate(repo_overrides)
    ]
    results_df = search.find_repositories(
        make_deliveries_df(spark, "ping", *snapshots),
        ["cache"],
        include_forks=True,
        language="C",
        sort="forks",
    )
    assert collect_ranked_values(results_df, "repo_id") == [1, 0]
