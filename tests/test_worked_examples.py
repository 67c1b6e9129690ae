"""Test reports against hand-computed results, covering ties, nulls and boundary conditions."""

from __future__ import annotations

from datetime import UTC, date, datetime

import pytest

from repoledger.reports import (
    access,
    accounts,
    builds,
    issues,
    listings,
    pulls,
    repositories,
    statistics,
    traffic,
)
from repoledger.reports.listings import OrganizationIssueFilter, RepositoryFilter
from tests.building import (
    NOON,
    make_deliveries_df,
    make_delivery_row,
    make_event,
    make_df,
    push,
    make_events_df,
)
from tests.comparing import assert_same_rows, collect_rows

SATURDAY_NIGHT = "2019-06-01T23:59:59Z"
SUNDAY_MORNING = "2019-06-01T17:00:00-07:00"
EARLIER_WEEK = date(2019, 5, 26)
LATER_WEEK = date(2019, 6, 2)
MONDAY = datetime(2019, 6, 3, tzinfo=UTC)
BOB = {"id": 2, "login": "bob"}


def make_hook_store_df(spark, *named_payloads: tuple[str, dict]):
    return make_df(
        spark,
        [
            make_delivery_row(minute, *named_payload)
            for minute, named_payload in enumerate(named_payloads)
        ],
        "hook_store",
    )


def merge(event_id: int, number: int, **fields: object) -> dict:
    pull_request = {
        "merged": True,
        "merged_at": SUNDAY_MORNING,
        "user": {"id": 1},
    } | fields
    return make_event(
        event_id, "PullRequestEvent", {"number": number, "pull_request": pull_request}
    )


@pytest.fixture
def work(spark):
    """Return push and pull request events for the statistics reports.

    Ann pushes 2 commits late on Saturday, then the same 2 plus a new one on Sunday. Bob pushes 3.
    """
    return make_events_df(
        spark,
        push(1, 2, created_at=SATURDAY_NIGHT),
        push(1, 2, created_at=SUNDAY_MORNING, id="2"),
        push(3, created_at=SUNDAY_MORNING),
        push(4, created_at="2018-06-03T00:00:00Z", actor=BOB),
        push(5, created_at="2018-06-02T23:59:59Z", actor=BOB),
        push(6, created_at=None, actor=BOB),
        merge(7, 1, additions=99, deletions=99),
        merge(8, 1, additions=10, deletions=4),
        merge(9, 2, additions=5),
        merge(10, 3, additions=7, merged=False),
    )


def test_commit_statistics_deduplicate_by_sha_and_start_weeks_on_sunday(work):
    assert_same_rows(
        statistics.commits_by_hour_of_week(work), [(1, 6, 23, 3), (1, 0, 0, 2)]
    )
    assert_same_rows(
        statistics.commits_by_weekday(work, MONDAY),
        [
            (1, EARLIER_WEEK, 0, 0, 0, 0, 0, 0, 2, 2),
            (1, date(2018, 6, 3), 1, 0, 0, 0, 0, 0, 0, 1),
        ],
    )
    inactive_weeks = [(1, week, 0, 0) for week in range(1, 51)]
    assert_same_rows(
        statistics.owner_participation(work, MONDAY),
        [(1, 0, 1, 0), *inactive_weeks, (1, 51, 2, 2)],
    )


def test_line_changes_use_latest_snapshot_of_merged_pull_requests(work):
    assert collect_rows(statistics.weekly_line_changes(work)) == [
        (1, LATER_WEEK, 15, -4, 2)
    ]
    assert_same_rows(
        statistics.weekly_contributor_stats(work),
        [
            (1, 1, EARLIER_WEEK, 2, 0, 0, 3),
            (1, 1, LATER_WEEK, 1, 15, 4, 3),
            (1, 2, date(2018, 5, 27), 1, 0, 0, 2),
            (1, 2, date(2018, 6, 3), 1, 0, 0, 2),
        ],
    )


def test_contributors_are_keyed_by_email_or_name_and_commit_limit_is_optional(spark):
    authors = [
        {"email": "B@x.example"},
        {"email": "b@x.example", "name": "Bo"},
        {"email": "", "name": "Cy"},
        None,
    ]
    commits = [
        {"sha": str(index), "author": author} for index, author in enumerate(authors)
    ]
    events_df = make_events_df(
        spark, make_event(1, "PushEvent", {"commits": commits}), push(2, 60, repo=2)
    )
    assert_same_rows(
        statistics.rank_contributors(events_df, max_commits=None),
        [
            (1, "b@x.example", 2, 0.5, 1),
            (1, "", 1, 0.25, 2),
            (1, "Cy", 1, 0.25, 3),
            (2, "Ann", 60, 1.0, 1),
        ],
    )


def test_traffic_covers_fourteen_days_and_counts_distinct_visitors_per_period(spark):
    def make_hit(timestamp, visitor_id, path="/a", title=None, referrer=None):
        return (
            1,
            datetime.fromisoformat(f"2019-{timestamp}Z"),
            visitor_id,
            "view",
            path,
            title,
            referrer,
        )

    hits_in_window = [
        make_hit("05-20T00:00", 1, title="Old"),
        make_hit("06-02T23:59", 1, title="New", referrer=""),
    ]
    hits_in_window += [
        make_hit("06-02T10:00", None, "/b", referrer="r"),
        make_hit("06-02T10:00", None, "/b"),
    ]
    hits_df = make_df(
        spark,
        [*hits_in_window, make_hit("05-19T23:59", 8), make_hit("06-03T00:00", 9)],
        "traffic_hits",
    )
    first_day = date(2019, 5, 20)
    assert_same_rows(
        traffic.hits_over_time(hits_df, MONDAY).drop("repo_id", "kind"),
        [
            ("day", first_day, 1, 1),
            ("day", LATER_WEEK, 3, 1),
            ("week", date(2019, 5, 19), 1, 1),
            ("week", LATER_WEEK, 3, 1),
            ("total", first_day, 4, 1),
        ],
    )
    assert_same_rows(
        traffic.top_referrers_and_paths(hits_df, MONDAY).drop("repo_id"),
        [
            ("path", 1, "/a", "New", 2, 1),
            ("path", 2, "/b", None, 2, 0),
            ("referrer", 1, "r", None, 1, 0),
        ],
    )


def test_user_relations_use_earliest_timestamp_and_latest_login(spark):
    events_df = make_events_df(
        spark,
        make_event(1, "WatchEvent"),
        make_event(2, "WatchEvent", created_at=None, actor={"id": 1, "login": "anna"}),
        make_event(
            3, "MemberEvent", {"action": "added", "member": BOB}, created_at=None
        ),
        make_event(4, "MemberEvent", {"action": "removed", "member": {"id": 3}}),
        make_event(5, "ForkEvent", repo=0),
    )
    assert_same_rows(
        repositories.get_user_relations(events_df),
        [
            ("star", 1, 1, "anna", datetime(2019, 6, 1, 12), 2),
            ("collaborator", 1, 2, "bob", None, 1),
        ],
    )
    repo_user_pairs_df = make_df(
        spark, [(1, 1), (1, 1), (1, 3), (1, None)], "repo_id BIGINT, user_id BIGINT"
    )
    assert_same_rows(
        access.check_relations(repo_user_pairs_df, events_df),
        [(1, 1, True, False), (1, 3, False, False)],
    )


def test_milestones_without_due_date_or_issues_sort_last(spark):
    def make_milestone(milestone_id, **fields):
        return {"milestone": {"id": milestone_id, "state": "open", **fields}}

    deliveries_df = make_deliveries_df(
        spark,
        "milestone",
        make_milestone(1, open_issues=0, closed_issues=0),
        make_milestone(3, due_on=NOON, open_issues=3, closed_issues=1),
        make_milestone(2, due_on=1559390400, open_issues=0, closed_issues=2),
        make_milestone(4),
        make_milestone(4, state="closed"),
    )
    columns = ("milestone_id", "completeness", "due_position", "completeness_position")
    assert_same_rows(
        issues.list_milestones(deliveries_df).select(*columns),
        [(1, None, 3, 3), (2, 1.0, 1, 2), (3, 0.25, 2, 1)],
    )


def test_combined_status_uses_latest_status_per_context(spark):
    status_rows = [
        ("a", "x", "success", 2),
        ("a", "x", "failure", 1),
        ("a", "y", "pending", 3),
    ]
    status_rows += [
        ("b", "x", "error", 4),
        ("b", "y", "pending", 5),
        ("c", "x", "success", 6),
    ]
    statuses = (
        dict(zip(("sha", "context", "state", "id"), row, strict=True), created_at=NOON)
        for row in status_rows
    )
    assert_same_rows(
        builds.combine_commit_statuses(
            make_deliveries_df(spark, "status", *statuses)
        ).drop("repo_id"),
        [
            ("a", "pending", 2, 0, 1),
            ("b", "failure", 2, 1, 1),
            ("c", "success", 1, 0, 0),
        ],
    )


def test_comment_preserves_review_verdict_and_change_request_blocks_merge(spark):
    def make_pull_request(number, sha, **fields):
        return (
            "pull_request",
            {
                "number": number,
                "pull_request": {"state": "open", "head": {"sha": sha}, **fields},
            },
        )

    def make_review(review_id, number, user_id, state):
        review = {
            "id": review_id,
            "user": {"id": user_id},
            "state": state,
            "submitted_at": NOON,
        }
        return "pull_request_review", {
            "pull_request": {"number": number},
            "review": review,
        }

    deliveries_df = make_hook_store_df(
        spark,
        *(
            make_pull_request(1, "a"),
            make_pull_request(2, "a"),
            make_pull_request(3, "a", draft=True),
            make_pull_request(4, "b"),
        ),
        *(
            make_review(1, 1, 7, "changes_requested"),
            make_review(2, 1, 7, "APPROVED"),
            make_review(3, 1, 7, "commented"),
        ),
        *(
            make_review(4, 2, 7, "approved"),
            make_review(5, 2, 8, "changes_requested"),
            make_review(6, 3, 7, "approved"),
        ),
        ("status", {"sha": "a", "context": "x", "state": "success"}),
    )
    verdicts_df = pulls.get_latest_reviewer_verdicts(deliveries_df).where("number = 1")
    assert collect_rows(verdicts_df.select("reviewer_id", "n_reviews", "verdict")) == [
        (7, 3, "approved")
    ]
    assert_same_rows(
        pulls.check_merge_readiness(deliveries_df).drop("repo_id", "head_sha"),
        [
            (1, "success", 1, 0, True),
            (2, "success", 1, 1, False),
            (3, "success", 1, 0, False),
            (4, "none", 0, 0, False),
        ],
    )


def test_reused_repository_name_starts_new_history_period(spark):
    name_observations = [
        (4, 1, "a"),
        (1, 2, "a"),
        (2, 2, "b"),
        (3, 3, "a"),
        (5, 4, None),
    ]
    events = (
        make_event(event_id, "WatchEvent", created_at=f"2019-06-0{day}T00:00:00Z")
        | {"repo": {"id": 1, "name": name}}
        for event_id, day, name in name_observations
    )
    june_1, june_2, june_3 = (datetime(2019, 6, day) for day in (1, 2, 3))
    assert_same_rows(
        repositories.build_name_history(make_events_df(spark, *events)).drop("repo_id"),
        [
            (1, "a", june_1, june_2, 2),
            (2, "b", june_2, june_3, 1),
            (3, "a", june_3, None, 1),
        ],
    )


def test_site_metrics_count_each_entity_once_in_its_latest_state(spark):
    issue_changes = [
        (1, "opened", "open"),
        (1, "closed", "closed"),
        (2, "opened", "open"),
        (2, "deleted", "open"),
    ]
    issue_events = (
        make_event(
            event_id,
            "IssuesEvent",
            {"action": action, "issue": {"number": number, "state": state}},
        )
        for event_id, (number, action, state) in enumerate(issue_changes)
    )
    events_df = make_events_df(
        spark,
        *issue_events,
        merge(5, 1),
        push(6, repo=2, org={"id": 5}),
        push(7, repo=0, actor=BOB),
    )
    metrics = dict(
        collect_rows(
            accounts.compute_site_metrics(
                events_df, make_deliveries_df(spark, "milestone")
            )
        )
    )
    metrics_equal_to_one = (
        "org_repos",
        "total_users",
        "total_orgs",
        "total_pushes",
        "total_issues",
        "closed_issues",
    )
    assert {name: value for name, value in metrics.items() if value} == {
        "total_repos": 2,
        **dict.fromkeys((*metrics_equal_to_one, "total_pulls", "merged_pulls"), 1),
    }


def test_account_repositories_are_filtered_by_type_and_sorted(spark):
    repo_rows = [
        (1, 1, "a", False),
        (2, 1, "ab", True),
        (3, 1, None, None),
        (4, 2, "z", True),
    ]
    snapshots = (
        {
            "repository": {
                "id": repo_id,
                "owner": {"id": owner_id},
                "full_name": full_name,
                "private": is_private,
                "updated_at": repo_id,
            }
        }
        for repo_id, owner_id, full_name, is_private in repo_rows
    )
    events_df = make_events_df(
        spark,
        *(
            make_event(
                repo_id,
                "MemberEvent",
                {"action": "added", "member": {"id": 1}},
                repo_id,
            )
            for repo_id in (1, 4)
        ),
    )
    requests = {
        "all": RepositoryFilter(type="all", direction="desc"),
        "private": RepositoryFilter(type="private"),
        "public": RepositoryFilter(type="public", sort="updated"),
    }
    result_df = listings.list_account_repositories(
        make_deliveries_df(spark, "push", *snapshots), events_df, requests
    )
    actual_rows = sorted(
        collect_rows(
            result_df.where("account_id = 1").select("request", "position", "repo_id")
        )
    )
    assert [repo_id for *_, repo_id in actual_rows] == [4, 2, 1, 3, 2, 3, 1]


def test_organization_issues_are_filtered_by_user_role(spark):
    issue = {
        "number": 1,
        "state": "open",
        "user": {"id": 1},
        "body": "@Bob, @bob",
        "assignee": {"id": 3},
    }
    issue["assignees"] = [{"id": 3}, {"id": 4}, None]
    events_df = make_events_df(
        spark,
        make_event(1, "IssuesEvent", {"issue": issue}, org={"id": 9}),
        make_event(2, "IssuesEvent", {"issue": issue}, 2, actor=BOB),
    )
    expected = [
        ("all", 0),
        ("created", 1),
        ("mentioned", 2),
        ("assigned", 3),
        ("assigned", 4),
        ("subscribed", 5),
    ]
    requests = {role: OrganizationIssueFilter(filter=role) for role, _ in expected}
    subscriptions_df = make_df(
        spark, [(5, 1), (5, 1), (6, 2)], "user_id BIGINT, repo_id BIGINT"
    )
    assert_same_rows(
        listings.list_organization_issues(events_df, requests, subscriptions_df).select(
            "request", "user_id"
        ),
        expected,
    )


def test_child_teams_inherit_grants_and_highest_permission_takes_precedence(spark):
    deliveries_df = make_hook_store_df(
        spark,
        ("team", {"team": {"id": 1, "permission": "admin"}}),
        ("team", {"team": {"id": 2, "permission": "push", "parent": {"id": 1}}}),
        ("team", {"team": {"id": 3, "parent": {"id": 2}}}),
        ("team_add", {"team": {"id": 2}}),
        *(
            (
                "membership",
                {"action": "added", "team": {"id": team_id}, "member": {"id": user_id}},
            )
            for team_id, user_id in ((1, 6), (3, 7), (3, 8))
        ),
        ("push", {"repository": {"id": 1, "owner": {"id": 8, "type": "User"}}}),
    )
    assert_same_rows(
        access.list_team_repositories(deliveries_df).drop("full_name"),
        [(1, 0, None, None), (2, 1, 1, 0), (3, 1, 1, 1)],
    )
    assert_same_rows(
        access.resolve_repository_access(deliveries_df, make_events_df(spark)),
        [(1, 7, "write", False, False, True), (1, 8, "admin", True, False, True)],
    )
