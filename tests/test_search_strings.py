"""Tests for parsing and running free-form search queries."""

from __future__ import annotations

import math

import pytest

from repoledger.plans import discovery
from repoledger.reports.saved_searches import run_saved_searches
from repoledger.reports.search_strings import (
    run_searches,
    parse_search,
    build_search_items,
)
from tests.building import NOON, make_deliveries_df, make_event, make_df, make_events_df
from tests.comparing import assert_same_rows, collect_rows


def test_keywords_phrases_qualifiers_and_negation(spark):
    issue = {
        "number": 7,
        "title": "Cache timeout",
        "state": "open",
        "comments": 3,
        "created_at": NOON,
    }
    events_df = make_events_df(
        spark,
        make_event(
            1, "IssuesEvent", {"issue": issue | {"labels": [{"name": "Help wanted"}]}}
        ),
        make_event(
            2,
            "PushEvent",
            {"commits": [{"sha": "a", "message": "timeout: fix the cache"}]},
        ),
    )
    repository = {
        "id": 1,
        "name": "tiny-cache",
        "language": "C",
        "stargazers_count": 12,
        "topics": ["fast"],
        "pushed_at": NOON,
    }
    deliveries_df = make_deliveries_df(
        spark, "label", {"repository": repository, "label": {"id": 5, "name": "cache"}}
    )
    expected = {
        "cache": {"repository", "commit", "issue", "label"},
        "CACHE timeout": {"commit", "issue"},
        '"cache timeout"': {"issue"},
        "cache -timeout -is:label": {"repository"},
        'label:"help wanted" state:open comments:1..3': {"issue"},
        "language:c topic:fast stars:>=12 -fork:true": {
            "repository",
            "commit",
            "issue",
            "label",
        },
        "created:2019-06-01 repo:1": {"commit", "issue"},
        '"timeout:fix"': {"commit"},
        "cache IS:Open -is:pr": {"issue"},
        "timeout is:issue language:c pushed:>=2018-01-01 stars:>=12": {"issue"},
        "ann": {"user"},
    }
    kinds_by_query = {}
    results_df = run_searches(
        build_search_items(events_df, deliveries_df),
        [*expected, "stars:>12", "pushed:<2019-06-01"],
    )
    for query, kind in collect_rows(results_df.select("search", "kind")):
        kinds_by_query.setdefault(query, set()).add(kind)
    assert kinds_by_query == expected


def test_results_sort_by_qualifier_and_include_match_offset(spark):
    repositories = [(1, "a cache", 5), (2, "cache cache", None), (3, "my old cache", 2)]
    snapshots = (
        {"repository": {"id": repo_id, "name": name, "forks_count": n_forks}}
        for repo_id, name, n_forks in repositories
    )
    items_df = build_search_items(
        make_events_df(spark), make_deliveries_df(spark, "push", *snapshots)
    )
    results_df = run_searches(items_df, ["cache"], sort="forks", order="asc")
    assert sorted(
        collect_rows(results_df.select("position", "item_id", "first_offset"))
    ) == [
        (1, "3", 7),
        (2, "1", 2),
        (3, "2", 0),
    ]


def test_saved_searches_return_first_page_and_flag_invalid_queries(spark):
    def make_issue_event(number, repo_id, **fields):
        return make_event(
            number,
            "IssueCommentEvent",
            {"issue": {"number": number, **fields}},
            repo_id,
        )

    events_df = make_events_df(
        spark,
        make_issue_event(
            1,
            1,
            title="Cache timeout",
            state="open",
            comments=1,
            labels=[{"name": "Help wanted"}],
        ),
        make_issue_event(
            2,
            1,
            title="timeout of the cache cache",
            state="closed",
            comments=7,
            pull_request={},
        ),
        make_issue_event(3, 2, title="cache", state="open"),
    )
    repository = {
        "id": 1,
        "full_name": "Ann/Tool",
        "stargazers_count": 12,
        "pushed_at": NOON,
    }
    items_df = build_search_items(
        events_df, make_deliveries_df(spark, "push", {"repository": repository})
    )
    expected_hits = {
        ("issues", "CACHE", None, None, None): ["1:2", "1:1", "2:3"],
        ("issues", "cache", None, "comments", "asc"): ["1:1", "1:2", "2:3"],
        ("issues", "cache", 2, None, None): ["2:3"],
        ("issues", '"cache timeout"\tlabel:"help wanted"', None, None, None): ["1:1"],
        ("issues", "is:pr repo:ann/tool", None, None, None): ["1:2"],
        ("issues", "-stars:>=12", None, None, None): ["2:3"],
        ("issues", "is:open pushed:2019-06-01 -missing", None, None, None): ["1:1"],
        ("repositories", "stars:>12", None, None, None): [],
        ("users", "ann", 99, None, None): ["1"],
    }
    invalid_queries = [
        None,
        " ",
        'a "b',
        "a -",
        "color:red",
        "state:",
        "stars:1.5",
        "pushed:2019-02-30",
    ]
    invalid_requests = [
        *(("issues", query) for query in invalid_queries),
        ("users", "stars:1"),
        (None, "a"),
        ("code", "a"),
    ]
    requests = [
        *expected_hits,
        *((*request, None, None, None) for request in invalid_requests),
    ]
    searches_df = make_df(
        spark,
        [(search_id, *request) for search_id, request in enumerate(requests)],
        "saved_searches",
    )
    expected_rows = []
    for search_id, request in enumerate(requests):
        hits = expected_hits.get(request, [])
        page = [
            (search_id, True, position, len(hits), hit)
            for position, hit in enumerate(hits[:2], 1)
        ]
        expected_rows += page or [(search_id, request in expected_hits, 0, 0, None)]
    assert_same_rows(
        run_saved_searches(items_df, searches_df, page_size=2).drop("title", "score"),
        expected_rows,
    )


def test_scores_match_bm25(spark):
    texts = ["a a b", "a b", "a b c c c c", "b", "c"]
    items_df = make_df(
        spark,
        [("commit", text, text, text) for text in texts],
        "`is` STRING, item_id STRING, title STRING, text STRING",
    )
    mean_length = sum(map(len, texts)) / len(texts)

    def bm25(text, term):
        doc_freq = sum(term in doc for doc in texts)
        term_freq = text.count(term)
        idf = math.log(1 + (len(texts) - doc_freq + 0.5) / (doc_freq + 0.5))
        return (
            idf
            * term_freq
            * 2.2
            / (term_freq + 1.2 * (0.25 + 0.75 * len(text) / mean_length))
        )

    hits = sorted(
        collect_rows(
            run_searches(items_df, ["a b"]).select("position", "item_id", "score")
        )
    )
    assert hits == [
        (position, text, pytest.approx(bm25(text, "a") + bm25(text, "b")))
        for position, text in enumerate(texts[:3], 1)
    ]


def test_keyword_query_matches_commit_search(spark, data_dir):
    results_df = discovery.search_query_strings(spark, data_dir).where(
        "search = 'cache timeout' AND kind = 'commit'"
    )
    commits_df = discovery.search_commits(spark, data_dir).selectExpr(
        "concat(repo_id, ':', sha)"
    )
    assert (
        sorted(collect_rows(results_df.select("item_id")))
        == sorted(collect_rows(commits_df))
        != []
    )


@pytest.mark.parametrize(
    "search", ["", "- ?", "stars:many", "cache color:red", "is:new", "state:"]
)
def test_parse_search_rejects_invalid_query(spark, search):
    with pytest.raises(ValueError):
        parse_search(search)
