"""Keyword search over commits, issues, repositories, labels and users.

A hit must contain every keyword as a whole word, and its ``score`` is the total number of keyword
occurrences. All hits are returned, with their ``position`` and ``total_count``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repoledger.functions.json_text import with_parsed_column
from repoledger.functions.text import (
    ascii_lower,
    normalize_keyword,
    first_keyword_offset,
    extract_keywords,
)
from repoledger.operators.commits import MAX_COMMITS_PER_PUSH, extract_distinct_commits
from repoledger.operators.filters import (
    all_of,
    choice,
    columns_equal,
    is_distinct_from,
    in_range,
)
from repoledger.operators.ranking import with_position
from repoledger.reports.accounts import current_users
from repoledger.reports.issues import ISSUE_KEY, current_issues
from repoledger.reports.repositories import current_labels, current_repositories

BEST_MATCH = "best-match"


def match_keywords(
    df: DataFrame, text_columns: Sequence[str], keywords: Sequence[str]
) -> DataFrame:
    """Filter to rows where each keyword appears in at least one of ``text_columns``, and add ``score``."""
    if isinstance(keywords, str) or not keywords:
        raise ValueError("keywords must be a non-empty list of words")
    normalized_keywords = [normalize_keyword(keyword) for keyword in keywords]
    with_matches = with_parsed_column(
        df,
        "_found",
        extract_keywords(F.concat_ws(" ", *text_columns), normalized_keywords),
    )
    hits = with_matches.where(
        all_of(F.array_contains("_found", keyword) for keyword in normalized_keywords)
    )
    return hits.select(*df.columns, F.size("_found").cast("bigint").alias("score"))


def find_commits(
    events: DataFrame,
    keywords: Sequence[str],
    max_commits: int | None = MAX_COMMITS_PER_PUSH,
) -> DataFrame:
    """Search commit messages, best match first. ``first_offset`` is the offset of the first keyword match."""
    hits = match_keywords(
        extract_distinct_commits(events, "message", max_commits=max_commits),
        ["message"],
        keywords,
    )
    first_offset = first_keyword_offset("message", keywords)
    hits_with_offset = hits.select(
        "repo_id",
        "sha",
        "event_id",
        "score",
        first_offset.cast("bigint").alias("first_offset"),
    )
    return _rank_hits(hits_with_offset, [F.desc("score"), "repo_id", "sha"])


def find_issues(
    events: DataFrame,
    keywords: Sequence[str],
    state: str | None = None,
    author: str | None = None,
    assignee: str | None = None,
    labels: Sequence[str] = (),
    sort: str = BEST_MATCH,
    direction: str = "desc",
) -> DataFrame:
    """Search current issues by title and body.

    ``sort`` accepts ``best-match``, ``comments``, ``created`` or ``updated``.
    """
    sort_columns = {
        BEST_MATCH: "score",
        "comments": "comments",
        "created": "opened_at",
        "updated": "updated_at",
    }
    sort_column = choice("sort", sort, sort_columns)
    filters = {
        "state": state,
        "creator": author,
        "assignee": assignee,
        "labels": labels or None,
    }
    required_columns = {
        name for name, value in filters.items() if value is not None
    } | {sort_column}
    issues = current_issues(
        events, "title", "body", *sorted(required_columns - {"score"})
    )
    has_labels = all_of(F.array_contains("labels.name", label) for label in labels)
    filtered_issues = issues.where(
        columns_equal(state=state, creator=author, assignee=assignee) & has_labels
    )
    hits = match_keywords(filtered_issues, ["title", "body"], keywords).drop("body")
    ranked_hits = _rank_hits(hits, [_sort_order(sort_column, direction), *ISSUE_KEY])
    return ranked_hits.select(*ISSUE_KEY, "title", "score", "position", "total_count")


def find_repositories(
    deliveries: DataFrame,
    keywords: Sequence[str],
    include_forks: bool = False,
    min_stars: int | None = None,
    language: str | None = None,
    sort: str = BEST_MATCH,
    direction: str = "desc",
) -> DataFrame:
    """Search current repositories by name and description.

    ``sort`` accepts ``best-match``, ``stars``, ``forks`` or ``updated``.
    """
    sort_column = choice(
        "sort",
        sort,
        {
            BEST_MATCH: "score",
            "stars": "stars",
            "forks": "forks_count",
            "updated": "pushed_at",
        },
    )
    fields = (
        "name",
        "description",
        "full_name",
        "language",
        "is_fork",
        "stargazers_count",
        "forks_count",
        "pushed_at",
    )
    repositories = current_repositories(deliveries, *fields).withColumnRenamed(
        "stargazers_count", "stars"
    )
    matches_filters = (
        (is_distinct_from("is_fork", True) | include_forks)
        & in_range("stars", min_stars)
        & columns_equal(language=language)
    )
    hits = match_keywords(
        repositories.where(matches_filters), ["name", "description"], keywords
    ).drop("description")
    ranked_hits = _rank_hits(hits, [_sort_order(sort_column, direction), "repo_id"])
    return ranked_hits.select(
        "repo_id", "full_name", "language", "stars", "score", "position", "total_count"
    )


def find_labels(deliveries: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Search current labels by name and description, ranking hits within each repository."""
    hits = match_keywords(
        current_labels(deliveries), ["name", "description"], keywords
    ).drop("description")
    return with_position(
        hits, ["repo_id"], [F.desc("score"), "label_id"], total="total_count"
    )


def find_users(events: DataFrame, substring: str) -> DataFrame:
    """Find users whose current login contains ``substring``, ranked by most occurrences, then lowest offset."""
    if not substring:
        raise ValueError("the search text must not be empty")
    login = ascii_lower("login")
    search_term = normalize_keyword(substring)
    occurrences = (
        F.length(login) - F.length(F.replace(login, F.lit(search_term)))
    ) / len(search_term)
    hits = current_users(events).where(login.contains(search_term))
    scored_hits = hits.withColumns(
        {
            "score": occurrences.cast("bigint"),
            "first_offset": (F.instr(login, search_term) - 1).cast("bigint"),
        }
    )
    return _rank_hits(scored_hits, [F.desc("score"), "first_offset", "user_id"])


def _sort_order(column: str, direction: str) -> Column:
    return choice(
        "direction", direction, {"asc": F.asc_nulls_last, "desc": F.desc_nulls_last}
    )(column)


def _rank_hits(hits: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    return with_position(hits, [], order_by, total="total_count")
