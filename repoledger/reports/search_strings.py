"""Full-text search over repositories, commits, issues, users and labels, ranked by BM25.

A query string is a list of terms combined with AND. A leading minus negates a term.

==========================  ==================================================================
``cache``                   a keyword
``"cache timeout"``         an exact phrase
``is:issue``                ``repository``, ``commit``, ``issue``, ``pr``, ``user`` or ``label``,
                            or the state ``open`` or ``closed``
``label:"help wanted"``     also ``state``, ``author``, ``assignee``, ``language``, ``topic``,
                            ``user`` (the owner), ``fork`` and ``repo`` (an ID or full name)
``stars:>=10``              also ``forks`` and ``comments``; with ``<``, ``>=``, ``1..5`` and so on
``created:>2019-06-30``     also ``updated`` and ``pushed``: UTC dates, with the same comparisons
==========================  ==================================================================

Commits, issues and labels inherit their repository's qualifiers. Unknown qualifiers raise
``ValueError``.
"""

from __future__ import annotations

import math
import operator
import re
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repoledger.functions.json_text import with_parsed_column
from repoledger.functions.text import (
    ascii_lower,
    normalize_keyword,
    has_phrase,
    first_keyword_offset,
    extract_keywords,
    split_words,
)
from repoledger.functions.times import utc_day
from repoledger.operators.commits import MAX_COMMITS_PER_PUSH, extract_distinct_commits
from repoledger.operators.filters import all_of, any_of, choice
from repoledger.operators.joins import join_dimension
from repoledger.operators.ranking import with_position
from repoledger.reports.accounts import current_users
from repoledger.reports.issues import get_latest_issue_snapshots
from repoledger.reports.repositories import current_labels, current_repositories
from repoledger.scratch import checkpoint, checkpoint_and_measure

_TERM_PATTERN = re.compile(r'(-?)(?:([A-Za-z]+):)?(?:"([^"]*)"|(\S*))')
_COMPARISONS = {
    ">=": operator.ge,
    "<=": operator.le,
    ">": operator.gt,
    "<": operator.lt,
}

# Maps each text qualifier to its columns. An item matches if any of them equals the qualifier's value.
_TEXT_QUALIFIERS = {
    "is": ("is", "state"),
    "repo": ("repo", "full_name"),
    **{
        name: (name,)
        for name in ("state", "author", "assignee", "language", "user", "fork")
    },
}
_IS_VALUES = dict.fromkeys(
    ["repository", "commit", "issue", "pr", "user", "label", "open", "closed"]
)
_LIST_QUALIFIERS = ("label", "topic")
_RANGE_QUALIFIERS = {
    **dict.fromkeys(["stars", "forks", "comments"], int),
    **dict.fromkeys(["created", "updated", "pushed"], date.fromisoformat),
}
_REPOSITORY_QUALIFIERS = {
    "full_name": "full_name",
    "user": "owner_login",
    "language": "language",
    "topic": "topics",
    "fork": "is_fork",
    "stars": "stargazers_count",
    "forks": "forks_count",
    "pushed": "pushed_at",
}

# Standard BM25 defaults: k1 controls term frequency saturation, b controls length normalization.
_BM25_K1 = 1.2
_BM25_B = 0.75


@dataclass(frozen=True)
class ParsedSearch:
    """A parsed query: its filter condition, scoring keywords and negated words used only for filtering."""

    condition: Column
    keywords: set[str]
    excluded: set[str]


def build_search_items(
    events: DataFrame,
    deliveries: DataFrame,
    max_commits: int | None = MAX_COMMITS_PER_PUSH,
) -> DataFrame:
    """Build the search corpus, with ``item_id, title, text`` and one column per qualifier."""
    text_columns = ["name", "description"]
    timestamp_columns = {"created": "created_at", "updated": "updated_at"}
    repositories = checkpoint(
        current_repositories(
            deliveries,
            *text_columns,
            *timestamp_columns.values(),
            *_REPOSITORY_QUALIFIERS.values(),
        )
    )
    item_dfs = [
        _to_search_items(
            repositories,
            "repository",
            ["repo_id"],
            "full_name",
            text_columns,
            repo="repo_id",
            **timestamp_columns,
        ),
        _commit_items(events, max_commits=max_commits),
        _issue_items(events),
        _to_search_items(
            current_users(events),
            "user",
            key=["user_id"],
            title="login",
            texts=["login"],
        ),
        _to_search_items(
            current_labels(deliveries),
            "label",
            ["label_id"],
            "name",
            ["name", "description"],
            repo="repo_id",
        ),
    ]
    items = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), item_dfs
    )
    repo_attributes = repositories.select(
        "repo_id", *_REPOSITORY_QUALIFIERS.values()
    ).toDF("repo", *_REPOSITORY_QUALIFIERS)
    return join_dimension(items, repo_attributes, ["repo"])


def run_searches(
    items: DataFrame, queries: Sequence[str], sort: str = "score", order: str = "desc"
) -> DataFrame:
    """Return all hits for each query string, using a single pass over the items.

    ``sort`` accepts the relevance ``score`` or any range qualifier. ``first_offset`` is the offset
    of the first keyword match in an item's text.
    """
    sort_column = choice(
        "sort", sort, {name: name for name in ("score", *_RANGE_QUALIFIERS)}
    )
    direction = choice(
        "order", order, {"asc": F.asc_nulls_last, "desc": F.desc_nulls_last}
    )
    extra_columns = [] if sort == "score" else [sort_column]
    parsed_queries = {query: parse_search(query) for query in queries}
    vocabulary = sorted(
        {
            word
            for parsed in parsed_queries.values()
            for word in parsed.keywords | parsed.excluded
        }
    )
    count_columns = {word: f"count_{index}" for index, word in enumerate(vocabulary)}
    matched_queries = F.array_compact(
        F.array(
            *(
                F.when(parsed.condition, query)
                for query, parsed in parsed_queries.items()
            )
        )
    )
    item_features = with_parsed_column(
        items, "found", extract_keywords("text", vocabulary)
    ).select(
        *(
            F.col("is").alias("kind"),
            "item_id",
            "title",
            F.length("text").alias("length"),
            matched_queries.alias("searches"),
            "text",
        ),
        *(_term_frequency(word).alias(name) for word, name in count_columns.items()),
        *extra_columns,
    )
    item_features, corpus_stats = checkpoint_and_measure(
        item_features.withColumn("text", F.when(F.size("searches") > 0, F.col("text"))),
        n_items=F.count("*"),
        mean_length=F.avg("length"),
        **{name: F.count_if(F.col(name) > 0) for name in count_columns.values()},
    )

    term_scores = {
        word: _bm25(name, corpus_stats) for word, name in count_columns.items()
    }
    scores = [
        F.when(
            F.col("search") == query,
            sum((term_scores[word] for word in sorted(parsed.keywords)), F.lit(0.0)),
        )
        for query, parsed in parsed_queries.items()
    ]
    offsets = [
        F.when(
            F.col("search") == query,
            first_keyword_offset("text", parsed.keywords).cast("bigint"),
        )
        for query, parsed in parsed_queries.items()
    ]
    hit_columns = {"score": F.coalesce(*scores), "first_offset": F.coalesce(*offsets)}
    hits = item_features.withColumn("search", F.explode("searches")).withColumns(
        hit_columns
    )
    return with_position(
        hits.select("search", "kind", "item_id", "title", *hit_columns, *extra_columns),
        ["search"],
        [direction(sort_column), F.desc("score"), "kind", "item_id"],
        total="total_count",
    )


def parse_search(query: str) -> ParsedSearch:
    """Parse a query string into a filter condition on items, its keywords and its negated words."""
    conditions, keywords, excluded = [], set(), set()
    for negated, qualifier, quoted, unquoted in _TERM_PATTERN.findall(query):
        qualifier, value = qualifier.lower(), quoted or unquoted
        if qualifier == "is":
            choice("is", normalize_keyword(value), _IS_VALUES)
        if qualifier and not value:
            raise ValueError(f"{qualifier}: has no value in {query!r}")
        if qualifier in _TEXT_QUALIFIERS:
            columns = (
                F.col(name).cast("string") for name in _TEXT_QUALIFIERS[qualifier]
            )
            condition = any_of(
                ascii_lower(column) == normalize_keyword(value) for column in columns
            )
        elif qualifier in _LIST_QUALIFIERS:
            condition = F.array_contains(
                F.transform(qualifier, lambda name: ascii_lower(name)),
                normalize_keyword(value),
            )
        elif qualifier in _RANGE_QUALIFIERS:
            condition = _in_range(qualifier, value)
        elif qualifier:
            raise ValueError(
                f"unknown qualifier {qualifier}: in {query!r}; quote it to search for it"
            )
        elif phrase := split_words(value):
            condition = all_of(F.array_contains("found", word) for word in phrase)
            if len(phrase) > 1:
                condition &= has_phrase("text", phrase)
            (excluded if negated else keywords).update(phrase)
        else:
            continue
        conditions.append(condition.eqNullSafe(True) != bool(negated))
    if not conditions:
        raise ValueError(f"nothing to search for in {query!r}")
    return ParsedSearch(all_of(conditions), keywords, excluded)


def _commit_items(events: DataFrame, max_commits: int | None) -> DataFrame:
    commits = extract_distinct_commits(
        events, "message", "author_name", "created_at", max_commits=max_commits
    )
    first_line = F.substring_index("message", "\n", 1)
    qualifiers = {"repo": "repo_id", "author": "author_name", "created": "created_at"}
    return _to_search_items(
        commits, "commit", ["repo_id", "sha"], first_line, ["message"], **qualifiers
    )


def _issue_items(events: DataFrame) -> DataFrame:
    qualifiers = {"author": "creator", "created": "opened_at", "updated": "updated_at"}
    qualifiers |= {name: name for name in ("state", "assignee", "comments")}
    text_columns = ["title", "body"]
    kind = F.when(F.col("is_pull"), "pr").otherwise("issue")
    issues = get_latest_issue_snapshots(
        events, *text_columns, *qualifiers.values(), "labels", "is_pull", "is_deleted"
    )
    qualifiers |= {"repo": "repo_id", "label": "labels.name"}
    return _to_search_items(
        issues.where("NOT is_deleted"),
        kind,
        ["repo_id", "number"],
        "title",
        text_columns,
        **qualifiers,
    )


def _to_search_items(
    rows: DataFrame,
    kind: Column | str,
    key: list[str],
    title: Column | str,
    texts: list[str],
    **qualifiers: Column | str,
) -> DataFrame:
    columns = {
        "is": F.lit(kind),
        "item_id": F.concat_ws(":", *key),
        "title": title,
        "text": F.concat_ws(" ", *texts),
    }
    columns |= qualifiers
    return rows.select(*columns.values()).toDF(*columns)


def _in_range(qualifier: str, range_spec: str) -> Column:
    parse_value = _RANGE_QUALIFIERS[qualifier]
    column = F.col(qualifier) if parse_value is int else utc_day(qualifier)
    for symbol, compare in _COMPARISONS.items():
        if range_spec.startswith(symbol):
            return compare(column, parse_value(range_spec.removeprefix(symbol)))
    low, _, high = range_spec.partition("..")
    return column.between(parse_value(low), parse_value(high or low))


def _term_frequency(word: str) -> Column:
    return F.size("found") - F.size(F.array_remove("found", word))


def _bm25(count_column: str, corpus_stats: dict) -> Column:
    term_freq = F.col(count_column)
    doc_freq = corpus_stats[count_column]
    idf = math.log(1 + (corpus_stats["n_items"] - doc_freq + 0.5) / (doc_freq + 0.5))
    length_norm = (
        1 - _BM25_B + _BM25_B * F.col("length") / (corpus_stats["mean_length"] or 1)
    )
    return idf * term_freq * (_BM25_K1 + 1) / (term_freq + _BM25_K1 * length_norm)
