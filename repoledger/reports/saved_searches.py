"""Run a table of saved searches in one batch by joining it to an inverted index.

Each request is a row of ``search_id, kind, query, repo_id, sort_by, sort_order``. A query is a list
of terms combined with AND: keywords, quoted phrases and ``name:value`` qualifiers. A leading minus
negates a term. Matching is ASCII case-insensitive.

Items and terms are both tokenized into words and qualifier-value pairs. Each request is joined only
to the items containing its rarest token, and the remaining terms are evaluated on those candidates.
Cost therefore scales with the number of candidates rather than the cross join of requests and items.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repoledger.functions.json_text import with_parsed_column
from repoledger.functions.text import ascii_lower, words
from repoledger.functions.times import utc_day
from repoledger.operators.filters import any_of
from repoledger.operators.joins import join_dimension, salted_join
from repoledger.operators.ranking import descending_sort_key, top_n_per_group
from repoledger.scratch import checkpoint

_REPOSITORY_QUALIFIERS = ("repo", "user", "language", "stars", "pushed")

QUALIFIERS = {
    "repositories": _REPOSITORY_QUALIFIERS,
    "commits": (*_REPOSITORY_QUALIFIERS, "author"),
    "issues": (*_REPOSITORY_QUALIFIERS, "is", "state", "label", "author"),
    "users": (),
    "labels": _REPOSITORY_QUALIFIERS,
}
"""Supported qualifiers for each search kind."""

_SEARCH_KIND_BY_ITEM_TYPE = {
    "repository": "repositories",
    "commit": "commits",
    "issue": "issues",
    "pr": "issues",
    "user": "users",
    "label": "labels",
}
_TERM_PATTERN = r'(?:"[^"]*+"|[^ \t\r\n"])++'
_COMPARISON_PATTERN = r"^[<>]=?"
_MATCH_ALL_TOKEN = "#all"


def run_saved_searches(
    items: DataFrame, searches: DataFrame, page_size: int = 100
) -> DataFrame:
    """Return the first page of hits for each request, with its ``total_count`` across all pages.

    ``items`` comes from :func:`repoledger.reports.search_strings.build_search_items`. Hits are ordered
    by the requested sort, then by ``score``, the number of keyword occurrences in the item. A request
    with no hits gets a single row at position 0, where ``is_valid`` indicates whether it passed validation.
    """
    requests = checkpoint(parse_requests(searches))
    valid_requests = requests.where("is_valid")
    tokenized_items = checkpoint(_with_tokens(items))
    query_tokens = valid_requests.select(
        "search_id", "kind", F.explode("tokens").alias("token")
    )
    postings = tokenized_items.select(
        "kind", "item_id", F.explode("tokens").alias("token")
    )
    postings = checkpoint(
        join_dimension(
            postings,
            query_tokens.select("kind", "token").distinct(),
            ["kind", "token"],
            "left_semi",
        )
    )
    doc_frequencies = postings.groupBy("kind", "token").count()
    rarest_tokens = (
        join_dimension(query_tokens, doc_frequencies, ["kind", "token"])
        .groupBy("search_id", "kind")
        .agg(F.min_by("token", F.struct(F.zeroifnull("count"), "token")).alias("token"))
    )
    candidates = salted_join(postings, rarest_tokens, ["kind", "token"])
    enriched_candidates = join_dimension(
        candidates, valid_requests.drop("kind", "tokens"), ["search_id"], "inner"
    )
    enriched_candidates = join_dimension(
        enriched_candidates, tokenized_items, ["kind", "item_id"], "inner"
    )

    in_scope = F.col("repo_id").isNull() | (F.col("repo_id") == F.col("repo"))
    score = F.size(F.filter("words", lambda word: F.array_contains("keywords", word)))
    hits = enriched_candidates.where(
        in_scope & F.forall("terms", _matches_term)
    ).select(
        "search_id",
        "item_id",
        "title",
        score.cast("bigint").alias("score"),
        _sort_key().alias("sort_key"),
    )
    order_by = [F.asc_nulls_last("sort_key"), F.desc("score"), "item_id"]
    top_hits = top_n_per_group(
        hits, ["search_id"], order_by, page_size, total="total_count"
    )
    return (
        requests.join(top_hits, "search_id", "left")
        .select(
            "search_id",
            "is_valid",
            "position",
            "total_count",
            "item_id",
            "title",
            "score",
        )
        .fillna(0, ["position", "total_count"])
    )


def parse_requests(searches: DataFrame) -> DataFrame:
    """Replace ``query`` with its parsed ``terms``, ``keywords``, required ``tokens`` and ``is_valid`` flag."""
    query = F.coalesce(ascii_lower("query"), F.lit(""))
    parsed = with_parsed_column(
        searches,
        "terms",
        F.transform(F.regexp_extract_all(query, F.lit(_TERM_PATTERN), 0), _parse_term),
    )
    parsed = parsed.withColumn(
        "repo_id", F.when(F.col("kind") != "users", F.col("repo_id"))
    )
    positive_terms = F.filter("terms", lambda term: ~term.negated)
    keywords = F.flatten(F.array_compact(positive_terms.words))
    scope_token = F.coalesce(F.concat(F.lit("#"), "repo_id"), F.lit(_MATCH_ALL_TOKEN))
    is_valid = (
        F.col("kind").isin(*QUALIFIERS)
        & (F.regexp_count(query, F.lit('"')) % 2 == 0)
        & (F.size("terms") > 0)
        & F.forall("terms", _is_valid_term)
    )
    tokens = F.concat(
        keywords, F.array_compact(positive_terms.facet), F.array(scope_token)
    )
    derived_columns = {
        "keywords": keywords,
        "tokens": tokens,
        "is_valid": is_valid.eqNullSafe(True),
    }
    return parsed.withColumns(derived_columns).drop("query")


def _parse_term(written: Column) -> Column:
    """Parse a raw query term into a struct.

    Keywords populate ``words``, comparisons populate ``sign`` and ``bound``, and all other
    qualifiers populate ``facet``.
    """
    qualifier = F.regexp_extract(written, "^-?([a-z]+):", 1)
    value = F.regexp_replace(written, '^-?(?:[a-z]+:)?"?|"', "")
    operand = F.regexp_replace(value, _COMPARISON_PATTERN, "")
    is_number = operand.rlike(r"^[0-9]+\z")
    is_date = operand.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z")
    bound = F.when((qualifier == "stars") & is_number, operand.try_cast("bigint")).when(
        (qualifier == "pushed") & is_date, F.unix_date(operand.try_cast("date"))
    )
    is_facet = ~qualifier.isin("", "stars", "pushed") & (value != "")
    return F.struct(
        written.startswith("-").alias("negated"),
        qualifier.alias("qualifier"),
        F.when(qualifier == "", words(value)).alias("words"),
        F.when(is_facet, F.concat_ws(":", qualifier, value)).alias("facet"),
        F.regexp_extract(value, _COMPARISON_PATTERN, 0).alias("sign"),
        bound.alias("bound"),
    )


def _is_valid_term(term: Column) -> Column:
    is_supported = any_of(
        (F.col("kind") == kind) & term.qualifier.isin("", *qualifiers)
        for kind, qualifiers in QUALIFIERS.items()
    )
    return is_supported & (
        term.facet.isNotNull() | term.bound.isNotNull() | (F.array_size(term.words) > 0)
    )


def _with_tokens(items: DataFrame) -> DataFrame:
    facets = [("repo", "full_name"), ("is", "is"), ("is", "state")]
    facets += [(name, name) for name in ("user", "language", "state", "author")]
    scalar_tokens = F.array(
        F.lit(_MATCH_ALL_TOKEN),
        F.concat(F.lit("#"), "repo"),
        *(F.concat(F.lit(f"{name}:"), ascii_lower(column)) for name, column in facets),
    )
    label_tokens = F.transform(
        "label", lambda label: F.concat(F.lit("label:"), ascii_lower(label))
    )
    tokens = F.array_distinct(
        F.array_compact(
            F.concat("words", scalar_tokens, F.coalesce(label_tokens, F.array()))
        )
    )
    search_kind = F.coalesce(
        *(
            F.when(F.col("is") == item_type, kind)
            for item_type, kind in _SEARCH_KIND_BY_ITEM_TYPE.items()
        )
    )
    item_columns = (
        "item_id",
        "title",
        "words",
        "repo",
        "stars",
        "forks",
        "pushed",
        "comments",
        "created",
        "updated",
    )
    return items.withColumn("words", words("text")).select(
        search_kind.alias("kind"), tokens.alias("tokens"), *item_columns
    )


def _matches_term(term: Column) -> Column:
    def join_with_padding(word_array: Column | str) -> Column:
        return F.concat_ws(" ", F.lit(""), word_array, F.lit(""))

    item_value = F.when(term.qualifier == "stars", F.col("stars")).otherwise(
        F.unix_date(utc_day("pushed"))
    )
    matches_comparison = (
        F.when(item_value == term.bound, ~term.sign.isin("<", ">"))
        .when(item_value > term.bound, term.sign.startswith(">"))
        .when(item_value < term.bound, term.sign.startswith("<"))
    )
    matches = (
        F.when(
            term.qualifier == "",
            join_with_padding("words").contains(join_with_padding(term.words)),
        )
        .when(term.facet.isNotNull(), F.array_contains("tokens", term.facet))
        .otherwise(matches_comparison)
    )
    return matches.eqNullSafe(True) != term.negated


def _sort_key() -> Column:
    sort_columns = {
        ("repositories", "stars"): F.col("stars"),
        ("repositories", "forks"): F.col("forks"),
        ("repositories", "updated"): F.unix_micros("updated"),
        ("issues", "comments"): F.col("comments"),
        ("issues", "created"): F.unix_micros("created"),
        ("issues", "updated"): F.unix_micros("updated"),
    }
    sort_value = F.coalesce(
        *(
            F.when((F.col("kind") == kind) & (F.col("sort_by") == sort_by), column)
            for (kind, sort_by), column in sort_columns.items()
        )
    )
    return F.when(F.col("sort_order") == "asc", sort_value).otherwise(
        descending_sort_key(sort_value)
    )
