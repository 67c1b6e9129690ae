"""Item-based collaborative filtering that recommends repositories from stars.

The model consists of two tables: each repository's nearest neighbours and a popularity ranking.
Only the neighbours of a user's starred repositories are scored, never all repositories. Users
with too few such candidates fall back to popular repositories.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repoledger.models.evaluation import BacktestResult, report_backtest
from repoledger.operators.joins import join_dimension, salted_join
from repoledger.operators.ranking import top_n_per_group, with_position
from repoledger.reports.stars import find_co_starred_repositories, get_stars
from repoledger.scratch import checkpoint

# Added to a repository's star count to shrink neighbour weights that are based on few stars.
_SHRINKAGE = 10

_RANKS_PER_BLOCK = 1000
_USER_REPO_KEY = ["user_id", "repo_id"]


@dataclass(frozen=True)
class StarModel:
    """Recommender backed by ``neighbours`` (``repo_id, other_repo_id, weight``) and ``ranking`` (``repo_id, rank``)."""

    neighbours: DataFrame
    ranking: DataFrame

    @classmethod
    def train(cls, stars: DataFrame, n_neighbours: int = 30) -> StarModel:
        """Train the model on distinct ``user_id, repo_id`` stars.

        Keeps the ``n_neighbours`` most similar repositories of each repository as candidates.
        A weight estimates the probability that a user also stars the neighbour.
        """
        star_counts = stars.groupBy("repo_id").agg(F.count("*").alias("n_stars"))
        weight = F.col("n_common") / (F.col("n_stars") + _SHRINKAGE)
        neighbours = find_co_starred_repositories(stars, n_neighbours).join(
            star_counts, "repo_id"
        )
        ranking = with_position(star_counts, [], [F.desc("n_stars"), "repo_id"], "rank")
        return cls(
            neighbours.select("repo_id", "other_repo_id", weight.alias("weight")),
            ranking.select("repo_id", "rank"),
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> StarModel:
        """Load a saved model."""
        neighbours_reader = spark.read.schema(
            "repo_id BIGINT, other_repo_id BIGINT, weight DOUBLE"
        )
        ranking_reader = spark.read.schema("repo_id BIGINT, rank BIGINT")
        return cls(
            neighbours_reader.parquet(f"{model_dir}/neighbours"),
            ranking_reader.parquet(f"{model_dir}/ranking"),
        )

    def save(self, model_dir: str) -> None:
        """Write the model to a new directory."""
        self.neighbours.write.parquet(f"{model_dir}/neighbours")
        self.ranking.write.parquet(f"{model_dir}/ranking")

    def most_starred(self, stars: DataFrame, limit: int) -> DataFrame:
        """Return the most popular repositories each user has not starred, scored by negated rank."""
        popular = join_dimension(
            _generate_candidate_ranks(stars, limit), self.ranking, ["rank"], "inner"
        )
        scored = popular.select(
            *_USER_REPO_KEY, (-F.col("rank")).cast("double").alias("score")
        )
        return _top_unstarred_repos(scored, stars, limit)

    def recommend(
        self, stars: DataFrame, limit: int, fallback: DataFrame | None = None
    ) -> DataFrame:
        """Return ``user_id, position, repo_id, score`` recommendations for every user in ``stars``."""
        fallback = self.most_starred(stars, limit) if fallback is None else fallback
        neighbour_weights = salted_join(stars, self.neighbours, ["repo_id"]).select(
            "user_id", "other_repo_id", "weight"
        )
        candidates = neighbour_weights.toDF(*_USER_REPO_KEY, "weight").unionByName(
            fallback.select(*_USER_REPO_KEY, "score"), allowMissingColumns=True
        )
        scored = candidates.groupBy(*_USER_REPO_KEY).agg(
            F.coalesce(F.round(F.sum("weight"), 9), F.max("score")).alias("score")
        )
        return _top_unstarred_repos(scored, stars, limit)


def backtest(
    events: DataFrame, cutoff: datetime, model_dir: str, limit: int = 10
) -> BacktestResult:
    """Train on the stars before ``cutoff`` and count the users who later star a recommended repository."""
    all_stars = checkpoint(get_stars(events))
    train_stars = all_stars.where(F.col("starred_at") < cutoff).select(*_USER_REPO_KEY)
    StarModel.train(train_stars).save(model_dir)
    model = StarModel.load(events.sparkSession, model_dir)
    baseline = checkpoint(model.most_starred(train_stars, limit))
    recommended = checkpoint(model.recommend(train_stars, limit, baseline))

    predictions = recommended.withColumn("by_model", F.lit(True)).union(
        baseline.withColumn("by_model", F.lit(False))
    )
    hits = predictions.join(
        all_stars.where(F.col("starred_at") >= cutoff), _USER_REPO_KEY, "left_semi"
    )
    users_with_hits = hits.select("by_model", "user_id").distinct()
    counts = users_with_hits.agg(
        F.count_if("by_model").alias("hits"),
        F.count_if(~F.col("by_model")).alias("most_starred_hits"),
    )
    return report_backtest("star recommendations", recommended, counts.first().asDict())


def _generate_candidate_ranks(stars: DataFrame, limit: int) -> DataFrame:
    """Generate enough ``user_id, rank`` rows that ``limit`` remain after excluding the user's own stars.

    Ranks are generated in blocks, since a bot may need nearly all of them.
    """
    max_ranks = stars.groupBy("user_id").agg((F.count("*") + limit).alias("last"))
    block_starts = F.explode(F.sequence(F.lit(1), "last", F.lit(_RANKS_PER_BLOCK)))
    blocks = max_ranks.withColumn("first", block_starts).repartition("user_id", "first")
    ranks = F.sequence("first", F.least(F.col("first") + _RANKS_PER_BLOCK - 1, "last"))
    return blocks.select("user_id", F.explode(ranks).alias("rank"))


def _top_unstarred_repos(scored: DataFrame, stars: DataFrame, limit: int) -> DataFrame:
    top_repos = top_n_per_group(
        scored.join(stars, _USER_REPO_KEY, "left_anti"),
        ["user_id"],
        [F.desc("score"), "repo_id"],
        limit,
    )
    return top_repos.select("user_id", "position", "repo_id", "score")
