"""Predict a pull request's merge probability from its ``opened`` event using logistic regression."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repoledger.models.evaluation import BacktestResult, report_backtest
from repoledger.reports.pulls import PULL_KEY, parse_pull_events
from repoledger.scratch import checkpoint, checkpoint_and_measure
from repoledger.sources.events import filter_repository_events

_SIZE_COLUMNS = (
    "additions",
    "deletions",
    "changed_files",
    "n_commits",
    "n_labels",
    "body_length",
)
_FLAG_COLUMNS = ("draft", "mergeable")
_ASSOCIATIONS = ("OWNER", "MEMBER", "COLLABORATOR", "CONTRIBUTOR")
_N_FEATURES = 2 * len(_SIZE_COLUMNS) + len(_FLAG_COLUMNS) + len(_ASSOCIATIONS)


def build_pull_request_examples(events: DataFrame) -> DataFrame:
    """Build one example per opened pull request.

    ``features`` comes from the first ``opened`` event and ``merged`` from the last ``closed`` event.
    """
    feature_fields = (
        "additions",
        "deletions",
        "changed_files",
        "n_commits",
        "n_labels",
        "body",
        "author_association",
        *_FLAG_COLUMNS,
    )
    pull_events = parse_pull_events(
        filter_repository_events(events), "merged", *feature_fields
    ).dropna(subset=["number", "created_at"])
    open_event = F.struct(
        F.col("created_at").alias("opened_at"), _build_features().alias("features")
    )
    close_event = F.struct(F.col("created_at").alias("closed_at"), "merged")
    return (
        pull_events.withColumn("body_length", F.length("body"))
        .groupBy(*PULL_KEY)
        .agg(
            F.min_by(
                open_event, F.when(F.col("action") == "opened", F.col("event_id"))
            ).alias("opening"),
            F.max_by(
                close_event, F.when(F.col("action") == "closed", F.col("event_id"))
            ).alias("closing"),
        )
        .dropna(subset="opening")
        .select(*PULL_KEY, "opening.*", "closing.*")
    )


def train(examples: DataFrame) -> LogisticRegressionModel:
    """Fit the model to the examples with a known outcome.

    One all-zero example per class acts as a prior, so a small or single-class training set yields
    conservative probabilities rather than an error.
    """
    labelled = examples.dropna(subset="merged").select(
        F.col("merged").cast("double").alias("label"), "features"
    )
    pseudo_examples = examples.sparkSession.range(2, numPartitions=1).select(
        "id", F.array_repeat(F.lit(0.0), _N_FEATURES)
    )
    classifier = LogisticRegression(
        regParam=0.01, maxIter=20, tol=1e-4, family="binomial"
    )
    return classifier.fit(_vectorize_features(labelled.union(pseudo_examples)))


def predict(model: LogisticRegressionModel, examples: DataFrame) -> DataFrame:
    """Return ``repo_id, number, merged, probability`` for each example."""
    scored = model.transform(_vectorize_features(examples))
    return scored.select(
        *PULL_KEY,
        "merged",
        vector_to_array(F.col("probability"))[1].alias("probability"),
    )


def backtest(events: DataFrame, cutoff: datetime, model_dir: str) -> BacktestResult:
    """Train on pull requests closed before ``cutoff`` and evaluate on those opened at or after it.

    The model is saved to ``model_dir`` and reloaded for prediction.
    """
    examples = checkpoint(build_pull_request_examples(events))
    train(
        examples.where((F.col("opened_at") < cutoff) & (F.col("closed_at") < cutoff))
    ).save(model_dir)
    predictions, class_counts = checkpoint_and_measure(
        predict(
            LogisticRegressionModel.load(model_dir),
            examples.where(F.col("opened_at") >= cutoff),
        ),
        n_merged=F.count_if("merged"),
        n_refused=F.count_if(~F.col("merged")),
    )
    auc = None
    if all(class_counts.values()):
        labelled = predictions.dropna().withColumn(
            "label", F.col("merged").cast("double")
        )
        auc = BinaryClassificationEvaluator(rawPredictionCol="probability").evaluate(
            labelled
        )
    return report_backtest(
        "pull request merge model", predictions, {"area_under_roc": auc, **class_counts}
    )


def _build_features() -> Column:
    log_sizes = [F.log1p(F.greatest(name, F.lit(0))) for name in _SIZE_COLUMNS]
    indicators = [
        *(F.col(name).isNull() for name in _SIZE_COLUMNS),
        *(F.col(name).eqNullSafe(True) for name in _FLAG_COLUMNS),
        *(
            F.col("author_association").eqNullSafe(association)
            for association in _ASSOCIATIONS
        ),
    ]
    return F.array(*log_sizes, *(indicator.cast("double") for indicator in indicators))


def _vectorize_features(examples: DataFrame) -> DataFrame:
    return examples.withColumn("features", array_to_vector(F.col("features")))
