"""Predict a new issue's label from its title and body using naive Bayes."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repoledger.functions.json_fields import integer, text
from repoledger.functions.text import words
from repoledger.models.evaluation import BacktestResult, report_backtest
from repoledger.reports.issues import ISSUE_KEY
from repoledger.scratch import checkpoint, checkpoint_and_measure
from repoledger.sources.events import filter_repository_events, read_events

LABELS = ("bug", "enhancement", "question", "documentation")


def build_issue_examples(events: DataFrame) -> DataFrame:
    """Build one example per opened issue.

    ``words`` comes from the first ``opened`` event, and ``label`` is the earliest assigned label
    that is in :data:`LABELS`.
    """
    issue_events = read_events(
        filter_repository_events(events),
        "created_at",
        types=["IssuesEvent"],
        action=text("action"),
        number=integer("issue.number"),
        title=text("issue.title"),
        body=text("issue.body"),
        label=text("label.name"),
    )
    is_open_event = F.col("action") == "opened"
    is_label_event = (F.col("action") == "labeled") & F.col("label").isin(*LABELS)
    open_event = F.struct(
        F.col("created_at").alias("opened_at"),
        F.concat_ws(" ", "title", "body").alias("text"),
    )
    label_event = F.struct(F.col("created_at").alias("labelled_at"), "label")
    return (
        issue_events.where(is_open_event | is_label_event)
        .dropna(subset=["number", "created_at"])
        .groupBy(*ISSUE_KEY)
        .agg(
            F.min_by(open_event, F.when(is_open_event, F.col("event_id"))).alias(
                "opening"
            ),
            F.min_by(label_event, F.when(is_label_event, F.col("event_id"))).alias(
                "labelling"
            ),
        )
        .dropna(subset="opening")
        .select(
            *ISSUE_KEY,
            "opening.opened_at",
            words("opening.text").alias("words"),
            "labelling.*",
        )
    )


def train(examples: DataFrame, n_buckets: int = 1 << 18) -> PipelineModel:
    """Fit the classifier on the labelled examples' term counts, hashed into ``n_buckets`` features.

    Class weights equalize the total word count per label. Without them, smoothing over the many
    empty buckets would bias every word towards the majority class. One empty example is added per
    label so that the model includes every class even if there is no training data.
    """
    labels = F.lit(list(LABELS))
    labelled = examples.dropna(subset="label")
    word_counts = dict(
        map(tuple, labelled.groupBy("label").agg(F.sum(F.size("words") + 1)).collect())
    )
    class_weights = (
        F.when(
            F.col("label") == label,
            sum(word_counts.values()) / len(word_counts) / n_words,
        )
        for label, n_words in word_counts.items()
    )
    weighted = labelled.select(
        "label", "words", F.coalesce(*class_weights, F.lit(1.0)).alias("weight")
    )
    one_row = examples.sparkSession.range(1, numPartitions=1)
    pseudo_examples = one_row.select(F.explode(labels), F.array(), F.lit(1.0))
    training_data = weighted.union(pseudo_examples).withColumn(
        "class", F.array_position(labels, F.col("label")) - 1
    )
    hashing_tf = HashingTF(
        numFeatures=n_buckets, inputCol="words", outputCol="features"
    )
    classifier = NaiveBayes(labelCol="class", weightCol="weight")
    return Pipeline(stages=[hashing_tf, classifier]).fit(training_data)


def predict(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """Return ``repo_id, number, label, predicted, confidence`` for each example."""
    return model.transform(examples).select(
        *ISSUE_KEY,
        "label",
        F.get(F.lit(list(LABELS)), F.col("prediction").cast("int")).alias("predicted"),
        F.array_max(vector_to_array(F.col("probability"))).alias("confidence"),
    )


def backtest(events: DataFrame, cutoff: datetime, model_dir: str) -> BacktestResult:
    """Train on issues labelled before ``cutoff`` and evaluate on those opened at or after it.

    The model is saved to ``model_dir`` and reloaded for prediction.
    """
    examples = checkpoint(build_issue_examples(events))
    train(
        examples.where((F.col("opened_at") < cutoff) & (F.col("labelled_at") < cutoff))
    ).save(model_dir)
    predictions, metrics = checkpoint_and_measure(
        predict(
            PipelineModel.load(model_dir), examples.where(F.col("opened_at") >= cutoff)
        ),
        accuracy=F.avg((F.col("predicted") == F.col("label")).cast("double")),
        n_labelled=F.count("label"),
    )
    return report_backtest("issue label model", predictions, metrics)
