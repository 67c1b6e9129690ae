"""Backtest results and metric logging."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class BacktestResult:
    """Predictions and metrics for the holdout period. A metric is ``None`` if labels are missing."""

    predictions: DataFrame
    metrics: dict[str, float | None]


def report_backtest(
    model_name: str, predictions: DataFrame, metrics: dict[str, float | None]
) -> BacktestResult:
    """Log a model's metrics and return them with its predictions."""
    logger.info("%s on held-out data: %s", model_name, metrics)
    return BacktestResult(predictions, metrics)
