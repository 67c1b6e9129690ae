"""Storage for accepted webhook deliveries and a quarantine for rejected requests."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repoledger.operators.inserts import deduplicate_new_rows
from repoledger.scratch import checkpoint_and_measure
from repoledger.sources.tables import SCHEMAS
from repoledger.sources.webhooks import validate_requests
from repoledger.warehouse.tables import AppendTable

logger = logging.getLogger(__name__)


class DeliveryStore:
    """Manages the ``deliveries`` and ``quarantine`` tables under one root directory."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.deliveries = AppendTable(
            spark, f"{root}/deliveries", SCHEMAS["hook_store"]
        )
        quarantine_schema = (
            f"{SCHEMAS['hook_requests']}, reason STRING, fingerprint STRING"
        )
        self.quarantine = AppendTable(spark, f"{root}/quarantine", quarantine_schema)

    def ingest(self, requests: DataFrame, secrets: DataFrame) -> DataFrame:
        """Store valid requests, quarantine the rest, and return the newly inserted deliveries.

        An existing ``delivery_id`` is never overwritten. For a new id, the earliest accepted request
        is kept. Rejected requests are excluded from deduplication, so a forged request cannot
        displace a real delivery. Ingestion is idempotent for both tables.
        """
        is_rejected = F.col("reason").isNotNull()
        content_to_store = {
            "body": F.when(is_rejected, F.col("body")),
            "payload": F.when(~is_rejected, F.col("payload")),
        }
        validated, metrics = checkpoint_and_measure(
            validate_requests(requests, secrets).withColumns(content_to_store),
            n_requests=F.count("*"),
            n_refused=F.count("reason"),
            since=F.min(F.unix_micros("received_at")),
        )
        min_received_at = F.timestamp_micros(F.lit(metrics.pop("since")).cast("bigint"))
        logger.info("webhook requests: %s", metrics)

        request_struct = F.struct(
            F.unix_micros("received_at"), *requests.drop("received_at").columns
        )
        fingerprint = F.sha2(F.to_json(request_struct), 256)
        rejected = validated.where(is_rejected).withColumn("fingerprint", fingerprint)
        if metrics["n_refused"]:
            quarantined = self.quarantine.read().where(
                F.col("received_at") >= min_received_at
            )
            self.quarantine.append(
                rejected.join(quarantined, "fingerprint", "left_anti")
            )

        accepted = validated.where(~is_rejected).select(*self.deliveries.schema.names)
        version = self.deliveries.next_version()
        new_deliveries = deduplicate_new_rows(
            accepted,
            self.deliveries.read_reaching,
            "delivery_id",
            ["received_at", "event_name", "payload"],
        )
        self.deliveries.write(version, new_deliveries)
        return self.deliveries.read_added(version - 1, version)
