"""Reconcile a warehouse's commits and daily counts with its events, and repair discrepancies.

The audit makes no assumptions about the cause. It recomputes the commit rows from the events and
compares their hashes with those of the stored rows to detect missing, duplicate and modified rows.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repoledger.operators.commits import (
    DAILY_KEY,
    MASTER_REF,
    count_daily,
    extract_commits,
)
from repoledger.operators.joins import broadcast_if_small
from repoledger.scratch import checkpoint
from repoledger.warehouse.store import Warehouse
from repoledger.warehouse.tables import AppendTable
from repoledger.warehouse.transform import run_pass

logger = logging.getLogger(__name__)

FINDINGS_SCHEMA = """
    repo_id BIGINT, event_id BIGINT, day DATE, repo_name STRING, n_missing BIGINT, n_surplus BIGINT
"""


@dataclass(frozen=True)
class Findings:
    """Audit results: events with mismatched commit rows and days with mismatched counts."""

    events: DataFrame
    days: DataFrame


def repair_warehouse(warehouse: Warehouse, ref: str = MASTER_REF) -> Findings:
    """Finish any pending transform pass, log discrepancies to the ``findings`` table, and repair them.

    Events are not modified. An interrupted repair is completed by the next run. If the audit finds
    no discrepancies, neither the commits nor the daily counts are rewritten.
    """
    run_pass(warehouse, ref)
    audit_log = AppendTable(
        warehouse.spark, f"{warehouse.path}/findings", FINDINGS_SCHEMA
    )
    n_findings = audit_log.append(audit(warehouse, ref))
    latest_audit = audit_log.read_writes(audit_log.writes()[-1:])
    findings = Findings(
        latest_audit.dropna(subset="event_id"), latest_audit.dropna(subset="day")
    )
    if not findings.events.isEmpty():
        _repair_commits(warehouse, findings.events)
    if not findings.days.isEmpty():
        daily_table = warehouse.daily_commits
        target_writes = warehouse.daily_commits.writes()[-1:]
        corrections = findings.days.selectExpr(
            *DAILY_KEY, "repo_name", "n_missing - n_surplus AS num_commits"
        )
        daily_table.rewrite(
            target_writes,
            daily_table.read_writes(target_writes).unionByName(corrections),
        )
    warehouse.publish()
    logger.info("mended %d events and days", n_findings)
    return findings


def audit(warehouse: Warehouse, ref: str = MASTER_REF) -> DataFrame:
    """Count the missing and surplus commits for each mismatched event and day."""
    row_hash = F.xxhash64(
        *(F.struct(F.isnull(name), name) for name in warehouse.commits.schema.names)
    )
    expected = extract_commits(warehouse.events.read(), **warehouse.limits).withColumn(
        "digest", row_hash
    )
    expected = checkpoint(
        expected.select(
            "repo_id",
            "event_id",
            "digest",
            "repo_name",
            "branch",
            "created_at",
            "ingest_batch",
        )
    )
    row_key = ("repo_id", "event_id", "digest")
    actual = warehouse.commits.read().withColumn("digest", row_hash)
    signed_rows = expected.selectExpr(*row_key, "1 AS owed").union(
        actual.selectExpr(*row_key, "-1")
    )
    row_diffs = (
        signed_rows.groupBy(*row_key)
        .agg(F.sum("owed").alias("owed"))
        .where("owed != 0")
    )

    expected_counts = count_daily(expected, ref).selectExpr(
        *DAILY_KEY, "repo_name", "num_commits AS owed"
    )
    signed_counts = expected_counts.union(
        warehouse.daily_commits.read().selectExpr(
            *DAILY_KEY, "repo_name", "-num_commits"
        )
    )
    # Stored counts are negated, so min_by preserves the stored repo_name for an existing day.
    daily_diffs = signed_counts.groupBy(*DAILY_KEY).agg(
        F.min_by("repo_name", "owed").alias("repo_name"), F.sum("owed").alias("owed")
    )
    return (
        row_diffs.unionByName(daily_diffs.where("owed != 0"), allowMissingColumns=True)
        .groupBy("repo_id", "event_id", "day", "repo_name")
        .agg(
            F.expr("sum(greatest(owed, 0))").alias("n_missing"),
            F.expr("sum(greatest(-owed, 0))").alias("n_surplus"),
        )
    )


def _repair_commits(warehouse: Warehouse, mismatched_events: DataFrame) -> None:
    """Delete the events' commit rows from affected versions, and add recomputed rows to the latest version."""
    commits = warehouse.commits
    writes = warehouse.commits.writes()
    mismatched_ids = broadcast_if_small(mismatched_events.select("event_id").distinct())
    version = F.regexp_extract(
        "_metadata.file_path", r"version=(-?\d+)/attempt=\d+/[^/]+$", 1
    )
    event_versions = commits.read().select(
        "event_id", version.cast("bigint").alias("version")
    )
    affected_versions = (
        event_versions.join(mismatched_ids, "event_id", "left_semi")
        .agg(F.collect_set("version"))
        .first()[0]
    )
    for write in writes:
        if write.version in affected_versions or write == writes[-1]:
            repaired = commits.read_writes([write]).join(
                mismatched_ids, "event_id", "left_anti"
            )
            if write == writes[-1]:
                events = warehouse.events.read().join(
                    mismatched_ids, "event_id", "left_semi"
                )
                repaired = repaired.unionByName(
                    extract_commits(events, **warehouse.limits).select(repaired.columns)
                )
            commits.rewrite([write], repaired)
