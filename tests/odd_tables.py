"""Generate small test tables with far more edge cases than real data.

The tables are derived from a directory of sample tables. IDs are reduced to a low cardinality so
that entities collide and form cycles, and values throughout the JSON are replaced with values of
the wrong type or structure. All corruption is synthetic.
"""

from __future__ import annotations

import json
import random
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from repoledger.sources.tables import SCHEMAS

_INVALID_VALUES = (
    None,
    "",
    "7",
    "true",
    7,
    -3,
    True,
    1.5,
    [],
    ["x"],
    {},
    {"id": "1"},
    '{"id":1,"sha":"a"}',
    2**63,
)
_TIMES = (
    *(
        "2019-07-01T00:00:00Z",
        "2019-06-30T17:00:00-07:00",
        "2019-07-01T00:30:00Z",
        "2019-07-01T01:00:00.000001Z",
    ),
    *(
        "2018-12-29T23:59:59Z",
        "2018-12-30T00:00:00Z",
        "2019-12-28T23:59:59.9999999Z",
        "2019-12-29T00:00:00Z",
    ),
    *(
        "2019-03-10T10:30:00+23:00",
        "1969-12-31T23:59:59.5Z",
        "2019-02-30T00:00:00Z",
        "2019-07-01T24:00:00Z",
    ),
    *(
        "2019-07-01",
        "2019-07-01 00:00:00Z",
        "2019-07-01T00:00:00",
        "2019-07-01T00:00:00Z\n",
        "1561939200",
    ),
    *(1561939200, 0, -1, 10**15),
)
_TEXTS = (
    "Cache TIMEOUT cache_key caches",
    "\U0001d400cache \U0001f680 timeout\ncache",
    "fixes #1, Closes #2 prefixes #3 #04 #1234567890123456789",
    "@Alice a@bob @@carol @d-e @\u212aelvin mi-MI",
    'quote " and \\ backslash',
    "\uffff",
    "\U00010000",
)
_ID_CARDINALITY = 40
_NUMBER_CARDINALITY = 4
_SHAS = ("", "0" * 40, "f" * 101, *"abcdefgh")


def write_corrupted_tables(sample_dir: str, target_dir: Path, seed: int = 0) -> str:
    """Write corrupted copies of the sample tables and return the output directory."""
    corruptor = _RowCorruptor(random.Random(seed))
    for name in SCHEMAS:
        sample = pq.read_table(f"{sample_dir}/{name}.parquet")
        corrupt_row = getattr(corruptor, name, dict)
        corrupted = pa.Table.from_pylist(
            [corrupt_row(row) for row in sample.to_pylist()], sample.schema
        )
        pq.write_table(corrupted, target_dir / f"{name}.parquet")
    return str(target_dir)


def write_empty_tables(sample_dir: str, target_dir: Path) -> str:
    """Write empty tables with the sample schemas and return the output directory."""
    for name in SCHEMAS:
        pq.write_table(
            pq.read_schema(f"{sample_dir}/{name}.parquet").empty_table(),
            target_dir / f"{name}.parquet",
        )
    return str(target_dir)


class _RowCorruptor:
    """Return corrupted copies of rows. Each public method is named after the table it handles."""

    def __init__(self, rng: random.Random) -> None:
        self._chance = rng

    def event_store(self, row: dict) -> dict:
        return row | {"repo_id": self._repo_id(), "data": self._document(row["data"])}

    def hook_store(self, row: dict) -> dict:
        tied_ts = datetime(2019, 11, 1, self._chance.randrange(3), tzinfo=UTC)
        received_at = tied_ts if self._sometimes(0.3) else row["received_at"]
        return row | {
            "received_at": received_at,
            "payload": self._document(row["payload"]),
        }

    def archive_lines(self, row: dict) -> dict:
        return row | {"line": self._raw_text(row["line"])}

    def poll_pages(self, row: dict) -> dict:
        return row | {"body": row["body"] and self._raw_text(row["body"])}

    def repo_subscriptions(self, row: dict) -> dict:
        created_at = (
            datetime(2019, 7, 1, tzinfo=UTC)
            if self._sometimes(0.3)
            else row["created_at"]
        )
        return self._with_nulls(row | {"created_at": created_at}) | {
            "user_id": self._id(),
            "repo_id": self._repo_id(),
        }

    def traffic_hits(self, row: dict) -> dict:
        boundary_ts = self._chance.choice(
            [datetime(2019, 12, 18, tzinfo=UTC), datetime(2020, 1, 1, tzinfo=UTC)]
        )
        return self._with_nulls(
            row | {"ts": boundary_ts if self._sometimes(0.1) else row["ts"]}
        ) | {"repo_id": self._repo_id()}

    def _sometimes(self, probability: float) -> bool:
        return self._chance.random() < probability

    def _id(self) -> int:
        return self._chance.randrange(_ID_CARDINALITY)

    def _repo_id(self) -> int:
        return 1 if self._sometimes(1 / 3) else self._id()

    def _with_nulls(self, row: dict) -> dict:
        return {
            name: None if self._sometimes(0.05) else value
            for name, value in row.items()
        }

    def _raw_text(self, text: str) -> str:
        try:
            corrupted = self._document(text)
        except ValueError:
            return text
        if self._sometimes(0.9):
            return corrupted
        templates = ("{0} x", "{0}{0}", "{0},{0}", "{0}]", "{0}}}", " \t{0} ", "[{0}]")
        variants = [
            *(template.format(corrupted) for template in templates),
            corrupted[:-1],
            corrupted.replace('"', "'"),
            json.dumps(corrupted),
        ]
        return self._chance.choice(variants)

    def _document(self, text: str) -> str:
        serialized = json.dumps(
            self._inside(json.loads(text)), ensure_ascii=self._sometimes(0.5)
        )
        return (
            serialized.replace('Event"', '\\u0045vent"')
            if self._sometimes(0.05)
            else serialized
        )

    def _inside(self, value: object) -> object:
        if isinstance(value, dict):
            return {
                key: self._value(key, member)
                for key, member in value.items()
                if self._sometimes(0.99)
            }
        if isinstance(value, list):
            return [self._value("", element) for element in value]
        return value

    def _value(self, key: str, value: object) -> object:
        if self._sometimes(0.03):
            return self._chance.choice(_INVALID_VALUES)
        if key == "id" and isinstance(value, int):
            return self._id()
        if key == "id" and isinstance(value, str) and self._sometimes(0.2):
            return f"{self._id():03d}"
        if key == "number":
            return self._chance.randrange(_NUMBER_CARDINALITY)
        if key == "action" and self._sometimes(0.05):
            return "deleted"
        if key.endswith(("_at", "_on", "timestamp")) and self._sometimes(0.3):
            return self._chance.choice(_TIMES)
        if key in ("sha", "head_sha", "after", "before") and self._sometimes(0.3):
            return self._chance.choice(_SHAS)
        if key in (
            "message",
            "body",
            "title",
            "description",
            "login",
            "email",
        ) and self._sometimes(0.15):
            return self._chance.choice(_TEXTS)
        return self._inside(value)
