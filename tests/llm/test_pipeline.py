"""Tests that each corpus pipeline stage filters out exactly the expected documents."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from repoledger.llm.__main__ import main
from tests.llm.corpora import make_documents_df, junk, prose


def write_tables(
    folder, texts: list[str], labels: list[int], benchmark_items: list[str]
) -> str:
    tables = {
        "documents": ("doc_id", "text", pa.array(texts, pa.string())),
        "labels": ("doc_id", "quality", pa.array(labels, pa.int32())),
        "benchmark": ("item_id", "text", pa.array(benchmark_items, pa.string())),
    }
    for table_name, (key_column, value_column, values) in tables.items():
        table = pa.table(
            {key_column: pa.array(range(len(values)), pa.int64()), value_column: values}
        )
        pq.write_table(table, folder / f"{table_name}.parquet")
    return str(folder)


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    benchmark_item = prose(900, 30)
    long_text = prose(901, 6000)
    clean_rows = [*enumerate(map(prose, range(200))), (800, long_text)]
    dropped_by_stage = {
        "quality_rules": [
            *((seed, junk(seed)) for seed in range(200, 240)),
            (801, None),
            (802, ""),
            (803, "la " * 99),
        ],
        "quality_classifier": [
            (seed, prose(seed).replace(" ", "\n")) for seed in range(300, 360)
        ],
        "simhash_near_dedup": [
            (804, long_text + " end"),
            (805, prose(5).lower().capitalize()),
            (806, prose(6)),
        ],
        "benchmark_decontamination": [
            (807, f"{prose(902, 900)} {benchmark_item} {prose(903)}")
        ],
    }
    data_dir = write_tables(tmp_path, [], [1] * 200 + [0] * 40, [benchmark_item])
    rows = [
        *clean_rows,
        clean_rows[0],
        *(row for stage_rows in dropped_by_stage.values() for row in stage_rows),
    ]
    docs_df, remaining_ids = make_documents_df(spark, rows), {
        doc_id for doc_id, _ in rows
    }
    for stage_name, stage in corpus_pipeline.STAGES[:-1]:
        filtered_df = stage(spark, docs_df, data_dir)
        assert filtered_df.columns == docs_df.columns
        filtered_df.write.parquet(str(tmp_path / stage_name))
        docs_df = spark.read.parquet(str(tmp_path / stage_name))
        remaining_ids -= {doc_id for doc_id, _ in dropped_by_stage[stage_name]}
        assert {row.doc_id for row in docs_df.collect()} == remaining_ids, stage_name
    encoded_rows = corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir).collect()
    assert sorted(row.doc_id for row in encoded_rows) == [
        doc_id for doc_id, _ in clean_rows
    ]
    assert all(row.n_tokens == len(row.token_ids) > 100 for row in encoded_rows)


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_tables(tmp_path, [], [], [])).collect() == []
    )


def test_cli_runs_single_job(spark, tmp_path):
    data_dir = write_tables(tmp_path, ["Released under the MIT License."], [], [])
    main(["license_scan", data_dir, "--output", str(tmp_path / "found")])
    assert spark.read.parquet(str(tmp_path / "found")).first().license == "MIT"
