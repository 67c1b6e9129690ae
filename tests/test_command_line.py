"""End-to-end tests for the CLI commands."""

from __future__ import annotations

from repoledger.__main__ import main
from repoledger.warehouse.deliveries import DeliveryStore
from repoledger.warehouse.store import Warehouse
from tests.building import write_landing_file, make_page_row, push, write_archive
from tests.comparing import collect_rows


def test_fetch_load_and_live_ingestion(spark, tmp_path):
    host = tmp_path / "host"
    landing = tmp_path / "landing"
    cache = str(tmp_path / "cache")
    root = str(tmp_path / "warehouse")
    write_archive(host, "2019-06-01-1.json.gz", push(1, 2))
    write_landing_file(
        landing, "page", [make_page_row(1, push(1, 2), push(2))], "poll_pages"
    )

    main(
        [
            "fetch",
            f"{host.as_uri()}/",
            "2019-06-01T00",
            "2019-06-01T02",
            cache,
            "--connections",
            "2",
        ]
    )
    main(["load", cache, root])
    main(["live", str(landing), root, "--once"])
    assert collect_rows(
        Warehouse(spark, root).daily_commits.read().select("num_commits")
    ) == [(3,)]

    main(["load", cache, root, "--reset"])
    assert collect_rows(
        Warehouse(spark, root).daily_commits.read().select("num_commits")
    ) == [(2,)]


def test_disabling_limits_applies_to_new_loads_and_repair_backfills_existing_data(
    spark, tmp_path
):
    cache = tmp_path / "cache"
    root = str(tmp_path / "warehouse")
    no_limit_options = ["--max-commits", "all", "--name-length", "all"]

    def get_commit_stats():
        return collect_rows(
            Warehouse(spark, root)
            .commits.read()
            .selectExpr("count(*)", "max(length(repo_name))")
        )

    for number, options, expected in (
        (1, [], (51, 100)),
        (2, no_limit_options, (111, 150)),
    ):
        write_archive(
            cache,
            f"2019-06-01-{number}.json.gz",
            push(number, 60) | {"repo": {"id": 1, "name": "n" * 150}},
        )
        main(["load", str(cache), root, *options])
        assert get_commit_stats() == [expected]
    main(["repair", root, *no_limit_options])
    main(["compact", root])
    assert get_commit_stats() == [(120, 150)]
    assert collect_rows(
        Warehouse(spark, root).daily_commits.read().select("num_commits")
    ) == [(120,)]


def test_webhooks_command_stores_deliveries(spark, small_dir, tmp_path):
    main(["webhooks", small_dir, str(tmp_path)])
    assert not DeliveryStore(spark, str(tmp_path)).deliveries.read().isEmpty()


def test_run_command_writes_to_output_directory(spark, small_dir, tmp_path):
    main(["run", "site_totals", small_dir, "--output", str(tmp_path / "totals")])
    assert spark.read.parquet(str(tmp_path / "totals")).count() == 16
