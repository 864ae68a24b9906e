"""Check that streams match batch results despite arrival order, batch boundaries and restarts."""

import random
import re
from collections import defaultdict
from contextlib import contextmanager
from datetime import UTC, datetime
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException

from panelmend.plans.loading_sql import INGEST_PANEL_CSV, PANEL_CSV_QUARANTINE
from panelmend.sources.keyed_table import KeyedTable
from panelmend.streaming import feed, feed_sql, filings, filings_sql
from panelmend.streaming.runner import Pace
from tests.made_up import make_edge_case_tables
from tests.stopping import SimulatedInterrupt
from tests.support import (
    assert_same_rows,
    make_panel_row,
    month,
    run_sql,
    write_part,
    write_tables,
)

STREAMS = [
    pytest.param(job, table, statement, id=job.__name__)
    for job, table, statement in [
        (filings.stream_csv_intake, "panel_csv_lines", filings_sql.FILE_TALLIES),
        (filings.stream_tier_pairs, "panel_train", filings_sql.TIER_PAIRS),
        (filings.stream_cost_imputation, "panel_train", filings_sql.COST_ESTIMATES),
        (feed.stream_upsert_totals, "panel_updates", feed_sql.MONTHLY_TOTALS),
        (feed.stream_outlier_alerts, "panel_updates", feed_sql.OUTLIER_ALERTS),
        (feed.stream_update_lateness, "panel_updates", feed_sql.UPDATE_LATENESS),
    ]
]


@pytest.fixture
def small_buckets(monkeypatch):
    monkeypatch.setattr("panelmend.sources.keyed_table.IDS_PER_BUCKET", 32)
    monkeypatch.setattr(filings, "REGIONS_PER_BUCKET", 16)


@contextmanager
def stop_after_storing(stopped_version: int):
    """Inject a failure between a micro-batch's first upsert and its commit to force a replay."""
    original_upsert = KeyedTable.upsert

    def upsert_then_fail(table, version, build):
        original_upsert(table, version, build)
        if version == stopped_version:
            raise SimulatedInterrupt("stopped within a batch")

    with mock.patch.object(KeyedTable, "upsert", upsert_then_fail):
        yield


@pytest.mark.parametrize(("job", "table", "statement"), STREAMS)
def test_single_file_stream_matches_reference_sql(
    spark, sample_dir, job, table, statement
):
    assert_same_rows(job(spark, sample_dir), run_sql(sample_dir, statement))


@pytest.mark.usefixtures("small_buckets")
@pytest.mark.parametrize(("job", "table", "statement"), STREAMS[2:])
def test_single_row_batch_scans_one_bucket_per_table(
    spark, tmp_path, monkeypatch, job, table, statement
):
    def make_rows(first_month: int, cases: int) -> list[dict]:
        fields = {
            "reported_at": datetime(2021, 7, 1, tzinfo=UTC),
            "unit_cost": float(cases),
        }
        return [
            make_panel_row(
                40 * n,
                month(first_month + n % 2),
                20 * (n // 2),
                cases=cases + n,
                **fields,
            )
            | {"update_id": 40 * n + first_month}
            for n in range(6)
        ]

    tables = {
        "panel_train": make_rows(1, 5),
        "panel_test": make_rows(3, 0)[::2],
        "panel_updates": make_rows(1, 90),
    }
    data_dir = write_tables(tmp_path / "data", **tables)
    out_dir = str(tmp_path / "out")
    job(spark, data_dir, out_dir)
    late_row = make_rows(1, 70)[1] | {"row_id": 41, "update_id": 42}
    write_part(tmp_path / "data", table, [late_row], part=1)

    scans, original_scan = [], KeyedTable._scan
    monkeypatch.setattr(
        KeyedTable,
        "_scan",
        lambda *args: scans.append(original_scan(*args)) or scans[-1],
    )
    result = job(spark, data_dir, out_dir)
    scanned_buckets = defaultdict(set)
    # Skip the last two scans, which read the full result returned by the job.
    for path in {path for scan_df in scans[:-2] for path in scan_df.inputFiles()}:
        if match := re.search(r"/out/(\w+)/.*/bucket=(\d+)/", path):
            scanned_buckets[match[1]].add(match[2])
    assert scanned_buckets and all(
        len(buckets) == 1 for buckets in scanned_buckets.values()
    ), scanned_buckets
    for name in scanned_buckets:
        assert (
            len({path.name for path in tmp_path.glob(f"out/{name}/*/*/bucket=*")}) > 1
        )
    assert_same_rows(result, run_sql(data_dir, statement))


@pytest.mark.usefixtures("small_buckets")
@pytest.mark.parametrize(("job", "table", "statement"), STREAMS)
def test_stream_handles_out_of_order_data_and_restart(
    spark, tmp_path, job, table, statement
):
    tables = make_edge_case_tables()
    input_rows = tables[table]
    random.Random(1).shuffle(input_rows)
    data_path = tmp_path / "data"
    out_path = tmp_path / "out"
    trigger = Pace(files_per_batch=1)
    data_dir = write_tables(data_path, **(tables | {table: input_rows[0::3]}))
    write_part(data_path, table, input_rows[1::3], part=1)
    with stop_after_storing(2), pytest.raises(
        StreamingQueryException, match="stopped within"
    ):
        job(spark, data_dir, str(out_path), trigger)

    write_part(data_path, table, input_rows[2::3], part=2)
    assert_same_rows(
        job(spark, data_dir, str(out_path), trigger), run_sql(data_dir, statement)
    )
    assert len(list((out_path / "checkpoint" / "commits").glob("[0-9]"))) == 3

    if job is filings.stream_csv_intake:
        for name, query in (
            ("accepted", INGEST_PANEL_CSV),
            ("quarantine", PANEL_CSV_QUARANTINE),
        ):
            stored_df = spark.read.parquet(str(out_path / name)).drop("batch")
            assert_same_rows(stored_df, run_sql(data_dir, query))
