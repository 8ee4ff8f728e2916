"""Tables stored as folders of several files, and filters that must reach their scans."""

import os

import pyarrow.parquet as pq
import pytest

from compare import TABLE_NAMES, data_dir, rows_of_spark
from stockflow.plans import audit, integrity, stock, streams
from stockflow.sources.tables import SchemaMismatch


@pytest.fixture()
def in_two_parts(tmp_path):
    """The small tables, with movements and warehouses split into folders of two files."""
    source = data_dir("sf0.001")
    for name in TABLE_NAMES:
        path = tmp_path / f"{name}.parquet"
        if name in ("stock_movements", "warehouses"):
            table = pq.read_table(os.path.join(source, f"{name}.parquet"))
            path.mkdir()
            half = len(table) // 2
            pq.write_table(table.slice(0, half), path / "part-0.parquet")
            pq.write_table(table.slice(half), path / "part-1.parquet")
        else:
            path.symlink_to(os.path.join(source, f"{name}.parquet"))
    return tmp_path


@pytest.mark.parametrize("stream_job, batch_job", [
    (streams.stream_stock_levels, stock.rebuild_stock_levels),
    (streams.stream_post_movements, stock.post_movements),
    (streams.stream_ingest_movements, stock.ingest_movements),
    (streams.stream_daily_movement_volume, stock.movement_daily_summary),
], ids=lambda f: f.__name__)
def test_streams_read_every_file_of_a_table(spark, in_two_parts, stream_job, batch_job):
    want = batch_job(spark, data_dir("sf0.001"))
    got = stream_job(spark, str(in_two_parts))
    assert want.count() and rows_of_spark(got, want.columns) == rows_of_spark(want)


def test_transfer_stream_sees_every_movement_file(spark, in_two_parts):
    whole = streams.stream_process_transfers(spark, data_dir("sf0.001"))
    assert rows_of_spark(streams.stream_process_transfers(spark, str(in_two_parts))) == rows_of_spark(whole)


def test_a_stream_of_a_missing_table_fails(spark, tmp_path):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        streams.stream_stock_levels(spark, str(tmp_path))


def test_loading_fails_when_only_the_second_file_lacks_a_column(spark, in_two_parts):
    bad = in_two_parts / "warehouses.parquet" / "part-1.parquet"
    pq.write_table(pq.read_table(bad).drop_columns(["location"]), bad)
    with pytest.raises(SchemaMismatch, match="part-1.parquet.*missing column location"):
        integrity.load_tables(spark, str(in_two_parts))


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_date_filters_reach_the_ledger_scan(spark):
    for job in (stock.stock_as_of, stock.dead_stock):
        assert "LessThan(movement_date" in plan_of(job(spark, data_dir("sf0.001")))


def test_activity_reads_no_image_column(spark):
    assert "_values" not in plan_of(audit.audit_activity_by_user(spark, data_dir("sf0.001")))
