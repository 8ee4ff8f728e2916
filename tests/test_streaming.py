"""Streaming jobs equal their batch counterparts across a stop and restart.

The movement table is split into files in id order; re-sent copies of earlier
movements are added to later files so de-duplication has to span micro-batches.
Half of the files are streamed, the stream stops, the rest arrive, and the
stream restarts from the same checkpoint.
"""

import os

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from compare import TABLE_NAMES, data_dir, rows_of_spark
from stockflow.plans import stock, streams

PARTS = 4


def _stage(source, folder, upto):
    """Link the static tables and write the first ``upto`` movement parts into ``folder``."""
    for name in TABLE_NAMES:
        link = os.path.join(folder, f"{name}.parquet")
        if name != "stock_movements" and not os.path.exists(link):
            os.symlink(os.path.join(source, f"{name}.parquet"), link)
    table = pq.read_table(os.path.join(source, "stock_movements.parquet"))
    table = table.take(pc.sort_indices(table, [("movement_id", "ascending")]))
    ids = table.column("movement_id")
    bounds = [int(len(ids) * i / PARTS) for i in range(PARTS + 1)]
    for i in range(upto):
        part = table.slice(bounds[i], bounds[i + 1] - bounds[i])
        if i > 0:  # re-send some movements of the previous part
            prev = table.slice(bounds[i - 1], bounds[i] - bounds[i - 1])
            part = pa.concat_tables([part, prev.slice(0, 25)])
        path = os.path.join(folder, f"stock_movements-{i:03d}.parquet")
        if not os.path.exists(path):
            pq.write_table(part, path)


@pytest.fixture(scope="module")
def staged(tmp_path_factory):
    return tmp_path_factory.mktemp("stream-src")


CASES = [
    (streams.stream_ingest_movements, stock.ingest_movements),
    (streams.stream_stock_levels, stock.rebuild_stock_levels),
    (streams.stream_post_movements, stock.post_movements),
    (streams.stream_daily_movement_volume, stock.movement_daily_summary),
]


@pytest.mark.parametrize("stream_job,batch_job", CASES, ids=[c[0].__name__ for c in CASES])
def test_stream_restart_equals_batch(spark, tmp_path, stream_job, batch_job):
    source = data_dir("odd")
    src = tmp_path / "src"
    src.mkdir()
    out = str(tmp_path / "out")
    _stage(source, str(src), PARTS // 2)
    stream_job(spark, str(src), out_dir=out, pattern="stock_movements-*.parquet")
    _stage(source, str(src), PARTS)
    final = stream_job(spark, str(src), out_dir=out, pattern="stock_movements-*.parquet")
    want = batch_job(spark, source)
    assert rows_of_spark(final, want.columns) == rows_of_spark(want)


def test_stream_low_stock_alerts_equal_posting_verdicts(spark, tmp_path):
    from pyspark.sql import functions as F
    source = data_dir("sf0.001")
    alerts = streams.stream_low_stock_alerts(spark, source, out_dir=str(tmp_path / "out"))
    verdicts = stock.post_movements(spark, source)
    from stockflow.plans.common import Tables
    t = Tables(spark, source)
    want = (verdicts.filter(F.col("accepted"))
            .join(t["products"].select("product_id", "reorder_level"), "product_id")
            .join(t["warehouses"].select("warehouse_id"), "warehouse_id")
            .filter(F.col("balance_after") <= F.col("reorder_level")))
    assert sorted(r.movement_id for r in alerts.collect()) == sorted(
        r.movement_id for r in want.collect())


def test_transfer_stream_restart_equals_batch(spark, tmp_path):
    """Movements stream in over two runs; the transfers arrive after a restart."""
    source = data_dir("odd")
    src = tmp_path / "src"
    src.mkdir()
    out = str(tmp_path / "out")
    _stage(source, str(src), PARTS // 2)
    os.remove(os.path.join(str(src), "stock_transfers.parquet"))
    kwargs = dict(out_dir=out, movement_pattern="stock_movements-*.parquet",
                  transfer_pattern="transfers-*.parquet")
    streams.stream_process_transfers(spark, str(src), **kwargs)
    _stage(source, str(src), PARTS)
    os.symlink(os.path.join(source, "stock_transfers.parquet"),
               os.path.join(str(src), "transfers-000.parquet"))
    final = streams.stream_process_transfers(spark, str(src), **kwargs)
    want = stock.process_transfers(spark, source)
    assert rows_of_spark(final, want.columns) == rows_of_spark(want)
    legs = spark.read.parquet(f"{out}/ledger").filter("movement_id < 0").collect()
    accepted = {r.transfer_id for r in final.filter("accepted").collect()}
    assert len({r.movement_id for r in legs}) == len(legs) == 2 * len(accepted)
    assert {r.reference_id for r in legs} == {f"TR-{i}" for i in accepted}


def test_stream_over_no_files_reads_as_empty(spark, tmp_path):
    source = data_dir("sf0.001")
    src = tmp_path / "src"
    src.mkdir()
    _stage(source, str(src), 0)
    out = streams.stream_post_movements(spark, str(src), out_dir=str(tmp_path / "out"),
                                        pattern="stock_movements-*.parquet")
    assert out.count() == 0 and "balance_after" in out.columns


def test_each_micro_batch_writes_only_the_balances_it_changed(spark, tmp_path, monkeypatch):
    """One file per micro-batch, with all balances written anew after every second one."""
    from stockflow.plans.common import Tables
    from stockflow.streaming import streams as running

    monkeypatch.setattr(running, "BATCHES_PER_SNAPSHOT", 2)
    source, src, out = data_dir("sf0.001"), tmp_path / "src", str(tmp_path / "out")
    src.mkdir()
    _stage(source, str(src), PARTS)
    t = Tables(spark, source)
    running.post_stream(running.movement_stream(spark, str(src), "stock_movements-*.parquet", 1), t["products"],
                        t["warehouses"], t["users"], t["stock_levels"], out)
    verdicts = spark.read.parquet(f"{out}/ledger")
    want = stock.post_movements(spark, source)
    assert rows_of_spark(verdicts, want.columns) == rows_of_spark(want)
    changed = spark.read.parquet(f"{out}/balances").groupBy("batch_id").count().collect()
    touched = verdicts.select("batch_id", *running.KEY).distinct().groupBy("batch_id").count().collect()
    assert len(changed) == PARTS and {tuple(r) for r in changed} == {tuple(r) for r in touched}


def test_overdue_transfers_do_not_depend_on_the_order_of_arrival(spark, tmp_path):
    """Half of the movements come first, then the transfers and the other movements after a restart."""
    source, src, out = data_dir("odd"), tmp_path / "src", str(tmp_path / "out")
    src.mkdir()
    kwargs = dict(out_dir=out, movement_pattern="stock_movements-*.parquet", transfer_pattern="transfers-*.parquet")
    _stage(source, str(src), PARTS // 2)
    assert streams.stream_overdue_transfers(spark, str(src), **kwargs).count() == 0
    _stage(source, str(src), PARTS)
    os.symlink(os.path.join(source, "stock_transfers.parquet"), os.path.join(str(src), "transfers-000.parquet"))
    final = streams.stream_overdue_transfers(spark, str(src), **kwargs)
    want = streams.stream_overdue_transfers(spark, source)
    assert rows_of_spark(final) == rows_of_spark(want) and want.count() > 0


def test_transfer_stream_stores_accepted_movements_without_reading_all_verdicts(spark, monkeypatch):
    """The ledger leaves out refused movements, and only those are looked up among the verdicts."""
    from stockflow.streaming import streams as running

    stored, steps, write_all = [], set(), running._write_all

    def seen(outputs, batch_id):
        entries = next(df for folder, df in outputs.items() if folder.endswith("/ledger"))
        steps.update(file.split("/steps/")[1].split("-")[0] for file in entries.inputFiles())
        stored.extend(r[0] for r in entries.filter("movement_id >= 0").select("movement_id").collect())
        write_all(outputs, batch_id)

    monkeypatch.setattr(running, "_write_all", seen)
    for source in map(data_dir, ("odd", "sf0.001")):
        stored.clear()
        streams.stream_process_transfers(spark, source)
        verdicts = stock.post_movements(spark, source)
        assert verdicts.filter("NOT accepted").count() > 0
        assert sorted(stored) == sorted(r[0] for r in verdicts.filter("accepted").select("movement_id").collect())
    assert "replayed" in steps and "movements" not in steps
