"""Streaming jobs: several batches, restarts from the checkpoint and replayed days."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F
from support import assert_same, normalized, sql

from wardflow import presets
from wardflow.operators import reshape
from wardflow.sources import export_csv
from wardflow.sources.tables import read_table
from wardflow.streaming import export_stream, observation_streams

CUTS = ("2026-02-15", "2026-04-15")


def _land(df, folder):
    df.coalesce(1).write.mode("append").parquet(folder)


def _chunks(obs):
    day = F.to_date("loaded_at")
    return [
        obs.filter(day < F.lit(CUTS[0])),
        obs.filter((day >= F.lit(CUTS[0])) & (day < F.lit(CUTS[1]))),
        obs.filter(day >= F.lit(CUTS[1])),
    ]


@pytest.fixture()
def obs(spark, sf001):
    return spark.read.parquet(f"{sf001}/observations.parquet")


def test_vital_means_survive_restart(spark, sf001, obs):
    root = tempfile.mkdtemp(prefix="wardflow-stream-test-")
    landing, table, ck = f"{root}/landing", f"{root}/table", f"{root}/ck"
    first, second, third = _chunks(obs)
    _land(first, landing)
    _land(second, landing)
    q = observation_streams.start_vital_means(spark, landing, obs.schema, table, ck, max_files_per_trigger=1)
    q.awaitTermination()
    _land(third, landing)
    q = observation_streams.start_vital_means(spark, landing, obs.schema, table, ck, max_files_per_trigger=1)
    q.awaitTermination()
    assert_same(observation_streams.current_vital_means(spark, table), sql("stream_vital_means"), sf001)


def test_load_counts_in_batches_and_after_restart(spark, sf001, obs):
    root = tempfile.mkdtemp(prefix="wardflow-stream-test-")
    landing = f"{root}/landing"
    first, second, third = _chunks(obs)
    _land(first, landing)
    _land(second, landing)
    observation_streams.start_load_counts(
        spark, landing, obs.schema, f"{root}/table", f"{root}/ck", max_files_per_trigger=1
    ).awaitTermination()
    _land(third, landing)
    observation_streams.start_load_counts(
        spark, landing, obs.schema, f"{root}/table", f"{root}/ck", max_files_per_trigger=1
    ).awaitTermination()
    assert_same(observation_streams.current_load_counts(spark, f"{root}/table"), sql("daily_load_counts"), sf001)


def test_export_ingest_restart_parses_each_file_once(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/export_lines.parquet")
    root = tempfile.mkdtemp(prefix="wardflow-stream-test-")
    landing, table, ck = f"{root}/landing", f"{root}/table", f"{root}/ck"
    files = sorted(r[0] for r in lines.select("file_name").distinct().collect())
    half = files[: max(1, len(files) // 2)]
    _land(lines.filter(F.col("file_name").isin(half)), landing)
    export_stream.start_export_ingest(spark, landing, lines.schema, table, ck).awaitTermination()
    rest = lines.filter(~F.col("file_name").isin(half))
    if rest.limit(1).count():
        _land(rest, landing)
    export_stream.start_export_ingest(spark, landing, lines.schema, table, ck).awaitTermination()
    export_stream.start_export_ingest(spark, landing, lines.schema, table, ck).awaitTermination()
    got = export_stream.ingested_rows(spark, table)
    keys = got.groupBy("file_name", "line_no").count()
    assert keys.filter("count > 1").count() == 0
    rows_batch, rejects_batch = export_csv.ingest(lines)
    assert normalized(got.collect()) == normalized(rows_batch.collect())
    assert normalized(export_stream.quarantined_lines(spark, table).collect()) == normalized(rejects_batch.collect())
    assert presets.KEY in got.columns


def test_records_loaded_out_of_order_all_count(spark, sf001, tmp_path):
    """One file per batch, newest records first: nothing is too late."""
    records = read_table(spark, sf001, "observations")
    days = [F.pmod("obs_id", F.lit(3)) == k for k in range(3)]
    landing = str(tmp_path / "landing")
    newest_first = records.orderBy(F.desc("loaded_at")).coalesce(1)
    for day in days:
        newest_first.filter(day).write.mode("append").parquet(landing)
    stream = observation_streams.record_stream(spark, landing, records.schema, max_files_per_trigger=1)
    query = (
        stream.writeStream.format("parquet").option("path", str(tmp_path / "out"))
        .option("checkpointLocation", str(tmp_path / "state")).trigger(availableNow=True).start()
    )
    query.awaitTermination()
    assert spark.read.parquet(str(tmp_path / "out")).count() == records.select("obs_id").distinct().count()


def test_state_lies_on_disk_whatever_the_session_uses(spark, obs):
    provider = "spark.sql.streaming.stateStore.providerClass"
    in_memory = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    root = tempfile.mkdtemp(prefix="wardflow-stream-test-")
    _land(obs.limit(10), f"{root}/landing")
    before = spark.conf.get(provider)
    spark.conf.set(provider, in_memory)
    try:
        observation_streams.start_load_counts(spark, f"{root}/landing", obs.schema, f"{root}/table", f"{root}/ck").awaitTermination()
        assert spark.conf.get(provider) == in_memory
    finally:
        spark.conf.set(provider, before)
    assert "RocksDBStateStoreProvider" in spark.read.text(f"{root}/ck/offsets/0").agg(F.concat_ws("", F.collect_list("value"))).first()[0]
