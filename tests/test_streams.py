"""Streaming jobs: results equal the batch jobs for any batch split, across restarts."""

import datetime as dt
import glob
import json
import os
import random
import time
from unittest.mock import Mock

import pandas as pd

from netpulse import schemas
from netpulse.operators import chunks, traffic
from netpulse.streaming import activity_streams, gate_stream
from tests.seed import t


def _write_pieces(df, folder, pieces):
    """Append ``pieces`` files in arrival order (one write each)."""
    rows = df.collect()
    size = (len(rows) + pieces - 1) // pieces
    for i in range(pieces):
        chunk = rows[i * size:(i + 1) * size]
        if chunk:
            df.sparkSession.createDataFrame(chunk, df.schema).coalesce(1).write.mode("append").parquet(folder)


def _chunk_lines(spark):
    # Made-up model streams: reasoning tags split at random points, errors and an invalid line.
    rng = random.Random(3)
    rows = []
    for rid in range(1, 25):
        text = f"<think>req {rid}</think>answer {rid} " * 2
        cuts = sorted(rng.sample(range(1, len(text)), 8))
        parts = [text[a:b] for a, b in zip([0, *cuts], [*cuts, len(text)])]
        lines = [json.dumps({"response": p}) for p in parts]
        if rid % 5 == 0:
            lines.insert(3, json.dumps({"error": "overloaded"}))
        if rid % 7 == 0:
            lines.insert(5, '{"response": 1}')
        rows += [(rid, seq, line) for seq, line in enumerate(lines)]
    rng.shuffle(rows)
    rows += rows[:10]  # some lines delivered twice
    return spark.createDataFrame(rows, schemas.CHUNK_LINES)


def test_gate_stream_equals_batch_across_restart(spark, scratch_dir):
    lines = _chunk_lines(spark)
    want = sorted(tuple(r) for r in chunks.gate_chunks(chunks.decode_chunk_lines(lines)).collect())
    src, out, ckpt = (os.path.join(scratch_dir, d) for d in ("in", "out", "ckpt"))
    rows = lines.collect()
    half = len(rows) // 2
    _write_pieces(spark.createDataFrame(rows[:half], schemas.CHUNK_LINES), src, 3)
    gate_stream.gate_chunks_stream(spark, src, out, ckpt)
    _write_pieces(spark.createDataFrame(rows[half:], schemas.CHUNK_LINES), src, 2)
    got = sorted(tuple(r) for r in gate_stream.gate_chunks_stream(spark, src, out, ckpt).collect())
    assert got == want


def _late_logs(spark):
    # A made-up log: a row every seven minutes, every ninth delivered five hours late.
    rows = []
    for i in range(200):
        ts = t(0, 0) + dt.timedelta(minutes=7 * i)
        delay = dt.timedelta(hours=5) if i % 9 == 0 else dt.timedelta(seconds=30 + i)
        rows.append((f"L{i}", f"DEV10{i % 5 + 1}", ts, ["online", "offline", "standby"][i % 3], ts + delay))
    # A device clock five hours ahead: the row arrives early in the stream, dated later.
    rows.append(("LF", "DEV101", t(2, 0) + dt.timedelta(hours=5), "online", t(2, 0)))
    rows.sort(key=lambda r: r[4])
    return spark.createDataFrame(rows, schemas.ACTIVITY_LOG)


def test_hourly_stream_counts_on_time_rows_and_diverts_late(spark, scratch_dir):
    logs = _late_logs(spark)
    src = os.path.join(scratch_dir, "in")
    _write_pieces(logs, src, 4)
    got = activity_streams.hourly_status_stream(
        spark, src, os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "late"), os.path.join(scratch_dir, "ck")
    )
    on_time = logs.where("received_at <= timestamp + INTERVAL 3 HOURS")
    want = sorted(tuple(r) for r in traffic.hourly_status_counts(on_time).collect())
    assert sorted(tuple(r) for r in got.select("hour", "status", "events", "devices").collect()) == want
    assert spark.read.parquet(os.path.join(scratch_dir, "late")).count() == logs.count() - on_time.count()


def test_gate_stream_ndjson_sink(spark, scratch_dir):
    lines = _chunk_lines(spark)
    src = os.path.join(scratch_dir, "in")
    _write_pieces(lines, src, 2)
    out = os.path.join(scratch_dir, "frames")
    got = gate_stream.gate_chunks_stream(spark, src, out, os.path.join(scratch_dir, "ck"), sink_format="json")
    want = chunks.gate_chunks(chunks.decode_chunk_lines(lines))
    assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in want.collect())
    raw = [json.loads(r.value) for r in spark.read.text(out).collect()]
    assert all(("text" in d) != ("error" in d) for d in raw)


def test_hourly_stream_restart_does_not_double_count(spark, scratch_dir):
    logs = _late_logs(spark)
    rows = logs.collect()
    src = os.path.join(scratch_dir, "in")
    paths = [os.path.join(scratch_dir, d) for d in ("out", "late", "ck")]
    _write_pieces(spark.createDataFrame(rows[:120], schemas.ACTIVITY_LOG), src, 2)
    activity_streams.hourly_status_stream(spark, src, *paths)
    _write_pieces(spark.createDataFrame(rows[120:], schemas.ACTIVITY_LOG), src, 2)
    got = activity_streams.hourly_status_stream(spark, src, *paths)
    on_time = logs.where("received_at <= timestamp + INTERVAL 3 HOURS")
    want = sorted(tuple(r) for r in traffic.hourly_status_counts(on_time).collect())
    assert sorted(tuple(r) for r in got.select("hour", "status", "events", "devices").collect()) == want


def _arrive(spark, rows, folder, at):
    """One more file of chunk lines with a modification time of its own."""
    before = set(glob.glob(folder + "/*.parquet"))
    spark.createDataFrame(rows, schemas.CHUNK_LINES).coalesce(1).write.mode("append").parquet(folder)
    for path in set(glob.glob(folder + "/*.parquet")) - before:
        os.utime(path, (at, at))


def test_gate_goes_on_after_a_stop_and_forgets_idle_requests(spark, scratch_dir):
    src, out, ckpt = (os.path.join(scratch_dir, d) for d in ("in", "out", "ckpt"))
    lines = [(1, i, json.dumps({"response": text})) for i, text in enumerate(["<think>", "x</think>", "a", "b", "c"])]

    def run():
        return sorted(tuple(r)[:3] for r in gate_stream.gate_chunks_stream(spark, src, out, ckpt, files_per_batch=1, idle_timeout_ms=2_000).collect())

    _arrive(spark, lines[:1] + lines[2:3], src, 1_000_000)
    assert run() == []
    time.sleep(3)  # the stream stands still for longer than the timeout
    _arrive(spark, lines[1:2], src, 1_000_001)
    assert run() == [(1, 2, "a")]
    _arrive(spark, lines[3:4], src, 1_000_002)
    assert run() == [(1, 2, "a"), (1, 3, "b")]
    for i in range(3):  # other requests go on long after this one went idle
        _arrive(spark, [(2 + i, 1, lines[0][2])], src, 1_000_100 + 10 * i)
    run()
    _arrive(spark, lines[4:], src, 1_000_130)
    assert run() == [(1, 2, "a"), (1, 3, "b")]


def test_requests_share_a_call_of_the_gate(spark):
    state = Mock(exists=False, hasTimedOut=False)
    state.getCurrentWatermarkMs.return_value = 0
    # Made-up chunks of two answers; the second one's first chunk is still missing.
    lines = pd.DataFrame({"request_id": [1, 2, 1], "seq": [1, 1, 0], "kind": ["text"] * 3, "content": ["b", "c", "x</think>a"], "arrived_ms": [5, 9, 7]})
    (frames,) = gate_stream._gate_fn("</think>", 1_000)((0,), iter([lines]), state)
    assert frames.values.tolist() == [[1, 0, "a", None], [1, 1, "b", None]]
    state.setTimeoutTimestamp.assert_called_once_with(1_007)
    # Later only the second request is still waited for.
    later = Mock(exists=True, hasTimedOut=True, get=state.update.call_args.args[0])
    later.getCurrentWatermarkMs.return_value = 1_008
    assert list(gate_stream._gate_fn("</think>", 1_000)((0,), iter([]), later)) == []
    assert list(json.loads(later.update.call_args.args[0][0])) == ["2"]


def test_versions_of_hourly_counts_are_combined_after_one_shuffle(spark, scratch_dir):
    rows = [(t(8, 0), t(8, 0), "online", "DEV101", 1, 0), (t(8, 0), t(8, 0), "online", "DEV101", 3, 1), (t(7, 0), t(8, 0), "online", "DEV101", 1, 0), (t(8, 0), t(8, 0), "online", "DEV102", 2, 0)]
    columns = "window_start timestamp, hour timestamp, status string, device_id string, events long, batch long"
    spark.createDataFrame(rows, columns).write.partitionBy("batch").parquet(os.path.join(scratch_dir, "counts"))
    counts = activity_streams.read_hourly_status(spark, os.path.join(scratch_dir, "counts"))
    plan = counts._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(") == 2
    assert [tuple(r) for r in counts.collect()] == [(t(8, 0), "online", 6, 2)]
