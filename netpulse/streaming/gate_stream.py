"""The reasoning gate on live chunk streams of many interleaved requests.

Lines are decoded with the same expressions as the batch gate and go to a stateful operator,
which keeps the requests apart. Per request the state holds the next expected seq, early
arrivals, whether the closing tag has been seen, whether an invalid response ended the stream,
and the last ``len(tag) - 1`` characters of text (a tag may span chunks). Chunks are released
strictly in seq order, so every frame is emitted once, after all lower seqs of its request.
Repeated lines are ignored.

Requests idle for longer than the timeout are dropped from the state. Idle time is measured
between the modification times of the files read, not by the clock: a stream that stood still
for a day goes on as if it had not, and its backlog is gated like any other input.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from netpulse import schemas
from netpulse.functions.vocabulary import THINK_CLOSE
from netpulse.operators.chunks import INVALID_RESPONSE, classify_chunk_lines
from netpulse.streaming.common import read_stream, run, start

# A call of the gate costs far more than a line, so requests share a call by hash. A checkpoint keeps the number.
GROUPS = 1_000

# The requests of one group that have not timed out, as JSON by request id.
STATE_SCHEMA = "requests string"


def _gate_fn(tag: str | None, idle_timeout_ms: int):
    import pandas as pd

    keep = len(tag) - 1 if tag else 0

    # Workers get the function with all that is defined in it; they need not have this package.
    class Request:
        """Where the gate stands in one request's chunks."""

        def __init__(self, next_seq=0, is_open=False, stopped=False, tail="", pending=(), deadline=0):
            self.next_seq, self.is_open, self.stopped, self.tail, self.deadline = next_seq, is_open, stopped, tail, deadline
            self.pending = {seq: (kind, content) for seq, kind, content in pending}

        def saved(self) -> list:
            pending = [(seq, *chunk) for seq, chunk in self.pending.items()]
            return [self.next_seq, self.is_open, self.stopped, self.tail, pending, self.deadline]

        def add(self, seq: int, kind: str, content: str | None) -> None:
            if seq >= self.next_seq and seq not in self.pending:
                self.pending[seq] = (kind, content)

        def release(self) -> Iterator[tuple[int, str | None, str | None]]:
            """The frames (seq, text, error) of all chunks whose turn has come."""
            while self.next_seq in self.pending:
                seq = self.next_seq
                kind, content = self.pending.pop(seq)
                self.next_seq += 1
                if self.stopped:
                    continue
                if kind == "text" and content:
                    if self.is_open:
                        yield seq, content, None
                        continue
                    local = self.tail + content
                    pos = local.find(tag)
                    self.is_open = pos >= 0
                    self.tail = "" if self.is_open or not keep else local[-keep:]
                    if self.is_open and local[pos + len(tag):]:
                        yield seq, local[pos + len(tag):], None
                elif kind == "error":
                    yield seq, None, content
                elif kind == "invalid":
                    yield seq, None, INVALID_RESPONSE
                    self.stopped = True

    def step(key, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        requests = {int(k): Request(*v) for k, v in json.loads(state.get[0]).items()} if state.exists else {}
        watermark, latest = state.getCurrentWatermarkMs(), {}
        if not state.hasTimedOut:
            for pdf in batches:
                columns = (pdf[name].tolist() for name in ("request_id", "seq", "kind", "content", "arrived_ms"))
                for request_id, seq, kind, content, arrived in zip(*columns):
                    if request_id not in requests:
                        requests[request_id] = Request(is_open=tag is None)
                    requests[request_id].add(seq, kind, content)
                    latest[request_id] = max(latest.get(request_id, 0), arrived)
        frames = []
        for request_id, arrived in latest.items():
            request = requests[request_id]
            frames += [(request_id, *frame) for frame in request.release()]
            request.deadline = max(arrived, watermark) + idle_timeout_ms
        requests = {k: r for k, r in requests.items() if k in latest or r.deadline >= watermark}
        if requests:
            state.update((json.dumps({k: r.saved() for k, r in requests.items()}),))
            state.setTimeoutTimestamp(min(r.deadline for r in requests.values()))
        else:
            state.remove()
        if frames:
            out = pd.DataFrame(frames, columns=["request_id", "seq", "text", "error"], dtype=object)
            yield out.astype({"request_id": "int64", "seq": "int32"})

    return step


def gate_stream(chunk_lines: DataFrame, tag: str | None = THINK_CLOSE, idle_timeout_ms: int = 3_600_000) -> DataFrame:
    """Streaming frames from a streaming DataFrame of (request_id, seq, line, arrived).

    ``arrived`` is the time that idle requests are measured by. Lines that arrived more than the
    timeout before the newest ones read in an earlier batch come too late and are dropped.
    """
    decoded = classify_chunk_lines(chunk_lines, "arrived").withWatermark("arrived", f"{idle_timeout_ms} milliseconds")
    lines = decoded.select(
        F.pmod(F.xxhash64("request_id"), F.lit(GROUPS)).alias("group"), "request_id", "seq", "kind",
        F.coalesce("response", "error").alias("content"), "arrived", F.unix_millis("arrived").alias("arrived_ms"),
    )
    return lines.groupBy("group").applyInPandasWithState(
        _gate_fn(tag, idle_timeout_ms),
        schemas.FRAMES,
        STATE_SCHEMA,
        "append",
        GroupStateTimeout.EventTimeTimeout,
    )


def gate_chunks_stream(
    spark: SparkSession,
    source: str,
    out_path: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    tag: str | None = THINK_CLOSE,
    idle_timeout_ms: int = 3_600_000,
    once: bool = True,
    sink_format: str = "parquet",
) -> DataFrame:
    """Gate chunk-line files arriving under ``source``; frames are appended to ``out_path``,
    a file sink that commits each frame exactly once per checkpoint. With
    ``sink_format="json"`` the frames are NDJSON lines that omit the NULL field. Returns the
    frames written so far."""
    lines = read_stream(spark, source, schemas.CHUNK_LINES, files_per_batch)
    lines = lines.select("*", F.col("_metadata.file_modification_time").alias("arrived"))
    frames = gate_stream(lines, tag, idle_timeout_ms)
    writer = frames.writeStream.format(sink_format).option("path", out_path).outputMode("append")
    run(start(writer, checkpoint, once), once)
    return spark.read.schema(schemas.FRAMES).format(sink_format).load(out_path)
