"""Batch inference: run a caller-supplied text generator on every request, on the executors."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GENERATION_FAILED = json.dumps({"error": "generation failed"})
CHUNK_SCHEMA = "request_id long, seq int, line string"

Generator = Callable[[str], Iterable[str]]


def _run_requests(generate: Generator, failure_line: str):
    import pandas as pd

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for request_id, prompt in zip(batch["request_id"].tolist(), batch["prompt"].tolist()):
                lines = []
                try:
                    for line in generate(prompt):
                        lines.append(line)
                except Exception:
                    # A failing request ends with one error line; the others are unaffected.
                    lines.append(failure_line)
                yield pd.DataFrame(
                    {
                        "request_id": pd.Series([request_id] * len(lines), dtype="int64"),
                        "seq": pd.Series(range(len(lines)), dtype="int32"),
                        "line": pd.Series(lines, dtype="object"),
                    }
                )

    return run


def generate_chunks(
    records: DataFrame,
    generate: Generator,
    partitions: int | None = None,
    failure_line: str = GENERATION_FAILED,
) -> DataFrame:
    """Numbered NDJSON chunk lines per request from ``generate(prompt)``.

    ``records`` holds request_id and record (the JSON request). Requests are spread evenly
    over ``partitions`` tasks (default: the cluster's default parallelism) with a
    round-robin repartition, which adaptive execution does not coalesce, so model calls run
    in parallel even when the prompt table is small. Each task calls the generator once per
    request through Arrow batches; ``partitions`` also bounds concurrent calls to the service. The result is lazy and the generator may not be
    deterministic, so callers should materialise it once (``materialise``) before reading it
    twice.
    """
    prompts = records.select("request_id", F.get_json_object("record", "$.prompt").alias("prompt"))
    n = partitions or records.sparkSession.sparkContext.defaultParallelism
    prompts = prompts.repartition(n)
    return prompts.mapInPandas(_run_requests(generate, failure_line), CHUNK_SCHEMA)


def materialise(df: DataFrame, name: str = "materialised", path: str | None = None) -> DataFrame:
    """Compute ``df`` once into a new Parquet table and read it back; by default below the shared
    folder.

    The lineage is cut, so task retries and repeated reads see the same rows, and the plan
    runs exactly once (a reliable ``checkpoint()`` would compute it a second time to save it).
    """
    from netpulse.session import run_dir

    path = path or run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
