"""Queries whose result has no single exact form: checked against brute force or by structure."""

import json
import math
import os

from pyspark.sql import functions as F

from netpulse import schemas
from netpulse.operators import chunks, generation, lookup, prompts
from netpulse.plans import answering, jobs
from tests.conftest import data_dir
from tests.duck import rows_of_duck
from tests.seed import devices_df, logs_df


def sf(name="sf0.01"):
    return os.path.join(data_dir(), name)


def test_approx_daily_devices_within_five_percent(spark):
    got = {r.day: r.approx_devices for r in jobs.approx_daily_active_devices(spark, sf()).collect()}
    exact = dict(rows_of_duck(sf(), """
        SELECT CAST(timestamp AT TIME ZONE 'UTC' AS DATE), count(DISTINCT device_id) FROM activity_log
        WHERE device_id IS NOT NULL AND timestamp IS NOT NULL GROUP BY 1"""))
    assert set(got) == set(exact)
    assert all(abs(got[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_delay_quantiles_rank_bound(spark):
    got = {r.day: r for r in jobs.delivery_delay_quantiles(spark, sf()).collect()}
    delays = {}
    for day, d in rows_of_duck(sf(), """
        SELECT CAST(timestamp AT TIME ZONE 'UTC' AS DATE), (epoch_us(received_at) - epoch_us(timestamp)) / 1e6
        FROM activity_log WHERE timestamp IS NOT NULL"""):
        delays.setdefault(day, []).append(d)
    assert set(got) == set(delays)
    for day, values in delays.items():
        values.sort()
        n = len(values)
        assert got[day].rows == n
        for q, v in ((0.5, got[day].p50), (0.95, got[day].p95), (0.99, got[day].p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if abs(x - v) < 1e-6]
            assert any(abs(r - target) <= 0.01 * n for r in ranks), (day, q)


def test_lookup_is_a_valid_top_k(spark):
    activity = jobs._enriched(spark, sf())
    got = lookup.lookup_activity(activity, "status", "offline", False, 50, "timestamp", True).collect()
    matching = activity.where(F.col("status") == "offline")
    top = [r.timestamp for r in matching.orderBy(F.col("timestamp").desc_nulls_last()).limit(50).collect()]
    assert len(got) == 50 and all(r.status == "offline" for r in got)
    assert [r.timestamp for r in got] == top
    everything = lookup.lookup_activity(activity, "device_model", "", True, 0, "no_such_column")
    assert everything.count() == activity.count()
    like = lookup.lookup_activity(activity, "device_model", "R_uter", True)
    assert like.count() == activity.where(F.col("device_model").like("%R_uter%")).count()


def test_contexts_prompts_and_records(spark):
    contexts = {r.question_id: r for r in jobs.question_contexts(spark, sf(), keep_text=True).collect()}
    routes = {r.question_id: r.branch for r in jobs.route_questions(spark, sf()).collect()}
    by_id = {r.question_id: r for r in jobs.retrieve_by_id(spark, sf()).collect()}
    lists = {}
    for r in jobs.retrieve_by_model(spark, sf()).collect():
        lists.setdefault(r.question_id, []).append((r.rank, r.device_id))
    assert {q: c.branch for q, c in contexts.items()} == routes
    for q, c in contexts.items():
        if c.branch == "id_hit":
            assert c.device_ids == [by_id[q].device_id] and by_id[q].device_id in c.context
        elif c.branch in ("model_hit", "id_miss_model_hit"):
            assert c.device_ids == [d for _, d in sorted(lists[q])]
            assert len(c.context.split("\n")) == 1 + len(c.device_ids)
        else:
            assert c.device_ids == []
    records = {r.request_id: json.loads(r.record) for r in jobs.request_records(spark, sf()).collect()}
    built = {r.question_id: r.prompt for r in jobs.build_prompts(spark, sf()).collect()}
    assert set(records) == set(contexts) == set(built)
    for q, rec in records.items():
        assert set(rec) == {"model", "prompt", "stream"} and rec["stream"] is True
        assert rec["prompt"] == built[q]
        parts = built[q].split("\n")
        assert parts[0] == prompts.PromptWording().role and parts[-1] == prompts.PromptWording().answer_cue
        assert contexts[q].context in built[q] and (prompts.PromptWording().question_prefix + contexts[q].text) in built[q]


def made_up_model(prompt):
    """A made-up generator for the tests: reasoning, then an echo; fails on one prompt."""
    if "DEV102" in prompt:
        yield json.dumps({"response": "<think>x"})
        raise RuntimeError("made-up failure")
    for piece in ["<think>", "plan</th", "ink>", "OK ", prompt.split("\n")[1][:20]]:
        yield json.dumps({"response": piece})


def test_generation_failure_and_answers(spark):
    records = spark.createDataFrame(
        [(1, json.dumps({"prompt": "role\nctx DEV101\n"})), (2, json.dumps({"prompt": "role\nctx DEV102\n"}))],
        "request_id long, record string",
    )
    lines = generation.materialise(generation.generate_chunks(records, made_up_model, partitions=2))
    got = sorted(tuple(r) for r in lines.collect())
    assert got[-2:] == [(2, 0, json.dumps({"response": "<think>x"})), (2, 1, generation.GENERATION_FAILED)]
    answers = {r.request_id: (r.answer, r.error) for r in chunks.assemble_answers(chunks.decode_chunk_lines(lines)).collect()}
    assert answers == {1: ("OK ctx DEV101", None), 2: ("", "generation failed")}


def test_answer_questions_end_to_end(spark):
    qs = spark.createDataFrame([(1, "cek status DEV101"), (2, "status DEV102"), (3, " "), (4, "halo")], schemas.QUESTIONS)
    out = {r.question_id: r for r in answering.answer_questions(spark, qs, logs_df(spark), devices_df(spark), made_up_model).collect()}
    assert out[3].accepted is False and out[3].answer is None
    assert out[1].branch == "id_hit" and out[1].answer.startswith("OK ")
    assert out[2].error == "generation failed"
    assert out[4].branch == "off_topic"


def test_chat_stream_answers_equal_batch_answers(spark, scratch_dir):
    qs = spark.createDataFrame([(1, "cek status DEV101"), (2, "status DEV102"), (4, "halo"), (5, "cek Router")],
                               schemas.QUESTIONS)
    src = os.path.join(scratch_dir, "in")
    qs.coalesce(1).write.parquet(src)
    answering.chat_answer_stream(spark, src, lambda: logs_df(spark), lambda: devices_df(spark), made_up_model,
                                 os.path.join(scratch_dir, "frames"), os.path.join(scratch_dir, "ck"))
    streamed = {r.request_id: (r.answer, r.error) for r in answering.read_stream_answers(spark, os.path.join(scratch_dir, "frames")).collect()}
    batch = {r.question_id: (r.answer, r.error)
             for r in answering.answer_questions(spark, qs, logs_df(spark), devices_df(spark), made_up_model).collect()}
    assert streamed == {q: v for q, v in batch.items() if v != ("", None)}


def test_chat_stream_answers_repeats_once_in_parts_with_fresh_status(spark, scratch_dir):
    src, out, ck = (os.path.join(scratch_dir, d) for d in ("in", "frames", "ck"))
    reads = []

    def logs():
        reads.append(1)
        return logs_df(spark)

    def ask(rows):
        spark.createDataFrame(rows, schemas.QUESTIONS).coalesce(1).write.mode("append").parquet(src)
        return answering.chat_answer_stream(spark, src, logs, lambda: devices_df(spark), made_up_model, out, ck, requests_per_part=2)

    first = ask([(i, "halo") for i in range(6)])
    before = sorted(tuple(r)[:3] for r in first.collect())
    assert len(set(spark.read.parquet(out).select("part").distinct().collect())) > 1
    again = ask([(1, "halo"), (9, "cek status DEV101")])
    after = sorted(tuple(r)[:3] for r in again.where("request_id <> 9").collect())
    assert after == before and again.where("request_id = 9").count() > 0
    assert len(reads) == 2


def test_a_large_batch_of_questions_has_few_parts(spark, scratch_dir):
    src, out, ck = (os.path.join(scratch_dir, d) for d in ("in", "frames", "ck"))
    spark.createDataFrame([(i, "halo") for i in range(40)], schemas.QUESTIONS).coalesce(1).write.parquet(src)
    frames = answering.chat_answer_stream(spark, src, lambda: logs_df(spark), lambda: devices_df(spark), made_up_model, out, ck, requests_per_part=2)
    assert frames.select("request_id").distinct().count() == 40
    assert 1 < spark.read.parquet(out).select("part").distinct().count() <= 5
