"""Answer times and checks on hand-made streams, made up for the tests."""

import json

from netpulse import schemas
from netpulse.operators import answer_checks
from tests.seed import t


def test_latency_counts_first_arrivals_and_waits_for_earlier_chunks(spark):
    def line(text):
        return json.dumps({"response": text})

    rows = [
        (1, 0, line("<think>x</think>"), t(1, 0, 0)), (1, 2, line("b"), t(1, 0, 1)), (1, 1, line("a"), t(1, 0, 4)), (1, 1, line("a"), t(1, 0, 9)),
        (1, 3, "", t(1, 0, 5, 500000)), (2, 0, line("no end"), t(2, 0)),
    ]
    got = {r.request_id: tuple(r)[1:] for r in answer_checks.question_answer_latency(spark.createDataFrame(rows, schemas.CHUNK_ARRIVALS)).collect()}
    assert got == {1: (4, t(1, 0, 0), t(1, 0, 5, 500000), 5.5, 3.0, 4.0), 2: (1, t(2, 0), t(2, 0), 0.0, 0.0, None)}


def test_verdicts(spark):
    statuses = [(1, "D1", " Online", True), (2, "D1", "online", True), (3, "D1", "offline", True), (4, "D1", None, True), (5, "D1", "online", True), (6, "D1", "online", False)]
    found = spark.createDataFrame(statuses, "question_id long, device_id string, status string, found boolean")
    answers = spark.createDataFrame([(1, "It is ONLINE."), (2, "online, was offline"), (3, "standby"), (4, "online"), (5, ""), (6, "online")], "request_id long, answer string")
    got = {r.question_id: r.verdict for r in answer_checks.check_stored_answers(found, answers).collect()}
    assert got == {1: "agrees", 2: "mixed", 3: "contradicts", 4: "contradicts", 5: "silent"}
