"""Decoding and gating of model chunk streams."""

import json
import random

from netpulse import schemas
from netpulse.operators import chunks


def _lines(spark, streams):
    rows = []
    for rid, items in streams.items():
        for seq, item in enumerate(items):
            line = item if isinstance(item, str) and not item.startswith("T:") else json.dumps({"response": item[2:]})
            rows.append((rid, seq, line))
    return spark.createDataFrame(rows, schemas.CHUNK_LINES)


# Made-up chunk streams covering the gate's cases.
ERR = json.dumps({"error": "overloaded"})
STREAMS = {
    1: ["T:<think>a</think>Hi", "T: there"],
    2: ["T:<think>a</th", "T:ink>", "T:\n\nOK"],
    3: ["T:Hello", "T: world"],
    4: ["T:</think>A", "T:<think>b</think>C"],
    5: ["T:</think>", "T:", '{"response": "x"', "T:A"],
    6: ["T:</think>A", ERR, "T:B"],
    7: ["T:<think>", ERR],
    8: ["T:</think>A", '{"response": 5}', "T:B"],
}
ANSWERS = {
    1: ("Hi there", None), 2: ("\n\nOK", None), 3: ("", None), 4: ("A<think>b</think>C", None),
    5: ("A", None), 6: ("A", "overloaded"), 7: ("", "overloaded"), 8: ("A", "invalid response"),
}


def test_gate_and_answers(spark):
    decoded = chunks.decode_chunk_lines(_lines(spark, STREAMS))
    got = {r.request_id: (r.answer, r.error) for r in chunks.assemble_answers(decoded).collect()}
    assert got == ANSWERS
    frames = {(r.request_id, r.seq): (r.text, r.error) for r in chunks.gate_chunks(decoded).collect()}
    assert frames[(6, 1)] == (None, "overloaded") and frames[(6, 2)] == ("B", None)
    assert (8, 2) not in frames and frames[(8, 1)] == (None, "invalid response")


def test_decode_kinds(spark):
    # Made-up lines: blank, truncated, non-object, neither key, null response, object error.
    lines = ["", "   ", '{"response": "a"', "[1, 2]", '{"done": true}', '{"response": null}',
             '{"error": {"code": 5}}', '{"response": "\\u00e9", "error": "x"}',
             '{"response": "x"} trailing', '{"response": "a", "response": "b"}']
    df = spark.createDataFrame([(1, i, x) for i, x in enumerate(lines)], schemas.CHUNK_LINES)
    got = [(r.kind, r.response, r.error) for r in chunks.decode_chunk_lines(df).orderBy("seq").collect()]
    assert [g[0] for g in got] == ["skip", "skip", "skip", "skip", "skip", "invalid", "error", "text", "skip", "text"]
    assert json.loads(got[6][2]) == {"code": 5} and got[7][1] == "\u00e9" and got[9][1] == "b"


def test_answer_does_not_depend_on_chunk_split(spark):
    rng = random.Random(7)
    text = "<think>plan the answer</think>Device DEV101 is online at Jakarta. <think>x</think> ok"
    streams = {}
    for rid in range(1, 30):
        cuts = sorted(rng.sample(range(1, len(text)), rng.randint(1, 40)))
        parts = [text[a:b] for a, b in zip([0, *cuts], [*cuts, len(text)])]
        streams[rid] = ["T:" + p for p in parts]
    decoded = chunks.decode_chunk_lines(_lines(spark, streams))
    answers = {r.answer for r in chunks.assemble_answers(decoded).collect()}
    assert answers == {" Device DEV101 is online at Jakarta. <think>x</think> ok"[1:]}


def test_only_whole_json_objects_count_and_errors_keep_their_text(spark):
    # Made-up lines: two objects, trailing text, and errors that are no strings.
    lines = [
        '{"response":"a"}{"response":"b"}', '{"response":"a"},{"response":"b"}', '{"response":"a"} junk }', '{"response":"a"}] junk [',
        '{"error":{"b":1.0,"a":2}}', '{"error":[1, 2.50]}', '{"error":null}', '{"error":"caf\\u00e9"}', ' {"response":"ok"} ', '[{"response":"a"}]', "",
    ]
    df = spark.createDataFrame(list(enumerate(lines)), "seq int, line string").selectExpr("1L AS request_id", "seq", "line")
    got = {r.seq: (r.kind, r.response, r.error) for r in chunks.decode_chunk_lines(df).collect()}
    skip = ("skip", None, None)
    assert got == {
        0: skip, 1: skip, 2: skip, 3: skip, 4: ("error", None, '{"b":1.0,"a":2}'), 5: ("error", None, "[1,2.5]"), 6: ("error", None, "null"),
        7: ("error", None, "café"), 8: ("text", "ok", None), 9: skip, 10: skip,
    }


def test_each_line_is_parsed_once(spark):
    lines = spark.createDataFrame([(1, 0, '{"response": "a"}')], "request_id long, seq int, line string")
    plan = chunks.classify_chunk_lines(lines)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("parseJson") == 1
