"""Question validation, parsing and routing on hand-made questions."""

from netpulse import schemas
from netpulse.operators import questions, retrieval
from tests.seed import devices_df, logs_df

MESSAGES = [
    (1, "Cek status DEV101", "DEV101", None, "id_hit", "id_hit"),
    (2, "status dev103 router", "DEV103", "router", "id_hit", "id_hit"),
    (3, "status DEV999", "DEV999", None, "id_miss", "id_miss"),
    (4, "status DEV999 router", "DEV999", "router", "id_miss_model_miss", "id_miss_model_hit"),
    (5, "cek Router", None, "router", "model_miss", "model_hit"),
    (6, "cek switch", None, "switch", "model_miss", "model_hit"),
    (7, "cek OLT-JKT-001", "OLT-JKT-001", "olt", "id_miss_model_miss", "id_miss_model_miss"),
    (8, "device101", "EVICE101", None, "id_miss", "id_miss"),
    (9, "status dev 101", None, "dev 101", "model_miss", "model_miss"),
    (10, "status model router", None, "model router", "model_miss", "model_miss"),
    (11, "cek voltase", None, "olt", "model_miss", "model_miss"),
    (12, "cek status", None, None, "need_entity", "need_entity"),
    (13, "DEV101 online?", None, None, "off_topic", "off_topic"),
]


def _questions(spark, extra=()):
    rows = [(qid, msg) for qid, msg, *_ in MESSAGES] + list(extra)
    return spark.createDataFrame(rows, schemas.QUESTIONS)


def test_parse_extracts_leftmost_id_and_term(spark):
    got = {r.question_id: (r.device_id, r.model_term) for r in questions.parse_questions(_questions(spark)).collect()}
    assert got == {qid: (did, term) for qid, _, did, term, *_ in MESSAGES}


def test_routes_case_sensitive_and_not(spark):
    parsed = questions.parse_questions(_questions(spark))
    logs, devices = logs_df(spark), devices_df(spark)
    for flag, col in ((True, 4), (False, 5)):
        got = {r.question_id: r.branch for r in retrieval.route_questions(parsed, logs, devices, flag).collect()}
        assert got == {m[0]: m[col] for m in MESSAGES}, flag


def test_model_lists_case_insensitive(spark):
    parsed = questions.parse_questions(_questions(spark))
    rows = retrieval.retrieve_by_model(parsed, logs_df(spark), devices_df(spark), case_sensitive=False).collect()
    by_q = {}
    for r in sorted(rows, key=lambda r: (r.question_id, r.rank)):
        by_q.setdefault(r.question_id, []).append(r.device_id)
    assert by_q == {4: ["DEV103", "DEV101"], 5: ["DEV103", "DEV101"], 6: ["DEV105", "DEV102"]}


def test_validation_trims_unicode_space(spark):
    # Made-up messages: NULL, tab/newline only, no-break and ideographic spaces around text.
    extra = [(20, None), (21, " \t\n"), (22, "\u00a0cek\u3000status DEV101\u2003"), (22, "\u00a0cek\u3000status DEV101\u2003")]
    got = {r.question_id: (r.text, r.accepted, r.reason) for r in questions.validate_questions(_questions(spark, extra)).collect()}
    assert got[20] == (None, False, "missing")
    assert got[21] == ("", False, "empty")
    assert got[22] == ("cek\u3000status DEV101", True, None)


def test_term_matching_equals_direct_like(spark):
    # Made-up models and terms, including wildcards and non-ASCII letters.
    models = ["Router cisco QX-2210", "router_x", "Routerx", "Swicth 9", "Sérveur zte", "model a-b", "model ab_c", ""]
    terms = ["router", "r_uter", "model a_b", "sérveur", "zte", "x", "_", "%", "cisco QX"]
    mdf = spark.createDataFrame([(m,) for m in models], "device_model string")
    tdf = spark.createDataFrame([(x,) for x in terms], "term string")
    for cs in (True, False):
        got = {tuple(r) for r in retrieval.term_model_matches(tdf, mdf, cs).collect()}
        cond = "device_model LIKE concat('%', term, '%')" if cs else "lower(device_model) LIKE lower(concat('%', term, '%'))"
        want = {tuple(r) for r in tdf.join(mdf.hint("broadcast"), how="cross").where(cond).select("term", "device_model").collect()}
        assert got == want, cs


def test_accepted_and_rejected_questions_are_separate_tables(spark, scratch_dir):
    checked = questions.validate_questions(_questions(spark, [(20, None), (21, " ")]))
    accepted, rejected = questions.write_split_questions(checked, scratch_dir + "/questions")
    assert {r.question_id for r in accepted.collect()} == {m[0] for m in MESSAGES}
    assert {(r.question_id, r.reason) for r in rejected.collect()} == {(20, "missing"), (21, "empty")}
    assert accepted.columns == checked.columns
