"""Retrieval for a whole table of questions: routing, id lookups and model-term searches.

The assistant answers one question at a time with up to two filtered, sorted, limited
scans. Here all questions are answered at once against a per-device table of newest rows
(``netpulse.operators.latest``): a device's newest enriched rows are the only ones a
lookup can return, so nothing joins the questions to the full event table.

Model terms match models by LIKE '%term%'. Instead of a nested-loop join of terms against
models, each term is keyed by its longest literal run. Every model that matches contains
that run, so the candidate pairs come from an equi-join between the keys and the models'
substrings of the keys' lengths. LIKE is then checked on the candidates only.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from netpulse.functions.ordering import recency_order
from netpulse.functions.text import contains_pattern, like_literal_key
from netpulse.functions.timefmt import python_time_text
from netpulse.functions.vocabulary import INTENT_CHECK_STATUS
from netpulse.operators.enrich import ENRICHED_ROWS_CTE
from netpulse.operators.generation import materialise
from netpulse.operators.latest import first_per_device, newest_enriched_rows
from netpulse.operators.questions import PARSED_QUESTIONS_CTE
from netpulse.schemas import ACTIVITY_COLUMNS

MODEL_HIT_BRANCHES = ("model_hit", "id_miss_model_hit")
ID_MISS_BRANCHES = ("id_miss", "id_miss_model_hit", "id_miss_model_miss")
DEFAULT_K = 5


def recent_rows(logs: DataFrame, devices: DataFrame, k: int) -> DataFrame:
    """Every device's newest enriched rows, computed once for all the lookups of a job."""
    return materialise(newest_enriched_rows(logs, devices, k), "recent-activity")


def _left_join(questions: DataFrame, found: DataFrame, key: str) -> DataFrame:
    """Left join by a column that is NULL for many questions; those get keys of their own, which
    match nothing, so that they do not meet in one partition."""
    own = F.coalesce(F.col(key), F.concat(F.lit("\u0000"), F.col("question_id").cast("string")))
    return questions.withColumn("_key", own).join(found.withColumnRenamed(key, "_key"), "_key", "left").drop("_key")


def _cmp(col: Column, case_sensitive: bool) -> Column:
    return col if case_sensitive else F.lower(col)


def term_model_matches(terms: DataFrame, models: DataFrame, case_sensitive: bool = True) -> DataFrame:
    """Distinct (term, device_model) with device_model LIKE '%term%'.

    ``terms`` has a ``term`` column and ``models`` a ``device_model`` column. Without case
    sensitivity both sides are lower-cased first.
    """
    t = (
        terms.select("term").where(F.col("term").isNotNull()).distinct()
        .withColumn("t_cmp", _cmp(F.col("term"), case_sensitive))
        .withColumn("key", like_literal_key(F.col("t_cmp")))
    )
    sizes = t.agg(F.collect_set(F.length("key"))).scalar()
    m = (
        models.select("device_model").where(F.col("device_model").isNotNull()).distinct()
        .withColumn("m_cmp", _cmp(F.col("device_model"), case_sensitive))
        .withColumn("m_len", F.length("m_cmp"))
    )
    starts = m.select(
        "device_model", "m_cmp", "m_len",
        F.explode(F.when(F.col("m_len") > 0, F.sequence(F.lit(1), F.col("m_len"))).otherwise(F.array())).alias("start"),
    )
    lengths = starts.select("device_model", "m_cmp", "m_len", "start", F.explode(sizes).alias("n"))
    lengths = lengths.where((F.col("n") > 0) & (F.col("start") + F.col("n") - 1 <= F.col("m_len")))
    subs = lengths.select("device_model", "m_cmp", F.substring("m_cmp", F.col("start"), F.col("n")).alias("key"))
    # A pattern made only of wildcards has an empty key and is checked against every model.
    subs = subs.unionByName(m.where(F.array_contains(sizes, 0)).select("device_model", "m_cmp", F.lit("").alias("key"))).distinct()
    cand = subs.join(t, "key")
    hit = F.like(F.col("m_cmp"), contains_pattern(F.col("t_cmp")))
    return cand.where(hit).select("term", "device_model").distinct()


def asked_terms(parsed: DataFrame) -> DataFrame:
    return parsed.select(F.col("model_term").alias("term")).where(F.col("term").isNotNull()).distinct()


def _ranked_term_rows(recent: DataFrame, pairs: DataFrame, k: int) -> DataFrame:
    # A term's newest rows are among those of each of its models, so models are cut to k rows first.
    newest = Window.partitionBy("device_model").orderBy(*recency_order(with_device=True))
    recent = recent.where(F.col("device_model").isNotNull()).withColumn("_n", F.row_number().over(newest))
    rows = recent.where(F.col("_n") <= k).drop("_n").join(pairs, "device_model")
    w = Window.partitionBy("term").orderBy(*recency_order(with_device=True))
    ranked = rows.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("term", "rank", "device_id", "device_model", "location", "status", "timestamp")


def newest_rows_per_term(
    parsed: DataFrame, logs: DataFrame, devices: DataFrame, k: int = DEFAULT_K, case_sensitive: bool = True
) -> DataFrame:
    """For each asked term, its ``k`` newest enriched rows among models containing it.

    ``row_number() <= k`` per term is planned with a partial limit before the shuffle, so a
    common term (many models) still sends at most ``k`` rows per map task.
    """
    recent = recent_rows(logs, devices, k)
    return _ranked_term_rows(recent, term_model_matches(asked_terms(parsed), recent, case_sensitive), k)


def term_device_lists(newest: DataFrame) -> DataFrame:
    """Each device once per term, at its best rank, re-ranked 1, 2, ... (at most k rows)."""
    w_dev = Window.partitionBy("term", "device_id").orderBy("rank")
    firsts = newest.withColumn("_d", F.row_number().over(w_dev)).where(F.col("_d") == 1).drop("_d")
    w_term = Window.partitionBy("term").orderBy("rank")
    return firsts.withColumn("rank", F.row_number().over(w_term))


def _route(parsed: DataFrame, recent: DataFrame, pairs: DataFrame, keep_parse: bool) -> DataFrame:
    active = recent.select("device_id").distinct().withColumn("id_found", F.lit(True))
    found_terms = pairs.select(F.col("term").alias("model_term")).distinct().withColumn("term_found", F.lit(True))
    p = _left_join(_left_join(parsed, active, "device_id"), found_terms, "model_term")
    has_id, has_term = F.col("device_id").isNotNull(), F.col("model_term").isNotNull()
    id_found = F.coalesce(F.col("id_found"), F.lit(False))
    term_found = F.coalesce(F.col("term_found"), F.lit(False))
    branch = (
        F.when(F.col("intent") != INTENT_CHECK_STATUS, "off_topic")
        .when(has_id & id_found, "id_hit")
        .when(has_id & has_term & term_found, "id_miss_model_hit")
        .when(has_id & has_term, "id_miss_model_miss")
        .when(has_id, "id_miss")
        .when(has_term & term_found, "model_hit")
        .when(has_term, "model_miss")
        .otherwise("need_entity")
    )
    cols = ["question_id", branch.alias("branch")]
    if keep_parse:
        cols += ["intent", "device_id", "model_term"] + (["text"] if "text" in parsed.columns else [])
    return p.select(*cols)


def route_questions(
    parsed: DataFrame, logs: DataFrame, devices: DataFrame, case_sensitive: bool = True, keep_parse: bool = False
) -> DataFrame:
    """One of eight branches per accepted question; a found id wins over the term."""
    recent = recent_rows(logs, devices, DEFAULT_K)
    pairs = term_model_matches(asked_terms(parsed), recent, case_sensitive)
    return _route(parsed, recent, pairs, keep_parse)


def latest_by_device(logs: DataFrame, devices: DataFrame) -> DataFrame:
    # The same per-device table as the model search, so one plan feeds every lookup.
    rows = newest_enriched_rows(logs, devices, DEFAULT_K)
    return first_per_device(rows, recency_order(with_device=True)).select(*ACTIVITY_COLUMNS)


def retrieve_by_id(parsed: DataFrame, logs: DataFrame, devices: DataFrame) -> DataFrame:
    """Each question naming a device id, with that device's newest enriched row if any."""
    asked = parsed.where(F.col("device_id").isNotNull()).select("question_id", "device_id")
    latest = latest_by_device(logs, devices).withColumn("found", F.lit(True))
    out = asked.join(latest, "device_id", "left")
    return out.select(
        "question_id", "device_id", F.coalesce(F.col("found"), F.lit(False)).alias("found"),
        "device_model", "location", "timestamp", "status",
    )


def retrieve_by_model(
    parsed: DataFrame, logs: DataFrame, devices: DataFrame, case_sensitive: bool = True, k: int = DEFAULT_K
) -> DataFrame:
    """Questions routed to a model search, with the distinct devices among their term's
    ``k`` newest matching rows, in rank order."""
    recent = recent_rows(logs, devices, k)
    pairs = term_model_matches(asked_terms(parsed), recent, case_sensitive)
    routes = _route(parsed, recent, pairs, keep_parse=True)
    asked = routes.where(F.col("branch").isin(list(MODEL_HIT_BRANCHES))).select(
        "question_id", F.col("model_term").alias("term")
    )
    lists = term_device_lists(_ranked_term_rows(recent, pairs, k))
    return asked.join(lists, "term").select(
        "question_id", "rank", "term", "device_id", "device_model", "location", "status", "timestamp"
    )


@dataclass(frozen=True)
class ContextWording:
    """Templates of the retrieval context, in ``format_string`` syntax."""

    id_hit: str = "Newest report of %s: model %s, status %s, site %s, time %s."
    device_line: str = "* %s | model %s | status %s | site %s | time %s"
    id_miss_model_hit: str = "Nothing is logged for %s. Newest reports of devices whose model contains '%s':"
    model_hit: str = "Newest reports of devices whose model contains '%s':"
    id_miss_model_miss: str = "Neither %s nor a device whose model contains '%s' has reported a status."
    id_miss: str = "Nothing is logged for %s."
    model_miss: str = "No device whose model contains '%s' has reported a status."
    need_entity: str = "No device id or model is named; a status can only be looked up by one of them."
    off_topic: str = "Only device status is available, and the message asks for something else."
    unknown_model: str = "unknown model"
    unknown_status: str = "unknown status"
    unknown_location: str = "unknown location"
    unknown_time: str = "an unknown time"


def _row_text(template: str, wording: ContextWording) -> Column:
    return F.format_string(
        template,
        F.col("device_id"),
        F.coalesce(F.col("device_model"), F.lit(wording.unknown_model)),
        F.coalesce(F.col("status"), F.lit(wording.unknown_status)),
        F.coalesce(F.col("location"), F.lit(wording.unknown_location)),
        F.coalesce(python_time_text(F.col("timestamp")), F.lit(wording.unknown_time)),
    )


def question_contexts(
    parsed: DataFrame,
    logs: DataFrame,
    devices: DataFrame,
    case_sensitive: bool = True,
    k: int = DEFAULT_K,
    wording: ContextWording = ContextWording(),
    keep_text: bool = False,
) -> DataFrame:
    """Branch, listed device ids and context text per accepted question.

    Device lists are rendered once per term (at most ``k`` lines each) and then joined to
    the questions that asked for the term.
    """
    recent = recent_rows(logs, devices, k)
    pairs = term_model_matches(asked_terms(parsed), recent, case_sensitive)
    routes = _route(parsed, recent, pairs, keep_parse=True)
    latest = first_per_device(recent, recency_order(with_device=True)).select(
        "device_id", _row_text(wording.id_hit, wording).alias("id_sentence")
    )
    lists = term_device_lists(_ranked_term_rows(recent, pairs, k))
    per_term = lists.withColumn("line", _row_text(wording.device_line, wording)).groupBy("term").agg(
        F.expr("listagg(line, '\\n') WITHIN GROUP (ORDER BY rank)").alias("lines"),
        F.sort_array(F.collect_list(F.struct("rank", "device_id"))).getField("device_id").alias("listed"),
    )
    q = _left_join(_left_join(routes, latest, "device_id"), per_term.withColumnRenamed("term", "model_term"), "model_term")
    b, did, term = F.col("branch"), F.col("device_id"), F.col("model_term")
    context = (
        F.when(b == "id_hit", F.col("id_sentence"))
        .when(b == "id_miss_model_hit", F.concat_ws("\n", F.format_string(wording.id_miss_model_hit, did, term), F.col("lines")))
        .when(b == "model_hit", F.concat_ws("\n", F.format_string(wording.model_hit, term), F.col("lines")))
        .when(b == "id_miss_model_miss", F.format_string(wording.id_miss_model_miss, did, term))
        .when(b == "id_miss", F.format_string(wording.id_miss, did))
        .when(b == "model_miss", F.format_string(wording.model_miss, term))
        .when(b == "need_entity", F.lit(wording.need_entity))
        .otherwise(F.lit(wording.off_topic))
    )
    ids = (
        F.when(b == "id_hit", F.array(did))
        .when(b.isin(list(MODEL_HIT_BRANCHES)), F.col("listed"))
        .otherwise(F.array().cast("array<string>"))
    )
    cols = ["question_id", "branch", ids.alias("device_ids"), context.alias("context")]
    if keep_text:
        cols.append("text")
    return q.select(*cols)


# Test SQL (DuckDB dialect) used to test the jobs. It ranks every joined row per term
# with a LIKE join, the direct form of the search.
def _retrieval_cte(case_sensitive: bool = True) -> str:
    model = "j.device_model" if case_sensitive else "lower(j.device_model)"
    term = "t.term" if case_sensitive else "lower(t.term)"
    return "WITH" + ENRICHED_ROWS_CTE + "," + PARSED_QUESTIONS_CTE + f""",
terms AS (SELECT DISTINCT model_term AS term FROM parsed WHERE model_term IS NOT NULL),
term_rows AS (
    SELECT t.term, j.device_id, j.device_model, j.location, j.status, j.timestamp,
           CAST(row_number() OVER (
               PARTITION BY t.term
               ORDER BY j.timestamp DESC NULLS LAST, j.device_id ASC NULLS LAST, j.status ASC NULLS LAST,
                        j.device_model ASC NULLS LAST, j.location ASC NULLS LAST) AS INTEGER) AS rank
    FROM terms t JOIN joined j ON {model} LIKE '%' || {term} || '%'
),
top_rows AS (SELECT * FROM term_rows WHERE rank <= 5),
firsts AS (
    SELECT *, row_number() OVER (PARTITION BY term, device_id ORDER BY rank) AS d FROM top_rows
),
lists AS (
    SELECT term, CAST(row_number() OVER (PARTITION BY term ORDER BY rank) AS INTEGER) AS rank,
           device_id, device_model, location, status, timestamp
    FROM firsts WHERE d = 1
),
ids AS (SELECT DISTINCT device_id FROM joined),
found_terms AS (SELECT DISTINCT term FROM term_rows),
routes AS (
    SELECT p.question_id, p.text, p.device_id, p.model_term,
           CASE WHEN p.intent <> '{INTENT_CHECK_STATUS}' THEN 'off_topic'
                WHEN p.device_id IS NOT NULL AND i.device_id IS NOT NULL THEN 'id_hit'
                WHEN p.device_id IS NOT NULL AND p.model_term IS NOT NULL AND f.term IS NOT NULL THEN 'id_miss_model_hit'
                WHEN p.device_id IS NOT NULL AND p.model_term IS NOT NULL THEN 'id_miss_model_miss'
                WHEN p.device_id IS NOT NULL THEN 'id_miss'
                WHEN p.model_term IS NOT NULL AND f.term IS NOT NULL THEN 'model_hit'
                WHEN p.model_term IS NOT NULL THEN 'model_miss'
                ELSE 'need_entity' END AS branch
    FROM parsed p LEFT JOIN ids i ON p.device_id = i.device_id
    LEFT JOIN found_terms f ON p.model_term = f.term
),
latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY device_id
            ORDER BY timestamp DESC NULLS LAST, status ASC NULLS LAST,
                     device_model ASC NULLS LAST, location ASC NULLS LAST) AS rn
        FROM joined) WHERE rn = 1
)"""


NEWEST_ROWS_PER_TERM_SQL = _retrieval_cte() + """
SELECT term, rank, device_id, device_model, location, status, timestamp FROM top_rows
"""

ROUTE_QUESTIONS_SQL = _retrieval_cte() + "\nSELECT question_id, branch FROM routes"


def _by_model_sql(case_sensitive: bool) -> str:
    return _retrieval_cte(case_sensitive) + """
SELECT r.question_id, l.rank, l.term, l.device_id, l.device_model, l.location, l.status, l.timestamp
FROM routes r JOIN lists l ON r.model_term = l.term
WHERE r.branch IN ('model_hit', 'id_miss_model_hit')
"""


RETRIEVE_BY_MODEL_SQL = _by_model_sql(True)
RETRIEVE_BY_MODEL_CI_SQL = _by_model_sql(False)

RETRIEVE_BY_ID_SQL = _retrieval_cte() + """
SELECT p.question_id, p.device_id, l.device_id IS NOT NULL AS found,
       l.device_model, l.location, l.timestamp, l.status
FROM parsed p LEFT JOIN latest l ON p.device_id = l.device_id
WHERE p.device_id IS NOT NULL
"""
