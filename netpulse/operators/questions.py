"""Validation and parsing of chat questions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netpulse.functions.text import WHITESPACE_CLASS, first_match, java_regex, unicode_trim
from netpulse.functions.vocabulary import (
    DEVICE_ID_PATTERN,
    INTENT_CHECK_STATUS,
    INTENT_KEYWORDS,
    INTENT_UNKNOWN,
    MODEL_TERM_PATTERN,
)


def validate_questions(questions: DataFrame) -> DataFrame:
    """One row per question_id: trimmed text, accepted flag and rejection reason.

    Repeated rows of one id are copies, so one is kept. Trimming removes any Unicode white
    space; case and inner spacing stay.
    """
    unique = questions.select("question_id", "message").dropDuplicates(["question_id"])
    text = unicode_trim(F.col("message"))
    reason = F.when(F.col("message").isNull(), "missing").when(text == "", "empty")
    return unique.select(
        "question_id", text.alias("text"), reason.isNull().alias("accepted"), reason.alias("reason")
    )


def split_questions(validated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected) outputs of ``validate_questions``."""
    return validated.where(F.col("accepted")), validated.where(~F.col("accepted"))


def write_split_questions(validated: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Write the ``accepted`` and ``rejected`` questions as two tables below ``path``, in one pass.

    Returns both as read back.
    """
    side = F.when(F.col("accepted"), "accepted").otherwise("rejected")
    validated.withColumn("side", side).write.partitionBy("side").parquet(path)
    table = validated.sparkSession.read.schema(f"{validated._jdf.schema().toDDL()}, side STRING").parquet(path)
    return tuple(table.where(F.col("side") == name).drop("side") for name in ("accepted", "rejected"))


def accepted_questions(questions: DataFrame) -> DataFrame:
    return split_questions(validate_questions(questions))[0].select("question_id", "text")


def parse_questions(
    questions: DataFrame,
    keywords: Sequence[str] = INTENT_KEYWORDS,
    id_pattern: str = DEVICE_ID_PATTERN,
    term_pattern: str = MODEL_TERM_PATTERN,
    keep_text: bool = False,
) -> DataFrame:
    """Intent, first device id (upper-cased) and first model term of each accepted question.

    The message is lower-cased; the intent is a keyword test; the id and the term are the
    leftmost matches of the patterns and are extracted only for status questions.
    """
    acc = accepted_questions(questions)
    m = F.lower(F.col("text"))
    intent_hit = F.lit(False)
    for kw in keywords:
        intent_hit = intent_hit | F.contains(m, F.lit(kw))
    intent = F.when(intent_hit, INTENT_CHECK_STATUS).otherwise(INTENT_UNKNOWN)
    device_id = F.when(intent_hit, F.upper(first_match(m, id_pattern)))
    term = F.when(intent_hit, first_match(m, term_pattern))
    cols = ["question_id", intent.alias("intent"), device_id.alias("device_id"), term.alias("model_term")]
    if keep_text:
        cols.append("text")
    return acc.select(*cols)


def frequent_questions(questions: DataFrame) -> DataFrame:
    """Normalised messages (trimmed, lower-cased) asked under two or more question ids."""
    unique = questions.select("question_id", "message").dropDuplicates(["question_id"])
    norm = F.lower(unicode_trim(F.col("message")))
    rows = unique.select("question_id", norm.alias("message")).where(
        F.col("message").isNotNull() & (F.col("message") != "")
    )
    grouped = rows.groupBy("message").agg(
        F.count(F.lit(1)).alias("questions"), F.min("question_id").alias("first_question_id")
    )
    return grouped.where(F.col("questions") >= 2)


# Test SQL (DuckDB dialect) used to test the jobs.
def _trim_sql(expr: str) -> str:
    ws = WHITESPACE_CLASS
    return f"regexp_replace({expr}, '^{ws}+|{ws}+$', '', 'g')"


def _lower_sql(expr: str) -> str:
    # Unicode lower-casing maps U+0130 to "i" plus U+0307; DuckDB's lower() drops the dot.
    return f"lower(replace({expr}, '\u0130', 'i\u0307'))"


def _parsed_cte() -> str:
    hit = " OR ".join(f"contains(m, '{k}')" for k in INTENT_KEYWORDS)
    id_re, term_re = java_regex(DEVICE_ID_PATTERN), java_regex(MODEL_TERM_PATTERN)
    return f"""
uq AS (SELECT DISTINCT question_id, message FROM questions),
validated AS (
    SELECT question_id, {_trim_sql("message")} AS text FROM uq
),
accepted AS (SELECT question_id, text FROM validated WHERE text IS NOT NULL AND text <> ''),
lowered AS (SELECT question_id, text, {_lower_sql('text')} AS m FROM accepted),
parsed AS (
    SELECT question_id, text,
           CASE WHEN {hit} THEN '{INTENT_CHECK_STATUS}' ELSE '{INTENT_UNKNOWN}' END AS intent,
           CASE WHEN {hit} THEN upper(NULLIF(regexp_extract(m, '{id_re}', 0), '')) END AS device_id,
           CASE WHEN {hit} THEN NULLIF(regexp_extract(m, '{term_re}', 0), '') END AS model_term
    FROM lowered
)"""


PARSED_QUESTIONS_CTE = _parsed_cte()

VALIDATE_QUESTIONS_SQL = f"""
WITH uq AS (SELECT DISTINCT question_id, message FROM questions),
t AS (SELECT question_id, message, {_trim_sql("message")} AS text FROM uq)
SELECT question_id, text,
       message IS NOT NULL AND text <> '' AS accepted,
       CASE WHEN message IS NULL THEN 'missing' WHEN text = '' THEN 'empty' END AS reason
FROM t
"""

PARSE_QUESTIONS_SQL = "WITH" + PARSED_QUESTIONS_CTE + """
SELECT question_id, intent, device_id, model_term FROM parsed
"""

FREQUENT_QUESTIONS_SQL = f"""
WITH uq AS (SELECT DISTINCT question_id, message FROM questions),
n AS (SELECT question_id, {_lower_sql(_trim_sql("message"))} AS message FROM uq)
SELECT message, count(*) AS questions, min(question_id) AS first_question_id
FROM n WHERE message IS NOT NULL AND message <> '' GROUP BY message HAVING count(*) >= 2
"""
