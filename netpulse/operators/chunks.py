"""Model output streams: decoding, the reasoning gate, answers and stream statistics.

A request's chunks form one ordered stream, bounded by the model's output length, so the
windows here partition by request id. The gate finds the end of the first closing tag
without concatenating the stream. A tag of length L that ends inside chunk j starts
within the previous L - 1 characters, and those lie in the previous L - 1 non-empty text
chunks. So each chunk looks back at the tail of at most L - 1 earlier chunks, and the
first chunk whose look-back holds the tag gives the cut position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from netpulse.functions.vocabulary import THINK_CLOSE, THINK_OPEN

INVALID_RESPONSE = "invalid response"
END_OF_LINE = "end of chunk line"


def decode_chunk_lines(lines: DataFrame) -> DataFrame:
    """Classify each distinct (request_id, seq) line as text, invalid, error or skip.

    text: an object whose ``response`` is a string; invalid: ``response`` holds anything
    else (null included); error: no ``response`` but an ``error`` key (strings as is, other
    values as JSON text); skip: blank, malformed or non-object JSON, or neither key.
    """
    # Partitioning by request serves both the de-duplication and the per-request windows
    # of the gate, so the lines are shuffled once.
    unique = lines.select("request_id", "seq", "line").repartition("request_id").dropDuplicates(["request_id", "seq"])
    return classify_chunk_lines(unique)


def _with_end_mark(line: Column) -> Column:
    """A line parsed as the first value of an array that ends with ``END_OF_LINE``; NULL for malformed lines."""
    return F.try_parse_json(F.concat(F.lit("["), line, F.lit(f', "{END_OF_LINE}"]')))


def _whole_value(marked: Column) -> Column:
    """The value before the end mark, if the mark follows it directly."""
    # The parser stops after the first value. Inside an array with a mark behind it, the whole
    # line has to be that value for the mark to be the second one.
    whole = F.coalesce(F.try_variant_get(marked, "$[1]", "string") == END_OF_LINE, F.lit(False))
    return F.when(whole, F.try_variant_get(marked, "$[0]", "variant"))


def line_value(line: Column) -> Column:
    """The JSON value that a whole line holds; NULL for blank and malformed lines."""
    return _whole_value(_with_end_mark(line))


def ends_stream(line: Column) -> Column:
    """Whether a line is a JSON object whose key ``done`` holds true: the last one of an answer."""
    value = line_value(line)
    done = F.try_variant_get(value, "$.done", "variant")
    found = F.startswith(F.schema_of_variant(value), F.lit("OBJECT")) & (F.schema_of_variant(done) == F.lit("BOOLEAN")) & F.try_variant_get(done, "$", "boolean")
    # JSON has one way to write true, so lines without the word need no parsing.
    return F.coalesce(F.when(F.contains(line, F.lit("true")), found), F.lit(False))


def classify_chunk_lines(lines: DataFrame, *more: str) -> DataFrame:
    """``decode_chunk_lines`` without removing repeated lines (for streams, where the
    stateful gate ignores repeats itself); ``more`` columns are kept."""
    # Each step is a column of its own: an expression used twice in one step would be computed twice.
    keys = ["request_id", "seq", *more]
    marked = lines.select(*keys, "line", _with_end_mark(F.col("line")).alias("_marked"))
    values = marked.select(*keys, "line", _whole_value(F.col("_marked")).alias("_v"))
    is_object = F.startswith(F.schema_of_variant("_v"), F.lit("OBJECT"))
    fields = values.select(
        *keys, "line",
        F.when(is_object, F.try_variant_get("_v", "$.response", "variant")).alias("_r"),
        F.when(is_object, F.try_variant_get("_v", "$.error", "variant")).alias("_e"),
    )
    kind = (
        F.when(F.schema_of_variant("_r") == F.lit("STRING"), "text")
        .when(F.col("_r").isNotNull(), "invalid")
        .when(F.col("_e").isNotNull(), "error")
        .otherwise("skip")
    )
    # A string field takes a string as it is and any other value as JSON text, keys in their order.
    err_text = F.coalesce(F.from_json("line", "error STRING")["error"], F.lit("null"))
    return fields.select(*keys, "line", "_r", kind.alias("kind")).select(
        "request_id", "seq", "kind",
        F.when(F.col("kind") == "text", F.try_variant_get("_r", "$", "string")).alias("response"),
        F.when(F.col("kind") == "error", err_text).alias("error"), *more,
    )


def with_tag_cut(chunks: DataFrame, text: str, tag: str | None) -> DataFrame:
    """Add ``_len``, ``_start`` and ``_cut`` to chunks ordered by seq.

    ``_start`` is the offset of the row's text in the request's concatenated text and
    ``_cut`` the position just after the first ``tag`` in it (NULL when absent). The
    column ``text`` is NULL on rows that carry no text.
    """
    w = Window.partitionBy("request_id").orderBy("seq")
    length = F.coalesce(F.length(F.col(text)), F.lit(0))
    df = chunks.withColumn("_len", length).withColumn(
        "_start", F.coalesce(F.sum("_len").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    )
    if tag is None:
        return df.withColumn("_cut", F.lit(0))
    tl = len(tag)
    df = df.withColumn("_nth", F.sum((F.col("_len") > 0).cast("long")).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    back = Window.partitionBy("request_id").orderBy("_nth").rangeBetween(-(tl - 1), -1)
    piece = F.when(F.col("_len") > 0, F.col(text))
    df = df.withColumn("_tail", F.right(F.array_join(F.collect_list(piece).over(back), ""), F.lit(tl - 1)))
    local = F.concat(F.col("_tail"), F.col(text))
    pos = F.instr(local, tag)
    cand = F.when((F.col("_len") > 0) & (pos > 0), F.col("_start") - F.length("_tail") + pos - 1 + tl)
    df = df.withColumn("_cut", F.min(cand).over(Window.partitionBy("request_id")))
    return df.drop("_nth", "_tail")


def gate_rows(chunks: DataFrame, tag: str | None = THINK_CLOSE) -> DataFrame:
    """Every decoded chunk with its gated ``text`` or ``error`` (both NULL when it emits none).

    Nothing is emitted before the end of the first ``tag``; error chunks pass; the first
    invalid chunk emits ``invalid response`` and ends its request. ``tag=None`` disables the gate.
    """
    w_req = Window.partitionBy("request_id")
    stop = F.min(F.when(F.col("kind") == "invalid", F.col("seq"))).over(w_req)
    live = chunks.withColumn("_stop", stop).where(F.col("_stop").isNull() | (F.col("seq") <= F.col("_stop")))
    live = live.withColumn("_t", F.when(F.col("kind") == "text", F.col("response")))
    cut = with_tag_cut(live, "_t", tag)
    end = F.col("_start") + F.col("_len")
    text = F.when(
        (F.col("_len") > 0) & F.col("_cut").isNotNull() & (end > F.col("_cut")),
        F.expr("substring(_t, greatest(_cut - _start, 0) + 1)"),
    )
    error = F.when(F.col("kind") == "error", F.col("error")).when(F.col("kind") == "invalid", F.lit(INVALID_RESPONSE))
    return cut.select("request_id", "seq", "kind", text.alias("text"), error.alias("error"))


def gate_chunks(chunks: DataFrame, tag: str | None = THINK_CLOSE) -> DataFrame:
    """Frames: one per emitting chunk, exactly one of text and error set."""
    rows = gate_rows(chunks, tag)
    return rows.where(F.col("text").isNotNull() | F.col("error").isNotNull()).select("request_id", "seq", "text", "error")


def answers_from_frames(frames: DataFrame) -> DataFrame:
    """Answer per request from its frames: texts before the first error frame, in seq
    order ('' when none), and that error. Frame-less rows (text and error NULL) may be
    included; they only make sure their request gets a row."""
    first_err = F.min(F.when(F.col("error").isNotNull(), F.col("seq"))).over(Window.partitionBy("request_id"))
    rows = frames.withColumn("_fe", first_err)
    kept = F.when(F.col("_fe").isNull() | (F.col("seq") < F.col("_fe")), F.col("text"))
    rows = rows.withColumn("_kept", kept)
    return rows.groupBy("request_id").agg(
        F.coalesce(F.expr("listagg(_kept, '') WITHIN GROUP (ORDER BY seq)"), F.lit("")).alias("answer"),
        F.min_by(F.col("error"), F.when(F.col("seq") == F.col("_fe"), F.col("seq"))).alias("error"),
    )


def assemble_answers(chunks: DataFrame, tag: str | None = THINK_CLOSE) -> DataFrame:
    """Answer per request: frame texts before the first error frame, in seq order, and that
    error; '' when there is no text. Every request of the input gets a row."""
    return answers_from_frames(gate_rows(chunks, tag).select("request_id", "seq", "text", "error"))


def frame_records(frames: DataFrame) -> DataFrame:
    """NDJSON line per frame with exactly one key; ``to_json`` omits the NULL field."""
    return frames.select("request_id", "seq", F.to_json(F.struct("text", "error")).alias("line"))


def write_frame_records(records: DataFrame, path: str) -> None:
    """Write the lines as NDJSON text files, each request's frames together and in order."""
    (
        records.repartition("request_id")
        .sortWithinPartitions("request_id", "seq")
        .select("line")
        .write.mode("overwrite")
        .text(path)
    )


def request_stream_stats(chunks: DataFrame, tag: str = THINK_CLOSE) -> DataFrame:
    """Per request: line counts by kind, whether the reasoning tag closed, answer length and
    whether a reasoning tag leaked into the answer."""
    t = chunks.withColumn("_t", F.when(F.col("kind") == "text", F.col("response")))
    closed = with_tag_cut(t, "_t", tag).groupBy("request_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("kind") == "text").alias("text_chunks"),
        F.count_if(F.col("kind") == "skip").alias("skipped"),
        F.count_if(F.col("kind") == "error").alias("errors"),
        F.count_if(F.col("kind") == "invalid").alias("invalid"),
        F.max(F.col("_cut").isNotNull()).alias("closed"),
    )
    answers = assemble_answers(chunks, tag).select(
        "request_id",
        F.length("answer").cast("bigint").alias("answer_chars"),
        (F.contains(F.col("answer"), F.lit(THINK_OPEN)) | F.contains(F.col("answer"), F.lit(THINK_CLOSE))).alias(
            "tag_in_answer"
        ),
    )
    return closed.join(answers, "request_id")


def stream_error_counts(chunks: DataFrame) -> DataFrame:
    """Error and invalid chunks per error text: lines, distinct requests, first-line errors."""
    errs = chunks.where(F.col("kind").isin("error", "invalid")).select(
        "request_id", "seq",
        F.when(F.col("kind") == "invalid", F.lit(INVALID_RESPONSE)).otherwise(F.col("error")).alias("error"),
    )
    return errs.groupBy("error").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("request_id").alias("requests"),
        F.count_if(F.col("seq") == 0).alias("first_in_stream"),
    )


# Test SQL (DuckDB dialect) used to test the jobs. The gate is written the direct way:
# concatenate each request's text, find the tag, and cut every chunk against that position.
DECODED_CHUNKS_CTE = """
uc AS (SELECT DISTINCT request_id, seq, line FROM chunk_lines),
parsed_lines AS (
    SELECT request_id, seq, line, coalesce(json_valid(line), false) AS ok FROM uc
),
dec AS (
    SELECT request_id, seq, kind,
           CASE WHEN kind = 'text' THEN json_extract_string(line, '$.response') END AS response,
           CASE WHEN kind = 'error' THEN
                CASE WHEN json_type(line, '$.error') = 'VARCHAR' THEN json_extract_string(line, '$.error')
                     ELSE CAST(json_extract(line, '$.error') AS VARCHAR) END END AS error
    FROM (
        SELECT request_id, seq, line,
               CASE WHEN NOT ok OR json_type(line) <> 'OBJECT' THEN 'skip'
                    WHEN json_exists(line, '$.response') AND json_type(line, '$.response') = 'VARCHAR' THEN 'text'
                    WHEN json_exists(line, '$.response') THEN 'invalid'
                    WHEN json_exists(line, '$.error') THEN 'error'
                    ELSE 'skip' END AS kind
        FROM parsed_lines)
)"""

FRAMES_CTE = DECODED_CHUNKS_CTE + """,
live AS (
    SELECT * FROM (
        SELECT *, min(CASE WHEN kind = 'invalid' THEN seq END) OVER (PARTITION BY request_id) AS stop FROM dec)
    WHERE stop IS NULL OR seq <= stop
),
txt AS (
    SELECT request_id, seq, response,
           CAST(coalesce(sum(length(response)) OVER (PARTITION BY request_id ORDER BY seq
                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS BIGINT) AS start
    FROM live WHERE kind = 'text'
),
whole AS (SELECT request_id, string_agg(response, '' ORDER BY seq) AS s FROM txt GROUP BY request_id),
cut AS (
    SELECT request_id, CASE WHEN instr(s, '</think>') > 0 THEN instr(s, '</think>') + 7 END AS p FROM whole
),
frames AS (
    SELECT t.request_id, t.seq, substring(t.response, greatest(c.p - t.start, 0) + 1) AS text,
           NULL::VARCHAR AS error
    FROM txt t JOIN cut c ON t.request_id = c.request_id
    WHERE c.p IS NOT NULL AND length(t.response) > 0 AND t.start + length(t.response) > c.p
    UNION ALL
    SELECT request_id, seq, NULL::VARCHAR,
           CASE WHEN kind = 'error' THEN error ELSE 'invalid response' END
    FROM live WHERE kind IN ('error', 'invalid')
),
first_error AS (
    SELECT request_id, min(seq) AS fe FROM frames WHERE error IS NOT NULL GROUP BY request_id
),
answers AS (
    SELECT r.request_id,
           coalesce((SELECT string_agg(f.text, '' ORDER BY f.seq) FROM frames f
                     WHERE f.request_id = r.request_id AND f.text IS NOT NULL
                       AND (e.fe IS NULL OR f.seq < e.fe)), '') AS answer,
           (SELECT f.error FROM frames f WHERE f.request_id = r.request_id AND f.seq = e.fe) AS error
    FROM (SELECT DISTINCT request_id FROM chunk_lines) r
    LEFT JOIN first_error e ON e.request_id = r.request_id
)"""

DECODE_CHUNK_LINES_SQL = "WITH" + DECODED_CHUNKS_CTE + "\nSELECT request_id, seq, kind, response, error FROM dec"

GATE_CHUNKS_SQL = "WITH" + FRAMES_CTE + "\nSELECT request_id, seq, text, error FROM frames"

ASSEMBLE_ANSWERS_SQL = "WITH" + FRAMES_CTE + "\nSELECT request_id, answer, error FROM answers"

REQUEST_STREAM_STATS_SQL = "WITH" + FRAMES_CTE + """,
counts AS (
    SELECT request_id, count(*) AS lines,
           count(*) FILTER (WHERE kind = 'text') AS text_chunks,
           count(*) FILTER (WHERE kind = 'skip') AS skipped,
           count(*) FILTER (WHERE kind = 'error') AS errors,
           count(*) FILTER (WHERE kind = 'invalid') AS invalid
    FROM dec GROUP BY request_id
),
all_text AS (
    SELECT request_id, string_agg(response, '' ORDER BY seq) AS s FROM dec WHERE kind = 'text' GROUP BY request_id
)
SELECT c.request_id, c.lines, c.text_chunks, c.skipped, c.errors, c.invalid,
       coalesce(contains(t.s, '</think>'), false) AS closed,
       CAST(length(a.answer) AS BIGINT) AS answer_chars,
       contains(a.answer, '<think>') OR contains(a.answer, '</think>') AS tag_in_answer
FROM counts c LEFT JOIN all_text t ON t.request_id = c.request_id
JOIN answers a ON a.request_id = c.request_id
"""

STREAM_ERROR_COUNTS_SQL = "WITH" + DECODED_CHUNKS_CTE + """
SELECT CASE WHEN kind = 'invalid' THEN 'invalid response' ELSE error END AS error,
       count(*) AS lines, count(DISTINCT request_id) AS requests,
       count(*) FILTER (WHERE seq = 0) AS first_in_stream
FROM dec WHERE kind IN ('error', 'invalid') GROUP BY 1
"""
