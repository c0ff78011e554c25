"""Answer a whole table of chat questions, in batch or as a stream."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netpulse import schemas
from netpulse.functions.vocabulary import DEFAULT_MODEL, THINK_CLOSE
from netpulse.operators.chunks import answers_from_frames, assemble_answers, decode_chunk_lines, gate_chunks
from netpulse.operators.generation import Generator, generate_chunks, materialise
from netpulse.operators.latest import newest_log_rows
from netpulse.operators.prompts import PromptWording, build_prompts, request_records
from netpulse.operators.questions import parse_questions, validate_questions
from netpulse.operators.retrieval import DEFAULT_K, ContextWording, question_contexts
from netpulse.session import apply_required_conf, ensure_checkpoint_dir, remove_run_folder, run_dir
from netpulse.streaming.common import read_stream, run, start, write_batch_version


def retrieval_log(logs: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """The only log rows retrieval can return: each device's ``k`` newest, materialised once.

    Every lookup of the question pipeline reads this table instead of the full log.
    """
    return materialise(newest_log_rows(logs, k), "retrieval-log")


def chunks_for_questions(
    questions: DataFrame,
    logs: DataFrame,
    devices: DataFrame,
    generate: Generator,
    model: str = DEFAULT_MODEL,
    partitions: int | None = None,
    context_wording: ContextWording = ContextWording(),
    prompt_wording: PromptWording = PromptWording(),
) -> tuple[DataFrame, DataFrame]:
    """(contexts, chunk lines) for accepted questions; the chunks are materialised once."""
    parsed = parse_questions(questions, keep_text=True)
    contexts = question_contexts(parsed, logs, devices, wording=context_wording, keep_text=True)
    records = request_records(build_prompts(contexts, prompt_wording), model)
    lines = materialise(generate_chunks(records, generate, partitions), "chunks")
    return contexts, lines


def answer_questions(
    spark: SparkSession,
    questions: DataFrame,
    logs: DataFrame,
    devices: DataFrame,
    generate: Generator,
    model: str = DEFAULT_MODEL,
    tag: str | None = THINK_CLOSE,
    partitions: int | None = None,
) -> DataFrame:
    """Validate, parse, retrieve, prompt, generate, gate and assemble, for every question.

    One row per question_id: accepted, reason (for rejected ones), branch, answer and the
    first stream error. Rejected questions get no model call.
    """
    apply_required_conf(spark)
    ensure_checkpoint_dir(spark)
    compact = retrieval_log(logs)
    contexts, lines = chunks_for_questions(questions, compact, devices, generate, model, partitions)
    answers = assemble_answers(decode_chunk_lines(lines), tag).withColumnRenamed("request_id", "question_id")
    validated = validate_questions(questions)
    return (
        validated.join(contexts.select("question_id", "branch"), "question_id", "left")
        .join(answers, "question_id", "left")
        .select("question_id", "accepted", "reason", "branch", "answer", "error")
    )


def chat_answer_stream(
    spark: SparkSession,
    source: str,
    read_logs: Callable[[], DataFrame],
    read_devices: Callable[[], DataFrame],
    generate: Generator,
    out_path: str,
    checkpoint: str,
    model: str = DEFAULT_MODEL,
    tag: str | None = THINK_CLOSE,
    files_per_batch: int | None = None,
    requests_per_part: int = 1_000,
    once: bool = True,
) -> DataFrame:
    """Answer question files arriving under ``source``, writing gated frames as they are made.

    A question id is answered once, however often and in however many files it arrives. Every
    micro-batch reads the log and the inventory anew, so answers follow the devices' status. Its
    requests go to the model in parts, the first of about ``requests_per_part`` and each later one
    twice as large as the one before, so that a large batch has few parts. The frames of each part can
    be read while the next one is generated. They are written as partition ``batch=<id>`` and
    ``part=<n>`` of ``out_path``; a retried batch rewrites only its own partitions, and the
    checkpoint makes a restart resume after the last committed batch. A batch's intermediate
    tables are removed when it is done.
    """
    ensure_checkpoint_dir(spark)

    def answer_batch(batch: DataFrame, batch_id: int) -> None:
        folder = run_dir(spark, "chat-batch")
        log = materialise(newest_log_rows(read_logs(), DEFAULT_K), path=f"{folder}/log")
        contexts = question_contexts(parse_questions(batch, keep_text=True), log, read_devices(), keep_text=True)
        records = materialise(request_records(build_prompts(contexts), model), path=f"{folder}/requests")
        shares = -(-records.count() // requests_per_part)
        share = F.pmod(F.xxhash64("request_id"), F.lit(shares))
        for part in range(shares.bit_length()):
            mine = records.where((share >= 2**part - 1) & (share < 2 ** (part + 1) - 1))
            lines = materialise(generate_chunks(mine, generate), path=f"{folder}/chunks-{part}")
            write_batch_version(gate_chunks(decode_chunk_lines(lines), tag), batch_id, out_path, part=part)
        remove_run_folder(spark, folder)

    questions = read_stream(spark, source, schemas.QUESTIONS, files_per_batch).dropDuplicates(["question_id"])
    q = start(questions.writeStream.foreachBatch(answer_batch), checkpoint, once)
    run(q, once)
    return read_answer_frames(spark, out_path)


def read_answer_frames(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select("request_id", "seq", "text", "error", F.col("batch"))


def read_stream_answers(spark: SparkSession, path: str) -> DataFrame:
    """Assembled answers of the requests that produced frames so far."""
    return answers_from_frames(read_answer_frames(spark, path).drop("batch"))
