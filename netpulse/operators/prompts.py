"""Prompts and generation request records."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netpulse.functions.vocabulary import DEFAULT_MODEL


@dataclass(frozen=True)
class PromptWording:
    role: str = "You are a helpful assistant for network device monitoring."
    question_prefix: str = "Message: "
    instructions: tuple[str, ...] = (
        "Reply kindly and in few words, from the facts above.",
        "Where they do not hold the answer, say so.",
        "On any other topic, say that only device status is available.",
        "Write the final answer alone: no reasoning and no <think> tags.",
    )
    separator: str = "---"
    answer_cue: str = "Reply:"


def build_prompts(contexts: DataFrame, wording: PromptWording = PromptWording()) -> DataFrame:
    """Prompt per question from role, context, question, instructions and answer cue.

    ``contexts`` needs question_id, context and text (the trimmed message). Parts are joined
    by newlines and empty parts dropped; ``concat_ws`` skips the NULLs ``nullif`` makes.
    """
    parts = [
        F.lit(wording.role),
        F.col("context"),
        F.lit(wording.separator),
        F.concat(F.lit(wording.question_prefix), F.col("text")),
        F.lit(wording.separator),
        *[F.lit(line) for line in wording.instructions],
        F.lit(wording.separator),
        F.lit(wording.answer_cue),
    ]
    prompt = F.concat_ws("\n", *[F.nullif(p, F.lit("")) for p in parts])
    return contexts.select("question_id", prompt.alias("prompt"))


def request_records(prompts: DataFrame, model: str = DEFAULT_MODEL) -> DataFrame:
    """JSON request ``{"model", "prompt", "stream": true}`` per prompt; request_id = question_id."""
    record = F.to_json(F.struct(F.lit(model).alias("model"), F.col("prompt"), F.lit(True).alias("stream")))
    return prompts.select(F.col("question_id").alias("request_id"), record.alias("record"))
