"""Byte-level BPE: texts to token ids by a table of ranked merges, and back."""

from __future__ import annotations

import base64
import heapq
import os
import sys
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from netpulse.llm.storage import bound_text_batches
from netpulse.llm.words import first_spans, text_runs
from netpulse.sources.tables import read_table

RANK_FILE = "byte_bpe_multi_50k.tiktoken"

# The endings that the split pattern takes off a word: 's 't 're 've 'm 'll 'd
ENDINGS = ("s", "t", "re", "ve", "m", "ll", "d")

_SPACE, _LETTER, _NUMBER, _OTHER = range(4)

# Words kept by a Python worker between batches and tasks, by rank table: their token ids as packed
# 32-bit numbers.
_KNOWN_WORDS = 400_000
_known: dict[int, dict[bytes, bytes]] = {}


def read_ranks(path: str) -> dict[bytes, int]:
    """Ranks by token bytes, from lines of base64 and number."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@lru_cache(1)
def _character_kinds() -> np.ndarray:
    kinds = np.full(sys.maxunicode + 1, _OTHER, dtype=np.uint8)
    every = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    every[0xD800:0xE000] = ord("!")
    text = every.tobytes().decode("utf-32-le")
    for kind, pattern in ((_SPACE, r"\s+"), (_LETTER, r"\p{L}+"), (_NUMBER, r"\p{N}+")):
        for found in regex.finditer(pattern, text):
            kinds[found.start() : found.end()] = kind
    return kinds


def split_words(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Byte positions in ``data`` where the words of its texts start.

    The words are the matches of

        's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

    which are runs of one kind of character with at most one space before; of white space
    before a word, the last character stands apart or is that space.
    """
    chars = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), dtype=np.uint32)
    places = np.flatnonzero((data & 0xC0) != 0x80)
    first = np.zeros(len(chars) + 1, dtype=bool)  # of a text
    first[np.searchsorted(places, offsets)] = True
    kinds = np.append(_character_kinds()[chars], _SPACE)
    spaces = kinds == _SPACE
    starts = first.copy()
    starts[1:] |= kinds[1:] != kinds[:-1]
    # The last white space before a word of the same text starts a word, or goes with that word.
    before = np.flatnonzero(spaces[:-1] & ~spaces[1:] & ~first[1:])
    starts[before] = True
    blank = before[chars[before] == ord(" ")]
    starts[blank + 1] = False

    quotes = np.flatnonzero((chars == ord("'")) & starts[:-1])
    starts = np.append(starts, True)
    last = len(chars)
    for at in quotes.tolist():
        if at + 1 < last and kinds[at + 1] == _LETTER and not first[at + 1]:
            for ending in ENDINGS:
                end = at + 1 + len(ending)
                if end <= last and not first[at + 1 : end].any() and chars[at + 1 : end].tobytes() == ending.encode("utf-32-le"):
                    starts[at + 1] = False
                    starts[end] = True
                    break
    return places[np.flatnonzero(starts[:last])]


def merge_word(word: bytes, ranks: dict[bytes, int]) -> tuple[int, ...]:
    """Token ids of one word: merge the neighbours of the lowest rank, the first ones first."""
    if word in ranks:
        return (ranks[word],)
    size = len(word)
    ends = list(range(1, size + 1))  # by start; 0 where a piece was merged into the one before
    before = list(range(-1, size - 1))
    heap = [(ranks[word[i : i + 2]], i, i + 1, i + 2) for i in range(size - 1) if word[i : i + 2] in ranks]
    heapq.heapify(heap)
    while heap:
        _, a, b, c = heapq.heappop(heap)
        if ends[a] != b or ends[b] != c:
            continue
        ends[a], ends[b] = c, 0
        if c < size:
            before[c] = a
            if (rank := ranks.get(word[a : ends[c]])) is not None:
                heapq.heappush(heap, (rank, a, c, ends[c]))
        if (p := before[a]) >= 0 and (rank := ranks.get(word[p:c])) is not None:
            heapq.heappush(heap, (rank, p, a, c))
    out, at = [], 0
    while at < size:
        out.append(ranks[word[at : ends[at]]])
        at = ends[at]
    return tuple(out)


def _encode_run(data: np.ndarray, offsets: np.ndarray, ranks: dict[bytes, int], known: dict[bytes, bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of a run of texts and each text's offsets; equal words are merged once."""
    starts = split_words(data, offsets)
    ends = np.append(starts[1:], len(data))
    at, word = first_spans(data, starts, ends)
    raw, tokens = data.tobytes(), []
    for a, b in zip(starts[at].tolist(), ends[at].tolist(), strict=True):
        ids = known.get(raw[a:b])
        if ids is None:
            ids = known[raw[a:b]] = np.array(merge_word(raw[a:b], ranks), np.int32).tobytes()
        tokens.append(ids)
    sizes = np.fromiter(map(len, tokens), np.int64, len(tokens)) // 4
    flat = np.frombuffer(b"".join(tokens), np.int32)
    from_word = (np.cumsum(sizes) - sizes)[word]
    sizes = sizes[word]
    to = np.concatenate([[0], np.cumsum(sizes)])
    ids = flat[np.repeat(from_word - to[:-1], sizes) + np.arange(to[-1])]
    return ids, to[np.searchsorted(starts, offsets)]


def _known_words(table: int) -> dict[bytes, bytes]:
    """Words that this Python process has encoded by a rank table, over batches and tasks."""
    known = _known.setdefault(table, {})
    if len(known) > _KNOWN_WORDS:
        known.clear()
    return known


def with_token_ids(documents: DataFrame, ranks: dict[bytes, int], *, text_column: str = "text", ids_column: str = "token_ids") -> DataFrame:
    """Add the token ids of each text, without special tokens; a null text has none.

    An input column named ``ids_column`` is replaced.
    """
    bound_text_batches(documents)
    documents = documents.drop(ids_column)
    table = hash(tuple(ranks.items()))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, bounds = [np.zeros(0, np.int32)], [np.zeros(1, np.int64)]
            for _, _, data, offsets in text_runs(batch.column(text_column)):
                found, to = _encode_run(data, offsets, ranks, _known_words(table))
                ids.append(found)
                bounds.append(to[1:] + bounds[-1][-1])
            tokens = pa.ListArray.from_arrays(pa.array(np.concatenate(bounds), pa.int32()), pa.array(np.concatenate(ids)))
            yield pa.RecordBatch.from_arrays([*batch.columns, tokens], names=[*batch.schema.names, ids_column])

    schema = T.StructType([*documents.schema.fields, T.StructField(ids_column, T.ArrayType(T.IntegerType()))])
    return documents.mapInArrow(encode, schema)


def decoded(ids: Column | str, ranks: dict[bytes, int]) -> Column:
    """The bytes that an array of token ids stands for: the tokens' pieces, one after another."""
    pieces = [""] * (max(ranks.values(), default=-1) + 1)
    for token, rank in ranks.items():
        pieces[rank] = token.hex()
    table = F.split(F.lit(",".join(pieces)), ",")
    return F.unhex(F.array_join(F.transform(ids, lambda i: F.get(table, i)), ""))


def document_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Token count and digests of ids and decoded bytes for every document.

    ``tokenizers`` is the folder of the rank files, by default that of TOKENIZER_DIR.
    """
    ranks = read_ranks(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], RANK_FILE))
    encoded = with_token_ids(read_table(spark, folder, "documents").select("doc_id", "text"), ranks)
    return encoded.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2(decoded("token_ids", ranks), 256).alias("decoded_sha256"),
    )
