"""Chats as token ids for fine-tuning, with a mask of what the model should learn to say.

A user's turn is ``[INST]text[/INST]``, an assistant's ``text</s>`` and any other
role's ``[ROLE]role[/ROLE]text</s>``. The marks are reserved ids spliced between
separately encoded texts, so no text can produce one. Marks spelled out in a
text get a backslash after their first character, which keeps the formatted
string unambiguous too and is undone when reading back.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MARKS = ("[INST]", "[/INST]", "</s>", "[ROLE]", "[/ROLE]")
FIRST_MARK = 50257
IDS = {mark: FIRST_MARK + n for n, mark in enumerate(MARKS)}
SPELLED = re.compile(r"([\[<])(\\*)(/?INST\]|/?ROLE\]|/s>)")
ESCAPED = re.compile(r"([\[<])\\(\\*)(/?INST\]|/?ROLE\]|/s>)")
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def escape(text: str) -> str:
    """``text`` without any string that reads as a mark."""
    return SPELLED.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1\2\3", text)


@cache
def byte_tokens(path: str):
    """The byte-level BPE encoding whose ranks the file at ``path`` lists, loaded once a process."""
    import tiktoken

    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding("bytes", pat_str=WORDS, mergeable_ranks=ranks, special_tokens=IDS)


def segments(role: str, text: str) -> list[tuple[str, bool, bool]]:
    """(string, whether it is a mark, whether the model learns it) for one turn."""
    if role == "user":
        return [("[INST]", True, False), (text, False, False), ("[/INST]", True, False)]
    if role == "assistant":
        return [(text, False, True), ("</s>", True, False)]
    return [("[ROLE]", True, False), (role, False, False), ("[/ROLE]", True, False), (text, False, False), ("</s>", True, False)]


def format_turns(turns: DataFrame, tokenizer: str) -> DataFrame:
    """One row per turn: conv_id, turn, start, ids and learn.

    ``ids`` are the turn's token ids, ``learn`` marks those of assistant texts and
    ``start`` is the number of ids before the turn, so a conversation is its rows'
    ids in order of start. Turns are ordered by number, null first, then by role
    and text; repeated rows stay. A null role or text counts as empty. Other
    columns are ignored. ``tokenizer`` is a file of byte-level BPE ranks.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = byte_tokens(tokenizer)
        for batch in batches:
            parts = [segments(r or "", t or "") for r, t in zip(batch["role"].to_pylist(), batch["text"].to_pylist())]
            flat = [x for p in parts for x in p]
            coded = [[IDS[s]] if mark else bpe.encode_ordinary(escape(s)) for s, mark, _ in flat]
            ends = np.r_[0, np.cumsum([len(c) for c in coded])].astype(np.int64)
            learned = np.array([x[2] for x in flat], np.int64)
            change = np.zeros(ends[-1] + 1, np.int64)
            np.add.at(change, ends[:-1], learned)
            np.add.at(change, ends[1:], -learned)
            rows = pa.array(ends[np.r_[0, np.cumsum([len(p) for p in parts])].astype(np.int64)].astype(np.int32))
            ids = pa.array([i for c in coded for i in c], pa.int32())
            learn = pa.array(np.cumsum(change)[:-1] > 0)
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in ("conv_id", "turn", "place")), pa.ListArray.from_arrays(rows, ids), pa.ListArray.from_arrays(rows, learn)],
                names=["conv_id", "turn", "place", "ids", "learn"],
            )

    keyed = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.col("turn").cast("long").alias("turn"),
        "role",
        "text",
        F.concat_ws("\n", F.coalesce("role", F.lit("")), F.sha2(F.coalesce("text", F.lit("")), 256)).alias("place"),
    )
    coded = keyed.mapInArrow(encode, "conv_id long, turn long, place string, ids array<int>, learn array<boolean>")
    before = Window.partitionBy("conv_id").orderBy("turn", "place").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum(F.size("ids").cast("long")).over(before), F.lit(0))
    return coded.select("conv_id", "turn", start.alias("start"), "ids", "learn")


def read_turn(ids: np.ndarray, bpe) -> tuple[str, str, str]:
    """Role, text and formatted string of one turn's ids."""
    marks = np.flatnonzero(ids >= FIRST_MARK)
    texts = [bpe.decode(part[part < FIRST_MARK].tolist()) for part in np.split(ids, marks)]
    whole = texts[0] + "".join(MARKS[ids[m] - FIRST_MARK] + t for m, t in zip(marks, texts[1:]))
    if ids[0] == IDS["[INST]"]:
        return "user", unescape(texts[1]), whole
    if ids[0] == IDS["[ROLE]"]:
        return unescape(texts[1]), unescape(texts[2]), whole
    return "assistant", unescape(texts[0]), whole


def read_back(formatted: DataFrame, tokenizer: str) -> DataFrame:
    """Per conversation, what its ids say: counts and SHA-256 digests of all turns and of the learned text.

    Returns conv_id, n_turns, turns_sha256 (role and text of each turn, a line feed
    after both), loss_chars, loss_sha256 (text under the mask) and formatted_chars.
    Turns stream through in order, so a conversation of any length takes little memory.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = byte_tokens(tokenizer)
        now, done, first = None, [], True

        def closed() -> dict:
            return {**now, "turns_sha256": now["turns_sha256"].hexdigest(), "loss_sha256": now["loss_sha256"].hexdigest()}

        for batch in batches:
            for conv, ids, learn in zip(batch["conv_id"].to_pylist(), batch["ids"], batch["learn"]):
                if first or conv != now["conv_id"]:
                    if not first:
                        done.append(closed())
                    now, first = dict.fromkeys(RESULT.names, 0) | {"conv_id": conv}, False
                    now |= {"turns_sha256": hashlib.sha256(), "loss_sha256": hashlib.sha256()}
                ids = ids.values.to_numpy()
                role, text, whole = read_turn(ids, bpe)
                learned = unescape(bpe.decode(ids[learn.values.to_numpy(zero_copy_only=False)].tolist()))
                now["turns_sha256"].update(f"{role}\n{text}\n".encode())
                now["loss_sha256"].update(learned.encode())
                now["n_turns"] += 1
                now["loss_chars"] += len(learned)
                now["formatted_chars"] += len(whole)
            if done:
                yield pa.RecordBatch.from_pylist(done, RESULT)
                done = []
        if not first:
            yield pa.RecordBatch.from_pylist([closed()], RESULT)

    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "start")
    return ordered.mapInArrow(
        digest,
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long",
    )


RESULT = pa.schema(
    [("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
     ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())]
)
