r"""Conversations as token sequences with a loss mask.

A turn is written ``### role: text</turn>`` and a line feed.  The three marks
are reserved token ids, never the tokens of their spelling, and role and text
are encoded apart from them, so no merge crosses a mark.  Where a role or text
holds the beginning of a mark, a backslash breaks it (``#\#``, ``<\/``), and
backslashes are doubled; readers drop the first of each pair.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableml.llm.byte_pairs import BytePairs

OPEN, SAYS, CLOSE = "### ", ": ", "</turn>\n"
TRAINED_ROLE = "assistant"
# Tokens in one output row; a longer conversation goes on in further rows.
ROW_TOKENS = 1 << 20

_RISKY = re.compile(r"\\|(?<=#)#|(?<=<)/|(?<=:) ")
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)


def escape(text: str) -> str:
    """``text`` without any mark of the template inside."""
    return _RISKY.sub(lambda m: "\\" + m[0], text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def _marks(ranks: dict[bytes, int]) -> np.ndarray:
    """The three reserved ids: those after the vocabulary's last."""
    return np.arange(1, 4, dtype="<u4") + np.uint32(max(ranks.values()))


def format_conversations(turns: DataFrame, ranks: dict[bytes, int], row_tokens: int = ROW_TOKENS,
                         id_col: str = "conv_id") -> DataFrame:
    """``id, part, token_ids, loss_mask``: the turns of each conversation in order.

    ``turns`` has the columns ``turn``, ``role`` and ``text`` beside the id;
    others are ignored.  ``token_ids`` are little-endian 32-bit integers and
    ``loss_mask`` has a byte for each, 1 for the tokens of assistants' texts.
    A conversation is cut after a turn once ``row_tokens`` are reached, into
    rows numbered from 0; its rows stand together, in order, in one partition.
    Null roles and texts are empty.  Turns with equal numbers are ordered by
    role and text, and repeated rows are repeated turns.  Rows without an id
    make up one conversation without an id.
    """
    model = turns.sparkSession.sparkContext.broadcast(ranks)
    rows = turns.select(F.col(id_col).cast("long").alias("id"), "turn", F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, (opening, says, close) = BytePairs(model.value), (m.tobytes() for m in _marks(model.value))
        for batch in batches:
            roles, texts = (batch.column(c).to_pylist() for c in ("role", "text"))
            names, said = pairs.encode([escape(r) for r in roles]), pairs.encode([escape(t) for t in texts])
            yield pa.RecordBatch.from_pydict({
                "id": batch.column("id"), "turn": batch.column("turn").cast(pa.int64()),
                # A fixed order for turns with equal numbers.
                "tie": pa.array([hashlib.sha256(f"{r}\n{t}".encode()).digest() for r, t in zip(roles, texts)]),
                "ids": pa.array([opening + n + says + s + close for n, s in zip(names, said)], pa.binary()),
                "trained": pa.array([len(s) // 4 if r == TRAINED_ROLE else 0 for r, s in zip(roles, said)], pa.int64())})

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, part, held, size = None, 0, [], 0

        def row() -> pa.RecordBatch:
            ids = b"".join(h[0] for h in held)
            ends = np.cumsum([len(h[0]) // 4 for h in held])
            change = np.zeros(len(ids) // 4 + 1, np.int8)
            trained = np.array([h[1] for h in held])
            np.add.at(change, ends - 1 - trained, 1)
            np.add.at(change, ends - 1, -1)
            return pa.RecordBatch.from_pydict({
                "id": pa.array([at[0]], pa.int64()), "part": pa.array([part], pa.int32()),
                "token_ids": pa.array([ids], pa.binary()),
                "loss_mask": pa.array([np.cumsum(change[:-1], dtype=np.int8).tobytes()], pa.binary())})

        for batch in batches:
            for conv, ids, trained in zip(*(batch.column(c).to_pylist() for c in ("id", "ids", "trained"))):
                if held and ((conv,) != at or size >= row_tokens):
                    yield row()
                    part = part + 1 if (conv,) == at else 0
                    held, size = [], 0
                at = (conv,)
                held.append((ids, trained))
                size += len(ids) // 4
        if held:
            yield row()

    encoded = rows.mapInArrow(encode, "id long, turn long, tie binary, ids binary, trained long")
    return (encoded.repartition("id").sortWithinPartitions("id", "turn", "tie")
            .mapInArrow(assemble, "id long, part int, token_ids binary, loss_mask binary"))


def read_turns(ids: np.ndarray, mask: np.ndarray, pairs: BytePairs) -> Iterator[tuple[str, str, str, int]]:
    """Role, text, text under the loss mask and formatted length of each turn."""
    opening, says, close = _marks(pairs.ranks)
    for begin, middle, end in zip(*(np.flatnonzero(ids == m) for m in (opening, says, close)), strict=True):
        role, text, trained = (pairs.decode(x.tobytes()).decode() for x in (
            ids[begin + 1:middle], ids[middle + 1:end], ids[begin:end + 1][mask[begin:end + 1] == 1]))
        yield (unescape(role), unescape(text), unescape(trained),
               len(OPEN + SAYS + CLOSE) + len(role) + len(text))


def conversation_digests(formatted: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """What can be read back from the output of ``format_conversations``: turns,
    their texts' digest, and length and digest of the text that is trained on.
    A conversation's rows are read one after another, never held together."""
    model = formatted.sparkSession.sparkContext.broadcast(ranks)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, at = BytePairs(model.value), None
        turns, loss, counts = hashlib.sha256(), hashlib.sha256(), [0, 0, 0]

        def row() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({
                "conv_id": pa.array([at[0]], pa.int64()), "n_turns": [counts[0]], "turns_sha256": [turns.hexdigest()],
                "loss_chars": [counts[1]], "loss_sha256": [loss.hexdigest()], "formatted_chars": [counts[2]]})

        for batch in batches:
            for conv, _, ids, mask in zip(*(c.to_pylist() for c in batch.columns)):
                if (conv,) != at:
                    if at is not None:
                        yield row()
                    at, turns, loss, counts = (conv,), hashlib.sha256(), hashlib.sha256(), [0, 0, 0]
                for role, text, trained, size in read_turns(np.frombuffer(ids, "<u4"), np.frombuffer(mask, np.int8), pairs):
                    turns.update(f"{role}\n{text}\n".encode())
                    loss.update(trained.encode())
                    counts = [counts[0] + 1, counts[1] + len(trained), counts[2] + size]
        if at is not None:
            yield row()

    return formatted.mapInArrow(digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                        "loss_sha256 string, formatted_chars long")
