"""Chat formatting by token-level assembly.

Each text is encoded on its own and framed by reserved ids beyond the tokenizer's vocabulary, so no text can forge a
turn mark. The loss mask is the running sum of marks that open and close an answer. Control strings in
a text are escaped, so the written form can be read back as well.

An assistant's turn reads ``<s>text</s>``; any other turn reads ``[INST]role``, a line feed, ``text[/INST]``.
"""

from __future__ import annotations

import hashlib
import os
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.llm.tokens import decode_escaping, encode_escaping, encoder

#: Control strings and their reserved ids.
CONTROLS = {"[INST]": 60000, "[/INST]": 60001, "<s>": 60002, "</s>": 60003, "\n": 60004}
OPEN, CLOSE, ANSWER, ANSWERED, NAMED = CONTROLS.values()
_MARKS = "|".join(re.escape(c) for c in CONTROLS if c != "\n")
TEXT = re.compile(rf"(\\*)({_MARKS}|\Z)")
ROLE = re.compile(rf"(\\*)({_MARKS}|\n|\Z)")


def formatted_turns(chats: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Encodes every turn of (conv_id, turn, role, text) to ``ids`` and its ``loss_mask`` (1 on ids to learn).

    A conversation's turns in order, joined, are its training sequence. A null text or role counts as empty. Turns are
    formatted row by row, so a conversation of any length is spread over all tasks.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

    def turn_ids(role: str | None, text: str | None) -> np.ndarray:
        def ids(part, controls):
            return np.frombuffer(encoder(path).encode(encode_escaping(part, controls)), "<u4")

        if role == "assistant":
            return np.concatenate([[ANSWER], ids(text, TEXT), [ANSWERED]])
        return np.concatenate([[OPEN], ids(role, ROLE), [NAMED], ids(text, TEXT), [CLOSE]])

    def run(batches):
        for batch in batches:
            ids = [turn_ids(r, t).astype(np.int32) for r, t in zip(*(batch.column(i).to_pylist() for i in (2, 3)))]
            mask = [np.cumsum(np.concatenate([[0], x[:-1] == ANSWER])) - np.cumsum(x == ANSWERED) for x in ids]
            arrays = [*(batch.column(i) for i in (0, 1)), pa.array(ids, pa.list_(pa.int32())),
                      pa.array([m.astype(np.int8) for m in mask], pa.list_(pa.int8()))]
            yield pa.RecordBatch.from_arrays(arrays, ["conv_id", "turn", "ids", "loss_mask"])

    return (chats.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role", "text")
            .mapInArrow(run, "conv_id long, turn long, ids array<int>, loss_mask array<tinyint>"))


def read_back(turns: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Reads formatted turns back, one row per conversation, from nothing but their ids and masks.

    Returns conv_id, n_turns, turns_sha256 (role, line feed, text, line feed per turn), loss_chars and loss_sha256 (the
    text under the mask) and formatted_chars (the length as written). Turns come in order of ``turn``, ties by their
    ids. Each conversation streams through one task, as a running hash needs it to, one batch at a time.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    names = {v: k for k, v in CONTROLS.items()}
    columns = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def read(ids: np.ndarray, mask: np.ndarray) -> tuple[str, str, str, int]:
        decode = lambda part: encoder(path).tokenizer.decode(part.tolist(), skip_special_tokens=False)
        marks = np.flatnonzero(ids >= OPEN)
        parts = [decode(ids[a + 1:b]) for a, b in zip(marks[:-1], marks[1:])]
        role = "assistant" if ids[0] == ANSWER else decode_escaping(parts[0], ROLE)
        learnt = decode_escaping(decode(ids[mask > 0]), TEXT)
        return (role, decode_escaping(parts[-1], TEXT), learnt,
                sum(map(len, parts)) + sum(len(names[i]) for i in ids[marks].tolist()))

    def digest(batches):
        now, state = None, None

        def row():
            return pa.RecordBatch.from_arrays(
                [pa.array([v]) for v in (now, state[0], state[1].hexdigest(), state[2], state[3].hexdigest(), state[4])],
                columns)

        for batch in batches:
            for conv, ids, mask in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2)):
                if state is None or conv != now:
                    if state:
                        yield row()
                    now, state = conv, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                role, text, learnt, chars = read(ids.values.to_numpy(), mask.values.to_numpy())
                state[0] += 1
                state[1].update(f"{role}\n{text}\n".encode())
                state[2] += len(learnt)
                state[3].update(learnt.encode())
                state[4] += chars
        if state:
            yield row()

    return (turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "ids")
            .select("conv_id", "ids", "loss_mask")
            .mapInArrow(digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                "loss_sha256 string, formatted_chars long"))
