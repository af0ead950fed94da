"""Chat formatting at the level of tokens.

Each text is encoded on its own, then reserved ids are put around it: one that
opens a turn of a role, one that closes it. A text can therefore never be
mistaken for a marker. As tools downstream may parse the decoded text again,
strings that look like control markers are also escaped inside texts; the
escape is undone exactly when a formatted conversation is read back.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: What follows the first bracket of the control markers of chat templates. One
#: marker may stand inside another; backslashes in either change nothing.
_CONTROL = r"(?=\\*(?:\|[^|<>\s]+\|>|/?s>|/?INST\]|/?SYS>>|<\\*/?SYS>>))"
_PLAIN = re.compile(r"([<\[])" + _CONTROL)
_ESCAPED = re.compile(r"([<\[])\\" + _CONTROL)
#: Markers by role; any other role is written as "other" and named in its text.
ROLES = ("system", "user", "assistant", "tool", "other")
END = "<|end|>"


@lru_cache(maxsize=4)
def _tokenizer(path: str) -> Tokenizer:
    out = Tokenizer.from_file(path)
    out.encode_special_tokens = True  # the tokenizer's own markers are ordinary text here
    return out


def escape(text: str) -> str:
    """Put a backslash into each control string: ``</s>`` becomes ``<\\/s>``."""
    return _PLAIN.sub(r"\1\\", text)


def unescape(text: str) -> str:
    """The text that ``escape`` was given."""
    return _ESCAPED.sub(r"\1", text)


def _joined(role: str, text: str) -> tuple[int, str]:
    """The marker's number for a role, and the escaped text behind it."""
    if role in ROLES[:-1]:
        return ROLES.index(role), escape(text)
    return len(ROLES) - 1, escape(role.replace("\\", "\\\\").replace("\n", "\\n") + "\n" + text)


def format_chats(turns: DataFrame, tokenizer: str, *, id_col: str = "conv_id") -> DataFrame:
    """(id, ids, loss) per conversation: its token ids, and for each whether
    training learns it. Only the texts of the assistant are learned.

    ``turns`` has one row per turn: the id, ``turn``, ``role`` and ``text``.
    Turns are ordered by number, then by role and text where numbers repeat;
    null numbers come first, null roles and texts count as empty. ``tokenizer``
    is the path of a byte-level tokenizer file. Reserved ids follow the
    tokenizer's own: one per role of ``ROLES``, then the end marker. Turns are
    encoded where they lie, and meet their conversation afterwards, in order;
    one conversation at a time is held in memory.
    """
    reserved = _tokenizer(tokenizer).get_vocab_size()

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = _tokenizer(tokenizer)
        for batch in batches:
            marks, texts = zip(*map(_joined, batch["role"].fillna(""), batch["text"].fillna(""))) if len(batch) else ((), ())
            for at in range(0, len(texts), 256):
                coded = own.encode_batch_fast(list(texts[at:at + 256]), add_special_tokens=False)
                part = batch.iloc[at:at + 256]
                yield pd.DataFrame({"id": part["id"].array, "turn": part["turn"].array, "role": part["role"].array,
                                    "text_key": part["text_key"].array, "mark": marks[at:at + 256],
                                    "ids": [np.array(c.ids, dtype=np.int32) for c in coded]})

    def assemble(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def whole(parts: list, key) -> dict:
            lengths = np.array([len(ids) + 2 for _, ids in parts])
            ends = lengths.cumsum()
            out = np.empty(ends[-1], dtype=np.int32)
            change = np.zeros(ends[-1] + 1, dtype=np.int8)
            for (mark, ids), end in zip(parts, ends):
                start = end - len(ids) - 2
                out[start], out[start + 1:end - 1], out[end - 1] = reserved + mark, ids, reserved + len(ROLES)
                if ROLES[mark] == "assistant":
                    change[start + 1] += 1
                    change[end - 1] -= 1
            return {"id": key, "ids": out, "loss": change[:-1].cumsum().astype(bool)}

        key, parts = None, []
        for batch in batches:
            done = []
            for conv, mark, ids in zip(batch["id"], batch["mark"], batch["ids"]):
                conv = None if pd.isna(conv) else int(conv)
                if parts and conv != key:
                    done.append(whole(parts, key))
                    parts = []
                key = conv
                parts.append((mark, ids))
            if done:
                yield pd.DataFrame(done).astype({"id": "Int64"})
        if parts:
            yield pd.DataFrame([whole(parts, key)]).astype({"id": "Int64"})

    rows = turns.select(F.col(id_col).cast("long").alias("id"), F.col("turn").cast("long").alias("turn"), "role", "text",
                        F.xxhash64("text").alias("text_key"))
    coded = rows.mapInPandas(encode, "id long, turn long, role string, text_key long, mark int, ids array<int>")
    return (coded.repartition("id").sortWithinPartitions("id", "turn", "role", "text_key")
            .mapInPandas(assemble, "id long, ids array<int>, loss array<boolean>").withColumnRenamed("id", id_col))


def read_chat(ids: np.ndarray, loss: np.ndarray, tokenizer: str) -> tuple[list[tuple[str, str]], str, str]:
    """The turns (role, text) of a formatted conversation, all text that
    training learns, and the formatted text with its markers."""
    own = _tokenizer(tokenizer)
    reserved = own.get_vocab_size()
    turns, learned, shown = [], [], []
    opens = np.flatnonzero((ids >= reserved) & (ids < reserved + len(ROLES)))
    ends = np.flatnonzero(ids == reserved + len(ROLES))
    for start, end in zip(opens, ends):
        role = ROLES[ids[start] - reserved]
        said = own.decode(ids[start + 1:end].tolist(), skip_special_tokens=False)
        shown += [f"<|{role}|>", said, END]
        text = unescape(said)
        if role == "other":
            role, _, text = text.partition("\n")
            role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], role)
        if loss[start + 1:end].any():
            kept = ids[start + 1:end][loss[start + 1:end]]
            learned.append(unescape(own.decode(kept.tolist(), skip_special_tokens=False)))
        turns.append((role, text))
    return turns, "".join(learned), "".join(shown)
