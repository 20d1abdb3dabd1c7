"""Chat conversations as training sequences with a loss mask.

The template marks a turn of the assistant as ``text</s>`` and any other turn
as ``[INST]role\\ntext[/INST]``; each conversation starts with ``<s>``.

Sequences are assembled from tokens.  Roles and texts are encoded on their own
as ordinary text, and the control tokens are ids above the vocabulary that no
text can produce, spliced in between.  The loss mask covers the assistant's
texts and nothing else: a segment adds one where the mask starts and takes it
away where it ends, and the running sum is the mask.

Control strings that occur in a text are escaped, so that the formatted text
can be read back as well: each gets a backslash after its first character, and
strings that already look escaped get one more.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .byte_bpe import ByteBpe, read_ranks, shared_codec

CONTROLS = ("<s>", "</s>", "[INST]", "[/INST]")
START, STOP, OPEN, CLOSE = range(4)
ASSISTANT = "assistant"

_PLAIN = re.compile(r"([<\[])(\\*)(?=/?(?:s>|INST\]))")
_ESCAPED = re.compile(r"([<\[])\\(\\*)(?=/?(?:s>|INST\]))")


def escape(text: str) -> str:
    """The text with a backslash inside each control string."""
    return _PLAIN.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    """The text that ``escape`` was given."""
    return _ESCAPED.sub(r"\1\2", text)


def _role_line(role: str) -> str:
    """A role on a line of its own; its line feeds and backslashes are escaped."""
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n")) + "\n"


def _role(line: str) -> str:
    """The role that ``_role_line`` was given."""
    return re.sub(r"(?s)\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(line))


def turn_tokens(codec: ByteBpe, role: str, text: str, first: bool) -> tuple[np.ndarray, np.ndarray]:
    """Ids and loss mask of one turn; the first turn of a conversation brings the start token."""
    control = codec.size
    body = codec.encode(escape(text))
    if role == ASSISTANT:
        head, tail = [], [control + STOP]
    else:
        head = [control + OPEN, *codec.encode(_role_line(role))]
        tail = [control + CLOSE]
    head = [control + START] * first + head
    ids = np.array(head + body + tail, np.int32)
    change = np.zeros(len(ids) + 1, np.int8)
    if role == ASSISTANT:
        change[len(head)] += 1
        change[len(head) + len(body)] -= 1
    return ids, np.cumsum(change)[:-1].astype(np.int8)


def format_conversations(turns: DataFrame, rank_path: str) -> DataFrame:
    """Token ids and loss mask of every conversation, one row for each turn.

    Takes ``conv_id, turn, role, text`` (other columns are ignored) and returns
    ``conv_id, position`` (of the turn, from 0), ``start`` (tokens of the
    conversation before it), ``ids`` and ``loss_mask``.  The rows of a
    conversation, joined by position, are its sequence; they stay apart so that
    no task holds a conversation of any length.

    Turns go by ``turn``, equal ones by role and text; repeated rows are turns
    of their own.  Rows without a ``conv_id`` form one conversation.  Null roles
    and texts count as empty, and an empty table gives an empty result.  Texts
    may be of any length, also runs of blanks.
    """
    ranks = read_ranks(rank_path)
    known = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                         F.coalesce("text", F.lit("")).alias("text"))
    ordered = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    placed = known.withColumn("position", F.row_number().over(ordered) - 1)

    def assemble(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
        codec = shared_codec(ranks)
        for roles, texts, positions in batches:
            rows = [turn_tokens(codec, r, t, p == 0) for r, t, p in zip(roles, texts, positions)]
            yield pd.DataFrame(rows, columns=["ids", "loss_mask"])

    tokens = F.pandas_udf(assemble, "ids array<int>, loss_mask array<tinyint>")
    before = (Window.partitionBy("conv_id").orderBy("position")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow - 1))
    return (placed.select("conv_id", "position", tokens("role", "text", "position").alias("tokens"))
            .select("conv_id", "position", "tokens.*")
            .withColumn("start", F.coalesce(F.sum(F.size("ids")).over(before), F.lit(0)))
            .select("conv_id", "position", "start", "ids", "loss_mask"))


def read_turn(codec: ByteBpe, ids: np.ndarray, mask: np.ndarray) -> tuple[str, str, str, str]:
    """Role, text, text under the loss mask and formatted text of a turn, from its tokens alone."""
    control = codec.size
    marks = np.flatnonzero(ids >= control)
    formatted, at = [], 0
    for k in [*marks.tolist(), len(ids)]:
        formatted.append(codec.decode(ids[at:k].tolist()).decode())
        formatted += [CONTROLS[ids[k] - control]] if k < len(ids) else []
        at = k + 1
    content = codec.decode(ids[ids < control].tolist()).decode()
    if control + OPEN in ids:
        role, _, text = content.partition("\n")
    else:
        role, text = ASSISTANT, content
    learned = codec.decode(ids[mask.astype(bool) & (ids < control)].tolist()).decode()
    return _role(role), unescape(text), unescape(learned), "".join(formatted)


def conversation_digests(formatted: DataFrame, rank_path: str) -> DataFrame:
    """What each formatted conversation says, read back from its tokens.

    Returns ``conv_id, n_turns, turns_sha256`` (role, line feed, text, line
    feed for each turn), ``loss_chars`` and ``loss_sha256`` of all text under
    the loss mask, and ``formatted_chars``.  Each task streams its
    conversations in order and keeps running digests only.
    """
    ranks = read_ranks(rank_path)

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codec = shared_codec(ranks)
        current, rows = None, []

        def close() -> None:
            if current is not None:
                rows.append((current["id"], current["turns"], current["all"].hexdigest(), current["loss"],
                             current["learned"].hexdigest(), current["chars"]))

        for batch in batches:
            columns = (batch[c] for c in ("conv_key", "position", "ids", "loss_mask"))
            for key, position, ids, mask in zip(*columns):
                if position == 0:
                    close()
                    current = {"id": key, "turns": 0, "loss": 0, "chars": 0,
                               "all": hashlib.sha256(), "learned": hashlib.sha256()}
                role, text, learned, written = read_turn(codec, ids, mask)
                current["turns"] += 1
                current["all"].update(f"{role}\n{text}\n".encode())
                current["loss"] += len(learned)
                current["learned"].update(learned.encode())
                current["chars"] += len(written)
            yield pd.DataFrame(rows, columns=names)
            rows.clear()
        close()
        yield pd.DataFrame(rows, columns=names)

    names = ["conv_key", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    kind = dict(formatted.dtypes)["conv_id"]
    return (formatted.select(F.col("conv_id").cast("string").alias("conv_key"), "position", "ids", "loss_mask")
            .repartition("conv_key").sortWithinPartitions("conv_key", "position")
            .mapInPandas(digest, "conv_key string, n_turns long, turns_sha256 string, loss_chars long, "
                                 "loss_sha256 string, formatted_chars long")
            .withColumn("conv_key", F.col("conv_key").cast(kind)).withColumnRenamed("conv_key", "conv_id"))
