"""Training texts from chat event logs: fold the events into final messages, render them, read them back."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.batches import prepare

START, END = "<|im_start|>", "<|im_end|>"
#: Only what this role says is trained on.
LEARNT_ROLE = "assistant"

_SEGMENT = re.compile(re.escape(START) + r"(.*?)\n(.*?)" + re.escape(END) + "\n", re.DOTALL)
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages of conversations: conv_id, turn, part, role, text.

    ``events`` has conv_id, seq, turn, part (tells messages of one turn apart), role, kind and text. Taken by seq, a
    ``delta`` adds its text to the message, an ``edit`` puts its text in place of all before, and a ``regenerate`` drops
    all before. So a message is what came since its last edit or regeneration. A null text is empty, a null role too,
    and the role is that of the message's last event. Events with equal seq are taken by kind, then text. One message's
    events meet in one row; a conversation's messages don't.
    """
    event = F.struct("seq", "kind", F.coalesce("text", F.lit("")).alias("text"), F.coalesce("role", F.lit("")).alias("role"))
    log = F.array_sort(F.collect_list(event))
    resets = F.transform("log", lambda e, n: F.when(e["kind"] == "delta", 0).otherwise(n + 1))
    since = F.slice("log", F.greatest(F.array_max(resets), F.lit(1)), F.size("log"))
    text = F.array_join(F.transform(F.filter(since, lambda e: e["kind"] != "regenerate"), lambda e: e["text"]), "")
    return events.groupBy("conv_id", "turn", "part").agg(log.alias("log")).select("conv_id", "turn", "part", F.element_at("log", -1)["role"].alias("role"), text.alias("text"))


def escape(text: Column) -> Column:
    """Take control strings out of a text: the result never holds ``<|``, and unescape() gives the text back."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: str) -> str:
    return _ESCAPED.sub(lambda m: "\n" if m[1] == "n" else m[1], text)


def render(messages: DataFrame) -> DataFrame:
    """The training text of each message: conv_id, turn, part, formatted, loss_from, loss_to.

    A conversation's text is that of its messages in order of turn and part; it is never put into one row, so there is
    no limit to its length. The loss mask covers the characters from loss_from up to loss_to, which is nothing for
    messages of other roles than the learnt one.
    """
    role = F.replace(escape(F.col("role")), F.lit("\n"), F.lit("\\n"))
    head, body = F.concat(F.lit(START), role, F.lit("\n")), escape(F.col("text"))
    learnt = F.when(F.col("role") == LEARNT_ROLE, F.length(body)).otherwise(0)
    return messages.select("conv_id", "turn", "part", F.concat(head, body, F.lit(END + "\n")).alias("formatted"), F.length(head).alias("loss_from"), (F.length(head) + learnt).alias("loss_to"))


def read_back(rendered: DataFrame) -> DataFrame:
    """Digests of each conversation as its training text tells it: one row per conv_id.

    turns_sha256 is over role, newline, text, newline of each turn; loss_chars and loss_sha256 over all text under the
    loss mask. A digest needs a conversation's text in order, so one task reads it, holding one batch of messages.
    """
    prepare(rendered.sparkSession)
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv = turns = loss = None
        n_turns = loss_chars = chars = 0

        def row() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([dict(zip(names, (conv, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), chars)))],
                                              pa.schema([(n, pa.string() if "sha" in n else pa.int64()) for n in names]))

        for batch in batches:
            for now, text, a, b in zip(*[batch.column(c).to_pylist() for c in ("conv_id", "formatted", "loss_from", "loss_to")]):
                if turns is None or now != conv:
                    if turns is not None:
                        yield row()
                    conv, turns, loss = now, hashlib.sha256(), hashlib.sha256()
                    n_turns = loss_chars = chars = 0
                for role, said in _SEGMENT.findall(text):
                    turns.update(f"{unescape(role)}\n{unescape(said)}\n".encode())
                    n_turns += 1
                learnt = unescape(text[a:b])
                loss.update(learnt.encode())
                loss_chars += len(learnt)
                chars += len(text)
        if turns is not None:
            yield row()

    rows = rendered.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "part")
    return rows.select("conv_id", "formatted", "loss_from", "loss_to").mapInArrow(work, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


def format_log(events: DataFrame) -> DataFrame:
    """Fold, render and read back a chat log: a row of digests for each conversation."""
    return read_back(render(fold_events(events)))
