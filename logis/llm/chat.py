"""Conversations for training, taken from trees of replies.

Messages name the message they answer. Each self-join doubles the distance
over which ancestors and the scores on the way to them are known, so a thread
of a thousand turns takes ten rounds. Paths from root to leaf are ranked by
their mean score, and only the best ones are then listed message by message
and written out with a template:

    <|turn|>role
    text<|end|>

Control strings inside a text get a backslash after their first character, so
no text can open or close a turn; :func:`parse_turns` takes it away again.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logis.llm.arrays import small_batches
from logis.sources.store import materialize

TRAINED_ROLE = "assistant"
# Control strings of this and other common chat templates, without their first character.
_CONTROL = r"\|turn\|>|\|end\|>|\|im_start\|>|\|im_end\|>|\|endoftext\|>|/?s>|/?INST\]|</?SYS>>"
_ESCAPE = re.compile(rf"([<\[])(\\*)(?={_CONTROL})")
_RESTORE = re.compile(rf"([<\[])\\(\\*)(?={_CONTROL})")
_TURN = re.compile(r"<\|turn\|>(.*?)\n(.*?)<\|end\|>\n", re.S)
_BATCH_ITEMS = 5_000
CONVERSATION = "text string, loss_spans array<struct<start:int,length:int>>"


def escape(text: str) -> str:
    return _ESCAPE.sub(r"\1\\\2", text)


def restore(text: str) -> str:
    return _RESTORE.sub(r"\1\2", text)


def format_turns(turns: Iterable[tuple[str | None, str | None]]) -> tuple[str, list[dict[str, int]]]:
    """One conversation as text, and the spans (in code points) whose loss counts: each reply's text."""
    parts, spans, size = [], [], 0
    for role, text in turns:
        # A role is a single line, so its line ends are written as escapes.
        name = escape((role or "").replace("\\", "\\\\").replace("\n", "\\n"))
        head, body = f"<|turn|>{name}\n", escape(text or "")
        if role == TRAINED_ROLE:
            spans.append({"start": size + len(head), "length": len(body)})
        parts += [head, body, "<|end|>\n"]
        size += len(head) + len(body) + len("<|end|>\n")
    return "".join(parts), spans


def parse_turns(text: str) -> list[tuple[str, str]]:
    """Roles and texts of a formatted conversation, exactly as they were (null as empty)."""
    line = lambda role: re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], restore(role))
    return [(line(role), restore(body)) for role, body in _TURN.findall(text)]


def _nodes(messages: DataFrame) -> DataFrame:
    """One row per message of a tree, without its text."""
    nodes = messages.where("tree_id is not null and message_id is not null").dropDuplicates(["tree_id", "message_id"])
    return materialize(nodes.select("tree_id", "message_id", "parent_id", F.coalesce("score", F.lit(0.0)).alias("score")))


def _ancestors(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Tables of each message's 1st, 2nd, 4th, 8th ... ancestor, and the messages that never reach a root.

    Each table comes from joining the one before with itself, and holds only
    messages that have such an ancestor. ``passed`` sums the scores from the
    message up to the ancestor, without the latter's.
    """
    known = nodes.select("tree_id", F.col("message_id").alias("up"))
    up = nodes.select("tree_id", F.col("message_id").alias("node"), F.col("parent_id").alias("up"), F.col("score").alias("passed"))
    up, total, tables = materialize(up.join(known, ["tree_id", "up"], "left_semi")), nodes.count(), []
    while 1 << len(tables) <= total and not up.isEmpty():
        tables.append(up)
        upper = up.select("tree_id", F.col("node").alias("up"), F.col("up").alias("next"), F.col("passed").alias("above"))
        passed = (F.col("passed") + F.col("above")).alias("passed")
        up = materialize(up.join(upper, ["tree_id", "up"]).select("tree_id", "node", F.col("next").alias("up"), passed))
    return tables, up.select("tree_id", F.col("node").alias("leaf"))


def _leaves(nodes: DataFrame, tables: list[DataFrame], endless: DataFrame) -> DataFrame:
    """Every leaf below a root, with the mean score of its path: ``tree_id``, ``leaf``, ``score``."""
    leaf, node = F.col("message_id").alias("leaf"), F.col("message_id").alias("node")
    parents = nodes.select("tree_id", F.col("parent_id").alias("leaf"))
    paths = nodes.select("tree_id", leaf, node, F.lit(0.0).alias("total"), F.lit(1).cast("long").alias("turns"))
    paths = paths.join(parents, ["tree_id", "leaf"], "left_anti").join(endless, ["tree_id", "leaf"], "left_anti")
    for step in reversed(range(len(tables))):
        paths = paths.join(tables[step], ["tree_id", "node"], "left").select(
            "tree_id",
            "leaf",
            F.coalesce("up", "node").alias("node"),
            (F.col("total") + F.coalesce("passed", F.lit(0.0))).alias("total"),
            (F.col("turns") + F.when(F.col("up").isNull(), 0).otherwise(1 << step)).alias("turns"),
        )
    roots = nodes.select("tree_id", node, "score")
    return paths.join(roots, ["tree_id", "node"]).select(
        "tree_id", "leaf", ((F.col("total") + F.col("score")) / F.col("turns")).alias("score")
    )


def _expand(leaves: DataFrame, tables: list[DataFrame]) -> DataFrame:
    """The leaves' paths, a row per message: the columns of ``leaves``, ``message_id`` and ``back``."""
    paths = leaves.select("*", F.col("leaf").alias("message_id"), F.lit(0).cast("long").alias("back"))
    # Every distance is one sum of powers of two, so each message on a path appears once.
    for step in reversed(range(len(tables))):
        up = tables[step].select("tree_id", F.col("node").alias("message_id"), "up")
        here = F.struct("message_id", "back")
        above = F.struct(F.col("up").alias("message_id"), (F.col("back") + (1 << step)).alias("back"))
        both = F.when(F.col("up").isNull(), F.array(here)).otherwise(F.array(here, above))
        paths = paths.join(up, ["tree_id", "message_id"], "left").select(*leaves.columns, F.inline(both))
    return paths


def best_paths(messages: DataFrame, branches: int | None = None) -> DataFrame:
    """The best paths from a root to a leaf, all without ``branches``, a row per message on them.

    Returns ``tree_id``, ``leaf``, ``score``, ``message_id`` and ``back``, the
    steps from the leaf. ``messages`` has ``tree_id``, ``message_id``,
    ``parent_id`` and ``score``. A path ranks within its tree by the mean score
    of its messages (null as 0), then by leaf id. A message without a parent in
    its tree is a root. Messages in a circle, or below one, lead to no root and
    are left out, and so are messages without a tree or an id; of rows that
    repeat a message id, one counts.
    """
    nodes = _nodes(messages)
    tables, endless = _ancestors(nodes)
    leaves = _leaves(nodes, tables, endless)
    if branches is not None:
        best = Window.partitionBy("tree_id").orderBy(F.desc("score"), "leaf")
        leaves = leaves.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= branches).drop("rank")
    return _expand(materialize(leaves), tables)


def format_conversations(messages: DataFrame, branches: int = 1) -> DataFrame:
    """The ``branches`` best paths of every reply tree, each formatted as one conversation.

    ``messages`` has the columns that :func:`best_paths` needs, and ``role``
    and ``text``; null texts count as empty. Returns ``tree_id``, ``leaf``,
    ``score``, ``text`` and ``loss_spans``, the places (in code points) of all
    assistant texts.
    """
    key = ["tree_id", "message_id"]
    turns = best_paths(messages, branches).join(messages.dropDuplicates(key).select(*key, "role", "text"), key)
    turn = F.struct((-F.col("back")).alias("at"), "role", "text")
    paths = turns.groupBy("tree_id", "leaf", "score").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    names = ["tree_id", "leaf", "score"]
    kinds = dict(paths.dtypes)
    spans = pa.list_(pa.struct([("start", pa.int32()), ("length", pa.int32())]))

    def run(batches):
        for batch in small_batches(batches, "turns", _BATCH_ITEMS):
            made = [format_turns((t["role"], t["text"]) for t in turns) for turns in batch.column("turns").to_pylist()]
            columns = [pa.array([m[0] for m in made], pa.string()), pa.array([m[1] for m in made], spans)]
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), *columns], [*names, "text", "loss_spans"])

    return paths.mapInArrow(run, ", ".join(f"{n} {kinds[n]}" for n in names) + ", " + CONVERSATION)


def threads(conversations: DataFrame) -> DataFrame:
    """Messages of plain conversations (``conv_id``, ``turn``, ``role``, ``text``): each answers the one before.

    Turns that tie, or have no number, follow in order of role and text, nulls last.
    """
    order = [F.asc_nulls_last(c) for c in ("turn", "role", "text")]
    number = F.row_number().over(Window.partitionBy("conv_id").orderBy(*order)).cast("long")
    return conversations.select(F.col("conv_id").alias("tree_id"), number.alias("message_id"), "role", "text").select(
        "*", F.nullif(F.col("message_id") - 1, F.lit(0)).alias("parent_id"), F.lit(0.0).alias("score")
    )
