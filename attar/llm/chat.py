"""Chat formatting as a prefix tree.

Conversations that begin with the same turns share them: every distinct prefix
is a node that is written once, depth first, with the position ids its text has
in each conversation and the intervals of the written sequence that it may
attend to (its ancestors and itself).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from attar.llm.ordering import running_total

#: A turn reads ``### role``, a line break, the text, and the end mark.
START, END = "### ", "</turn>\n"
#: In names and texts a backslash goes before each backslash and into each mark, so no mark is left whole.
_CONTROL = r"\\|(?<=<)/(?=turn>)|(?<=#)#(?=#)"


def escape(text: Column, more: str = "") -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), _CONTROL + more, r"\\$0")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def build_tree(conversations: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The written nodes, the distinct conversations, and which rows hold which of them.

    A node has ``offset`` (its place in the written sequence), ``position`` (the
    id of its first character in every conversation through it), ``text``,
    ``loss_start`` and ``loss_end`` (the assistant's words in it, else both 0)
    and ``sees``, the intervals it attends to. All count code points. A distinct
    conversation has ``leaf`` and the ``offsets`` of its nodes; the last table
    has ``conv_id`` and ``leaf``.

    Turns are ordered by ``turn``, then role and text; null roles and texts are
    empty; rows without a conv_id form one conversation. A conversation is one
    training example, so it must fit into a task; a first turn or a whole
    conversation that a third of all rows share is written once. Empty tables
    give empty results.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    head = F.concat(F.lit(START), escape(role, r"|\n"), F.lit("\n"))
    turn = F.struct("turn", role.alias("role"), text.alias("text"), head.alias("head"), escape(text).alias("body"))
    whole = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    last = lambda values: F.element_at(values, -1)
    path = F.aggregate("turns", F.array(F.lit("")), lambda ids, t: F.concat(ids, F.array(F.md5(F.concat(last(ids), t["head"], t["body"])))))
    ends = F.aggregate("turns", F.array(F.lit(0).cast("long")), lambda ns, t: F.concat(
        ns, F.array(last(ns) + F.length(t["head"]) + F.length(t["body"]) + len(END))))
    whole = whole.select("conv_id", "turns", path.alias("path")).withColumn("leaf", last("path"))
    held = whole.select("conv_id", "leaf")

    # Conversations in the order of their paths visit the tree depth first; each writes the nodes that no earlier one has.
    leaves = running_total(whole.drop("conv_id").dropDuplicates(["leaf"]), ["path"], F.lit(1), "visit").withColumn("ends", ends)
    spoken = F.col("t.role") == "assistant"
    turns = leaves.select("visit", "path", "ends", F.posexplode("turns").alias("depth", "t")).select(
        F.get("path", F.col("depth") + 1).alias("node"), "visit", F.get("ends", F.col("depth")).alias("position"),
        F.concat("t.head", "t.body", F.lit(END)).alias("text"),
        F.when(spoken, F.length("t.head")).otherwise(0).alias("loss_start"),
        F.when(spoken, F.length("t.head") + F.length("t.body")).otherwise(0).alias("loss_end"))
    same = ["position", "text", "loss_start", "loss_end"]
    nodes = turns.groupBy("node").agg(F.min("visit").alias("visit"), *[F.first(c).alias(c) for c in same])
    nodes = running_total(nodes, ["visit", "position"], F.length("text"), "offset")

    spans = nodes.select("node", "offset", (F.col("offset") + F.length("text")).alias("end"))
    routes = (leaves.select("leaf", "visit", F.explode(F.slice("path", 2, F.size("path"))).alias("node")).join(spans, "node")
              .groupBy("leaf", "visit").agg(F.sort_array(F.collect_list(F.struct("offset", "end"))).alias("spans")))
    # A node's first child stands right after it, so most of a path is one interval.
    joined = F.aggregate("spans", F.array().cast("array<struct<start: bigint, end: bigint>>"), lambda done, s: F.when(
        F.get(done, F.size(done) - 1)["end"] == s["offset"],
        F.concat(F.slice(done, 1, F.size(done) - 1), F.array(F.struct(last(done)["start"].alias("start"), s["end"].alias("end"))))
    ).otherwise(F.concat(done, F.array(F.struct(s["offset"].alias("start"), s["end"].alias("end"))))))
    routes = routes.select("leaf", "visit", F.col("spans.offset").alias("offsets"), joined.alias("intervals")).checkpoint()
    end = F.col("offset") + F.length("text")
    sees = F.transform(F.filter("intervals", lambda i: i["start"] < end), lambda i: F.struct(i["start"].alias("start"), F.least(i["end"], end).alias("end")))
    tree = nodes.join(routes.select("visit", "intervals"), "visit").select("offset", *same, sees.alias("sees"))
    return tree, routes.select("leaf", "offsets"), held


def read_back(tree: DataFrame, routes: DataFrame) -> DataFrame:
    """Per distinct conversation: ``formatted`` (its whole text), ``turns`` (role and text) and ``learned`` (texts under the loss mask)."""
    parts = routes.select("leaf", F.explode("offsets").alias("offset")).join(tree.select("offset", "position", "text", "loss_start", "loss_end"), "offset")
    part = F.struct("position", "text", "loss_start", "loss_end")
    whole = parts.groupBy("leaf").agg(F.sort_array(F.collect_list(part)).alias("parts"))
    formatted = F.array_join("parts.text", "")
    written = F.slice(F.split("formatted", END), 1, F.size("parts"))
    role = lambda turn: unescape(F.regexp_extract(turn, r"^### ((?:[^\\\n]|\\[\s\S])*+)\n", 1))
    text = lambda turn: unescape(F.regexp_replace(turn, r"^### (?:[^\\\n]|\\[\s\S])*+\n", ""))
    learned = F.transform(F.filter("parts", lambda p: p["loss_end"] > 0),
                          lambda p: unescape(F.substring(p["text"], p["loss_start"] + 1, p["loss_end"] - p["loss_start"])))
    return (whole.select("leaf", "parts", formatted.alias("formatted"))
            .select("leaf", "formatted", F.transform(written, lambda t: F.struct(role(t).alias("role"), text(t).alias("text"))).alias("turns"),
                    learned.alias("learned")))


def summarize(conversations: DataFrame) -> DataFrame:
    """Format all conversations, read each back from the tree, and give its sizes and digests."""
    tree, routes, held = build_tree(conversations)
    read = read_back(tree, routes)
    learned = F.array_join("learned", "")
    summary = read.select(
        "leaf", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""), 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
    return held.join(summary, "leaf").drop("leaf")
