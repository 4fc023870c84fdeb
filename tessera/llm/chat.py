"""Formats conversations as a prefix tree, so that shared beginnings are stored once.

Conversations that start with the same turns share the nodes of those turns.
The nodes are laid out depth first in one stream of characters. Each node
carries its place in the stream, the position ids of its characters (counted
along its own branch, as if the conversation stood alone) and the stream
intervals that it may attend to: its ancestors and itself. A tokenizer that
reports character offsets turns all of these into token numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import materialize

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
#: Control strings of this and other chat templates; a backslash after their first character disarms them.
CONTROL = r"<(?=\||/?s>|</?SYS>>)|\[(?=/?INST\])"


def escape(text: Column) -> Column:
    """``text`` without control strings; null becomes empty."""
    doubled = F.regexp_replace(F.coalesce(text, F.lit("")), r"\\", r"\\\\")
    return F.regexp_replace(doubled, CONTROL, r"$0\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def _conversations(turns: DataFrame) -> DataFrame:
    """Per conversation its formatted turns, the tree node of each, and where each ends in the conversation.

    A node's name is a digest of its turn and its parent's name.
    """
    ordered = F.array_sort(F.collect_list(F.struct(
        F.coalesce(F.col("turn").cast("long"), F.lit(2**63 - 1)).alias("turn"), F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"))))
    grouped = turns.groupBy("conv_id").agg(ordered.alias("turns"))
    parts = grouped.select("conv_id", F.transform("turns", lambda t: F.struct(
        F.concat(F.lit(TURN), escape(t["role"]), F.lit(TEXT)).alias("head"), escape(t["text"]).alias("body"),
        (t["role"] == "assistant").alias("learn"))).alias("parts"))

    def follow(path: Column, part: Column) -> Column:
        name = F.md5(F.concat(F.coalesce(F.try_element_at(path["nodes"], F.lit(-1)), F.lit("")), part["head"], part["body"]))
        end = F.coalesce(F.try_element_at(path["ends"], F.lit(-1)), F.lit(0)) + F.length(part["head"]) + F.length(part["body"]) + len(END)
        return F.struct(F.array_append(path["nodes"], name).alias("nodes"), F.array_append(path["ends"], end.cast("long")).alias("ends"))

    nothing = F.struct(F.array().cast("array<string>").alias("nodes"), F.array().cast("array<bigint>").alias("ends"))
    return parts.withColumn("path", F.aggregate("parts", nothing, follow)).select("conv_id", "parts", "path.nodes", "path.ends")


def _branches(conversations: DataFrame) -> DataFrame:
    """The depth-first layout: per distinct conversation, the turns that it adds to the stream and where they start.

    In the order of their nodes, a conversation shares with the one before it
    all the turns that it shares with any earlier one. What follows these
    ``shared`` turns is new and lies in one piece at ``start``.
    """
    distinct = conversations.select("nodes", "ends", F.element_at("nodes", -1).alias("branch")).dropDuplicates(["branch"])
    spread = distinct.repartitionByRange("nodes").sortWithinPartitions("nodes")
    spread = materialize(spread.withColumn("row", F.monotonically_increasing_id()).withColumn("part", F.shiftright("row", 33)))
    in_order = Window.partitionBy("part").orderBy("row")
    edges = spread.groupBy("part").agg(F.max_by("nodes", "row").alias("last")).select(
        "part", F.lag("last").over(Window.orderBy("part")).alias("edge"))
    before = F.coalesce(F.lag("nodes").over(in_order), "edge")
    compared = spread.join(F.broadcast(edges), "part").withColumn("shared", F.coalesce(F.size(F.array_intersect("nodes", before)), F.lit(0)))
    skipped = compared.withColumn("skipped", F.coalesce(F.get("ends", F.col("shared") - 1), F.lit(0)))
    added = F.element_at("ends", -1) - F.col("skipped")
    laid = materialize(skipped.withColumn("added", added).withColumn("reached", F.sum("added").over(in_order)).drop("edge"))
    offsets = laid.groupBy("part").agg(F.sum("added").alias("total")).select("part", F.coalesce(F.sum("total").over(
        Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("offset"))
    return laid.join(F.broadcast(offsets), "part").select(
        "branch", "nodes", "ends", "shared", "skipped", (F.col("offset") + F.col("reached") - F.col("added")).alias("start"))


def prefix_tree(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The tree's nodes and, per conversation, its way through them.

    ``turns`` has the columns conv_id, turn, role and text. Turns are ordered
    by turn (null last), then role and text; repeated rows are repeated turns.

    Nodes: ``node``; ``content``, the formatted turn; ``start`` and ``end`` in
    the stream; ``position``, the position id of the first character;
    ``loss_start`` and ``loss_end`` in the stream (the text of an assistant
    turn, else null); and ``attends``, an array of (start, end) in which
    neighbouring ancestors share one interval.
    Conversations: ``conv_id`` and ``nodes``, first turn first.
    """
    conversations = materialize(_conversations(turns))
    branches = _branches(conversations)
    own = F.expr("slice(transform(nodes, (node, i) -> struct(node, ifnull(get(ends, i - 1), 0) as position, ends[i] as reach)), shared + 1, size(nodes))")
    placed = branches.select("branch", F.col("start").alias("branch_start"), "skipped", F.explode(own).alias("n")).select(
        "branch", "branch_start", "n.node", "n.position", (F.col("branch_start") + F.col("n.position") - F.col("skipped")).alias("start"),
        (F.col("branch_start") + F.col("n.reach") - F.col("skipped")).alias("end"))
    above = branches.select("branch", F.explode(F.slice("nodes", F.lit(1), F.col("shared"))).alias("node"))
    spans = above.join(placed.select("node", "start", "end"), "node").groupBy("branch").agg(
        F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends"))

    def attended(start: Column, end: Column) -> Column:
        """Joins intervals that touch: a start that is also an end is inside."""
        starts, ends = (F.coalesce(F.col(name), F.array().cast("array<bigint>")) for name in ("starts", "ends"))
        starts, ends = F.array_append(starts, start), F.array_append(ends, end)
        return F.arrays_zip(F.array_sort(F.array_except(starts, ends)).alias("start"), F.array_sort(F.array_except(ends, starts)).alias("end"))

    content = F.concat("part.head", "part.body", F.lit(END))
    texts = conversations.select(F.explode(F.arrays_zip("nodes", "parts")).alias("n")).select(
        F.col("n.nodes").alias("node"), F.col("n.parts").alias("part")).dropDuplicates(["node"])
    loss_start = F.when(F.col("part.learn"), F.col("start") + F.length("part.head"))
    tree = placed.join(spans, "branch", "left").withColumn("attends", attended(F.col("branch_start"), F.col("end"))).join(texts, "node").select(
        "node", content.alias("content"), "start", "end", "position", loss_start.alias("loss_start"),
        (loss_start + F.length("part.body")).alias("loss_end"), "attends")
    return tree, conversations.select("conv_id", "nodes")


def read_back(tree: DataFrame, conversations: DataFrame) -> DataFrame:
    """Per conversation the ``formatted`` text, and its ``turns`` and ``learnt`` texts as they were before formatting."""
    learnt = F.expr("substring(content, loss_start - start + 1, loss_end - loss_start)")
    parts = conversations.select("conv_id", F.posexplode("nodes").alias("depth", "node")).join(
        tree.select("node", "content", F.when(F.col("loss_start").isNotNull(), learnt).alias("learnt")), "node")
    joined = parts.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("depth", "content", "learnt"))).alias("parts"))
    pattern = F.lit(rf"(?s)\Q{TURN}\E(.*?)\Q{TEXT}\E(.*?)\Q{END}\E")
    formatted = joined.select("conv_id", F.array_join("parts.content", "").alias("formatted"),
                              F.transform(F.array_compact("parts.learnt"), unescape).alias("learnt"))
    roles, texts = (F.regexp_extract_all("formatted", pattern, F.lit(group)) for group in (1, 2))
    return formatted.withColumn("turns", F.zip_with(roles, texts, lambda role, text: F.struct(
        unescape(role).alias("role"), unescape(text).alias("text"))))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Per conversation, the digests of its turns and of its learnt texts, read back from the prefix tree."""
    tree, conversations = prefix_tree(turns)
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learnt = F.array_join("learnt", "")
    return read_back(tree, conversations).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length(learnt).cast("long").alias("loss_chars"), F.sha2(learnt, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
