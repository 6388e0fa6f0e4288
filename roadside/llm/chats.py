"""Turn reply trees into chat-formatted training conversations.

Iterative self-joins enumerate the path from the root to every leaf: each round
doubles the distance that one join covers, so depth d takes log2(d) rounds. The
branches of a tree are ranked by score, and each chosen path becomes one
conversation with the spans that training should learn from.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadside.session import shared_root

TURN, SAYS, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
# The template's own marks and those of the [INST] style, with any backslashes already inside.
CONTROL = r"(<|\[)(\\*)(\||/?s>|/?INST\])"
ESCAPED = r"(<|\[)\\(\\*)(\||/?s>|/?INST\])"


def escape(text: Column) -> Column:
    """The text with one more backslash inside every control string; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, ESCAPED, "$1$2$3")


def root_to_leaf_paths(messages: DataFrame) -> DataFrame:
    """A row per leaf and message above it (itself included): `tree_id`, `leaf_id`, `node_id`, `back`.

    `back` counts the steps up from the leaf. A message whose parent is absent is
    a root; messages in a cycle lead to no leaf and are left out.
    """
    shared_root(messages.sparkSession)  # sets the folder for checkpoints
    nodes = messages.select("tree_id", "node_id", "parent_id")
    ids = nodes.select("tree_id", F.col("node_id").alias("parent_id"))
    leaves = nodes.select("tree_id", "node_id").join(
        nodes.select("tree_id", F.col("parent_id").alias("node_id")), ["tree_id", "node_id"], "left_anti"
    )
    paths = leaves.select("tree_id", F.col("node_id").alias("leaf_id"), "node_id", F.lit(0).alias("back"))
    jumps = nodes.join(ids, ["tree_id", "parent_id"], "left_semi").select(
        "tree_id", "node_id", F.col("parent_id").alias("up")
    ).checkpoint()
    largest = nodes.groupBy("tree_id").count().agg(F.max("count")).first()[0] or 0
    step = 1
    while step < largest:
        higher = paths.join(jumps, ["tree_id", "node_id"]).select(
            "tree_id", "leaf_id", F.col("up").alias("node_id"), (F.col("back") + step).alias("back")
        )
        paths = paths.unionByName(higher).checkpoint()
        onward = jumps.select("tree_id", F.col("node_id").alias("up"), F.col("up").alias("higher"))
        jumps = jumps.join(onward, ["tree_id", "up"]).select("tree_id", "node_id", F.col("higher").alias("up")).checkpoint()
        step *= 2
    return paths


def format_reply_trees(messages: DataFrame, branches: int = 1, learned_role: str = "assistant") -> DataFrame:
    """One formatted conversation for each of the `branches` best leaves of every tree.

    `messages` has `tree_id`, `node_id` (unique in its tree), `parent_id`, `role`,
    `text` and `score`; other columns are ignored. A branch scores the sum over
    its path; ties go to the smaller leaf. Returns `tree_id`, `branch` (from 1),
    `score`, `n_turns`, `formatted` and `learned`: start and length in characters
    of each text that training learns from, those of `learned_role`.

    Null roles and texts count as empty, null scores as 0; rows with a null
    `tree_id` or `node_id` belong to no tree and give nothing.
    """
    paths = root_to_leaf_paths(messages)
    turns = messages.select(
        "tree_id", "node_id", F.coalesce("score", F.lit(0)).alias("score"),
        F.concat(F.lit(TURN), escape(F.col("role")), F.lit(SAYS)).alias("head"),
        escape(F.col("text")).alias("body"), F.coalesce(F.col("role") == learned_role, F.lit(False)).alias("learn"),
    )
    by_score = Window.partitionBy("tree_id").orderBy(F.desc("score"), "leaf_id")
    chosen = (
        paths.join(turns.select("tree_id", "node_id", "score"), ["tree_id", "node_id"])
        .groupBy("tree_id", "leaf_id").agg(F.sum("score").alias("score"))
        .withColumn("branch", F.row_number().over(by_score)).filter(F.col("branch") <= branches)
    )
    before = Window.partitionBy("tree_id", "leaf_id").orderBy(F.desc("back")).rowsBetween(Window.unboundedPreceding, -1)
    placed = (
        paths.join(chosen, ["tree_id", "leaf_id"]).join(turns.drop("score"), ["tree_id", "node_id"])
        .withColumn("turn", F.concat("head", "body", F.lit(END)))
        .withColumn("start", F.coalesce(F.sum(F.length("turn")).over(before), F.lit(0)) + F.length("head"))
    )
    turn = F.struct(
        (-F.col("back")).alias("order"), "turn", "learn",
        F.struct("start", F.length("body").cast("long").alias("length")).alias("span"),
    )
    return (
        placed.groupBy("tree_id", "leaf_id", "branch", "score").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
        .select(
            "tree_id", "branch", "score", F.size("turns").cast("long").alias("n_turns"),
            F.array_join("turns.turn", "").alias("formatted"),
            F.transform(F.filter("turns", lambda t: t["learn"]), lambda t: t["span"]).alias("learned"),
        )
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of `role` and `text`."""
    turns = F.filter(F.split(formatted, r"<\|im_end\|>"), lambda turn: turn != "")

    def parts(turn: Column) -> Column:
        head_and_body = F.split(turn, r"<\|im_sep\|>")
        return F.struct(
            unescape(F.substring(head_and_body[0], len(TURN) + 1, 1 << 30)).alias("role"),
            unescape(head_and_body[1]).alias("text"),
        )

    return F.transform(turns, parts)


def read_learned(formatted: Column, learned: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing in between."""
    texts = F.transform(learned, lambda span: unescape(F.substr(formatted, span["start"].cast("int") + 1, span["length"].cast("int"))))
    return F.array_join(texts, "")


def linear_threads(conversations: DataFrame) -> DataFrame:
    """Plain conversations (`conv_id`, `turn`, `role`, `text`) as trees: each row replies to the one before.

    Rows with the same turn follow each other by role and text.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    return conversations.select(
        F.col("conv_id").alias("tree_id"), F.row_number().over(order).alias("node_id"), "role", "text"
    ).withColumns({"parent_id": F.when(F.col("node_id") > 1, F.col("node_id") - 1), "score": F.lit(0)})
