"""Turn reply trees into chat transcripts with a loss mask.

A tree is a set of messages that each name the message they answer. Every way
from the first message to one without an answer is a branch. Branches are
enumerated by self-joins that double the distance covered each time, ranked by
score, and the chosen ones are written out as one conversation each::

    <|im_start|>role
    text<|im_end|>

``<|`` inside a role or text would read as a mark, so a backslash is put between
the two characters, and a backslash is doubled; ``unescape`` undoes both. A line break
in a role is written as a backslash and an n.
Everything is a built-in DataFrame operation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.llm.storage import stored

START, END = "<|im_start|>", "<|im_end|>\n"
TRAINED_ROLE = "assistant"


def escape(text: Column) -> Column:
    doubled = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    return F.replace(doubled, F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def escape_role(role: Column) -> Column:
    return F.replace(escape(role), F.lit("\n"), F.lit("\\n"))


def unescape_role(role: Column) -> Column:
    # Backslashes before a line break's own one come in pairs.
    return unescape(F.regexp_replace(role, r"(?<!\\)((?:\\\\)*)\\n", "$1\n"))


def turns_as_tree(turns: DataFrame) -> DataFrame:
    """Messages of plain conversations, each answering the one before it.

    ``turns`` needs ``conv_id, turn, role, text``. Turns are taken in order, NULL
    first; rows that share a turn follow each other by role, then text, and every
    row is kept. Rows with a NULL ``conv_id`` form one conversation.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    return turns.select(
        F.col("conv_id").alias("tree_id"),
        F.row_number().over(order).cast("long").alias("node_id"),
        "role",
        "text",
        F.lit(0.0).alias("score"),
    ).withColumn("parent_id", F.when(F.col("node_id") > 1, F.col("node_id") - 1))


def branches(nodes: DataFrame, per_tree: int = 1) -> DataFrame:
    """The best branches of each tree, one row per message: ``tree_id, leaf_id,
    branch_rank, node_id, depth``; ``depth`` counts from the leaf, 0.

    A branch's score is the mean of its messages' scores (NULL counts as 0); ties
    go to the smaller leaf id. Messages that answer a missing message start a
    tree of their own within ``tree_id``; replies that run in a circle have no
    leaf or no start and give no branch. ``node_id`` must be unique in its tree.
    """
    key = ["tree_id"]
    links = nodes.select("tree_id", "node_id", "parent_id")
    deepest = nodes.groupBy("tree_id").count().agg(F.coalesce(F.max("count"), F.lit(0))).first()[0]
    has_reply = links.where("parent_id is not null").select(
        F.col("tree_id").alias("_t"), F.col("parent_id").alias("_n")
    ).distinct()
    same = lambda n: F.col("tree_id").eqNullSafe(F.col("_t")) & (F.col(n) == F.col("_n"))
    paths = links.join(has_reply, same("node_id"), "left_anti").select(
        *key, F.col("node_id").alias("leaf_id"), "node_id", F.lit(0).cast("long").alias("depth")
    )
    # jump: from a message to the one 1, 2, 4, ... steps above it.
    jump = links.where("parent_id is not null")
    known = links.select(F.col("tree_id").alias("_t"), F.col("node_id").alias("_n"))
    jump = jump.join(known, same("parent_id"), "left_semi")
    step = 1
    while step < deepest:
        up = jump.select(F.col("tree_id").alias("_t"), F.col("node_id").alias("_n"), F.col("parent_id").alias("_up"))
        further = paths.join(up, same("node_id")).select(
            *key, "leaf_id", F.col("_up").alias("node_id"), (F.col("depth") + step).alias("depth")
        )
        # Stored each time, as the next round reads them more than once.
        paths = stored(paths.unionByName(further), "branches")
        step *= 2
        if step < deepest:
            jump = stored(
                jump.join(up, same("parent_id")).select(*key, "node_id", F.col("_up").alias("parent_id")), "branch-steps"
            )
    scores = nodes.select(F.col("tree_id").alias("_t"), F.col("node_id").alias("_n"), F.coalesce("score", F.lit(0.0)).alias("_score"))
    best = Window.partitionBy("tree_id").orderBy(F.desc("_mean"), "leaf_id")
    ranked = (
        paths.join(scores, same("node_id"))
        .groupBy("tree_id", "leaf_id")
        .agg(F.avg("_score").alias("_mean"), F.max("depth").alias("_depth"))
        .where(F.col("_depth") < deepest)  # a longer way repeats a message
        .withColumn("branch_rank", F.row_number().over(best))
        .where(F.col("branch_rank") <= per_tree)
        .select(F.col("tree_id").alias("_t"), F.col("leaf_id").alias("_n"), "branch_rank")
    )
    return paths.join(ranked, same("leaf_id")).drop("_t", "_n")


def format_branches(nodes: DataFrame, per_tree: int = 1) -> DataFrame:
    """One conversation per chosen branch: ``tree_id, branch_rank, conversation,
    loss_spans``.

    ``nodes`` needs ``tree_id, node_id, parent_id, role, text, score``; other
    columns are ignored and an empty table gives an empty result. A NULL role or
    text is empty. ``loss_spans`` lists where the assistant's texts lie: first
    character, from 1, and length.
    """
    chosen = branches(nodes, per_tree).select(
        F.col("tree_id").alias("_t"), F.col("node_id").alias("_n"), "leaf_id", "branch_rank", "depth"
    )
    role = F.coalesce("role", F.lit(""))
    head = F.concat(F.lit(START), escape_role(role), F.lit("\n"))
    message = F.struct(
        (-F.col("depth")).alias("at"),
        head.alias("head"),
        escape(F.coalesce("text", F.lit(""))).alias("body"),
        (role == TRAINED_ROLE).alias("trained"),
    )
    start = F.struct(F.lit(1).alias("next"), F.expr("cast(array() as array<struct<start:int,length:int>>)").alias("spans"))

    def add(state: Column, m: Column) -> Column:
        first = state["next"] + F.length(m["head"])
        span = F.array(F.struct(first.alias("start"), F.length(m["body"]).alias("length")))
        return F.struct(
            (first + F.length(m["body"]) + len(END)).alias("next"),
            F.when(m["trained"], F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"),
        )

    return (
        nodes.join(chosen, F.col("tree_id").eqNullSafe(F.col("_t")) & (F.col("node_id") == F.col("_n")))
        .groupBy("tree_id", "leaf_id", "branch_rank")
        .agg(F.sort_array(F.collect_list(message)).alias("messages"))
        .select(
            "tree_id",
            "branch_rank",
            F.concat_ws("", F.transform("messages", lambda m: F.concat(m["head"], m["body"], F.lit(END)))).alias("conversation"),
            F.aggregate("messages", start, add)["spans"].alias("loss_spans"),
        )
    )


def read_turns(conversation: Column) -> Column:
    """The roles and texts of a written conversation, as an array of structs."""
    # Whole marks can't occur inside a text, so the last piece is the empty one after the last mark.
    pieces = F.filter(F.split(conversation, r"<\|im_end\|>\n"), lambda p: p != "")
    mark = r"(?s)^<\|im_start\|>([^\n]*)\n(.*)$"
    return F.transform(
        pieces,
        lambda p: F.struct(
            unescape_role(F.regexp_extract(p, mark, 1)).alias("role"), unescape(F.regexp_extract(p, mark, 2)).alias("text")
        ),
    )


def masked_text(conversation: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, in order, as it was before escaping."""
    cut = F.transform(loss_spans, lambda s: unescape(F.substring(conversation, s["start"], s["length"])))
    return F.concat_ws("", cut)
