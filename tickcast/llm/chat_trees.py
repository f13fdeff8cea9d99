"""Conversations from trees of replies: choose the best paths and format each as one training text.

A message names the message it replies to. Self-joins that double their reach
each time enumerate the paths, so a thread of any depth takes only the logarithm
of its depth in joins. Paths from the root to a leaf are ranked by the mean score of their
messages. A formatted path marks its turns with control strings; where a text
holds such a string itself, or one of another common template, a backslash
inside it keeps it apart from the template's own, and can be taken out again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickcast.session import stored

OPEN, CLOSE, END = "<|", "|>", "<|end|>"
#: The first character of a control string: <| |> <s> </s> <<SYS>> <</SYS>> [INST] [/INST]
CONTROL = r"(<(?=\||/?s>|</?SYS>>)|\|(?=>)|\[(?=/?INST\]))"
#: The role whose texts a model is trained to write.
LEARNT_ROLE = "assistant"


def escaped(text: Column) -> Column:
    """The text without control strings: doubled backslashes, and one inside each control string."""
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), CONTROL, r"$1\\")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"\\(\\?)", "$1")


def linear_replies(turns: DataFrame) -> DataFrame:
    """Messages of plain conversations, ``turns(conv_id, turn, role, text)``, each replying to the one before.

    Turns are in order of ``turn``, null first, then role and a hash of the text,
    so that the order can be found without the texts; a null role or text is empty.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text_hash")
    rows = turns.select(F.col("conv_id").cast("long"), "turn", *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")])
    return rows.withColumn("text_hash", F.xxhash64("text")) \
               .withColumn("message_id", F.row_number().over(order).cast("long")) \
               .withColumn("parent_id", F.when(F.col("message_id") > 1, F.col("message_id") - 1)) \
               .select("conv_id", "message_id", "parent_id", "role", "text", F.lit(0.0).alias("score"))


def best_paths(messages: DataFrame, most: int = 1) -> DataFrame:
    """``conv_id``, ``path`` (rank from 1), ``message_id`` and ``depth`` of the messages on the best paths of each tree.

    Paths rank by mean score, then length, then the leaf's id; null scores count
    as 0. A parent that is missing makes its reply a root. Messages whose
    replies run in a circle belong to no path.
    """
    ids = stored(messages.select("conv_id", "message_id", "parent_id", F.coalesce("score", F.lit(0.0)).alias("score")), "replies")
    parents = ids.select("conv_id", F.col("message_id").alias("parent_id"), F.lit(True).alias("there"))
    state = ids.join(parents, ["conv_id", "parent_id"], "left").select(
        "conv_id", "message_id", F.when(F.col("there"), F.col("parent_id")).alias("up"), F.lit(1).alias("depth"), F.col("score").alias("total"))
    leaves = ids.select("conv_id", "message_id").join(
        ids.select("conv_id", F.col("parent_id").alias("message_id")), ["conv_id", "message_id"], "left_anti")
    jumps = []
    state = stored(state, "replies")
    # Messages that have reached their root are done; only the others are joined again.
    done, still = [state.filter("up is null")], state.filter("up is not null")
    open_ends = still.count()
    while open_ends:
        jumps.append(still.select("conv_id", "message_id", "up"))
        above = reduce(DataFrame.unionByName, [*done, still]).select(
            "conv_id", F.col("message_id").alias("up"), F.col("up").alias("next"), F.col("depth").alias("more"), F.col("total").alias("plus"))
        state = stored(still.join(above, ["conv_id", "up"]).select(
            "conv_id", "message_id", F.col("next").alias("up"), (F.col("depth") + F.col("more")).alias("depth"),
            (F.col("total") + F.col("plus")).alias("total")), "replies")
        done.append(state.filter("up is null"))
        still = state.filter("up is not null")
        before, open_ends = open_ends, still.count()
        if open_ends == before:
            break  # only circles are left
    rank = Window.partitionBy("conv_id").orderBy(F.desc(F.col("total") / F.col("depth")), F.desc("depth"), "message_id")
    rooted = reduce(DataFrame.unionByName, done)
    paths = rooted.join(leaves, ["conv_id", "message_id"]).withColumn("path", F.row_number().over(rank)) \
                  .filter(F.col("path") <= most).select("conv_id", "path", "message_id")
    # The widest jump first: each message of a path is then reached once, and no turn repeats those known before.
    found = [stored(paths, "path-part")]
    for jump in reversed(jumps):
        known = reduce(DataFrame.unionByName, found)
        found.append(stored(known.join(jump, ["conv_id", "message_id"]).select("conv_id", "path", F.col("up").alias("message_id")), "path-part"))
    paths = reduce(DataFrame.unionByName, found)
    return paths.join(rooted.select("conv_id", "message_id", "depth"), ["conv_id", "message_id"])


def formatted_paths(messages: DataFrame, most: int = 1) -> DataFrame:
    """One row per chosen path: ``conv_id``, ``path``, ``formatted`` text and its ``loss_spans``.

    A span holds the first character (from 1) and the length of what the model
    is to learn to write: the escaped text of each assistant turn.
    """
    chosen = stored(best_paths(messages, most), "paths")
    # Only messages on a chosen path are brought together, so that a tree of any size can be read.
    used = messages.join(chosen.select("conv_id", "message_id").distinct(), ["conv_id", "message_id"], "left_semi")
    return path_texts(used, chosen)


def path_texts(messages: DataFrame, chosen: DataFrame) -> DataFrame:
    """The formatted text of each path in ``chosen``, given exactly the messages that are on one of them.

    The texts are dealt by conversation once; which of them a path takes is told by their places in order of the id.
    """
    place = F.dense_rank().over(Window.partitionBy("conv_id").orderBy("message_id"))
    steps = chosen.withColumn("place", place).groupBy("conv_id").agg(F.collect_list(F.struct("path", "depth", "place")).alias("steps"))
    texts = messages.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("message_id", "role", "text"))).alias("texts"))
    turn = F.transform("steps", lambda s: F.struct(s["path"].alias("path"), s["depth"].alias("depth"),
                                                   F.element_at("texts", s["place"]).alias("message")))
    rows = texts.join(steps, "conv_id").select("conv_id", F.inline(turn)) \
                .select("conv_id", "path", "depth", "message.role", "message.text")
    head = F.concat(F.lit(OPEN), escaped(F.col("role")), F.lit(CLOSE))
    rows = rows.withColumn("head", head).withColumn("body", escaped(F.col("text"))) \
               .withColumn("piece", F.concat("head", "body", F.lit(END)))
    before = Window.partitionBy("conv_id", "path").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum(F.length("piece")).over(before), F.lit(0)) + F.length("head") + 1
    span = F.when(F.col("role") == LEARNT_ROLE, F.struct(start.cast("int").alias("start"), F.length("body").alias("length")))
    turns = rows.withColumn("span", span).groupBy("conv_id", "path").agg(
        F.array_sort(F.collect_list(F.struct("depth", "piece", "span"))).alias("turns"))
    return turns.select("conv_id", "path", F.array_join("turns.piece", "").alias("formatted"),
                        F.filter("turns.span", lambda s: s.isNotNull()).alias("loss_spans"))


def read_back(formatted: DataFrame) -> DataFrame:
    """Digests of the turns and of the learnt text, both taken from the formatted text itself."""
    pieces = F.slice(F.split("formatted", r"<\|end\|>"), 1, F.size(F.split("formatted", r"<\|end\|>")) - 1)
    turn = r"(?s)^<\|(.*?)\|>(.*)$"
    lines = F.transform(pieces, lambda p: F.concat(unescaped(F.regexp_extract(p, turn, 1)), F.lit("\n"),
                                                   unescaped(F.regexp_extract(p, turn, 2)), F.lit("\n")))
    learnt = F.array_join(F.transform("loss_spans", lambda s: unescaped(F.substring("formatted", s["start"], s["length"]))), "")
    return formatted.select("conv_id", F.size(pieces).cast("long").alias("n_turns"), F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
                            F.length(learnt).cast("long").alias("loss_chars"), F.sha2(learnt, 256).alias("loss_sha256"),
                            F.length("formatted").cast("long").alias("formatted_chars"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format every plain conversation and return digests read back from the result, one row per ``conv_id``.

    Turns without a ``conv_id`` belong to no conversation and are left out.
    """
    messages = linear_replies(turns)
    # All messages of a plain conversation are on its one path.
    return read_back(path_texts(messages, stored(best_paths(messages), "paths")))
