"""Chat conversations from messages that quote what they answer.

Each quoted line begins with a ``>`` for each level of nesting. A quoted passage, all
its lines together, is normalised and looked up by hash among what authors first
wrote; single lines count where no passage is found whole. The message that is
quoted at the outermost level is the one answered. Answers
connect messages to threads, and a thread without its quotes, in order, is a
conversation to train on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airvault import storage
from airvault.operators.components import components
from airvault.operators.ranking import bucketed_rank

_QUOTED = r"^\s*>[\s>]*"
#: "On Monday, X wrote:" before a quotation, in the forms that mail programs give it.
_ATTRIBUTION = r"(?i)^\s*(on .{0,200} wrote|.{0,200} (said|wrote)):\s*$"
#: Messages of a thread that are ranked together; a longer thread is ranked in parts.
_RANKED_TURNS = 10_000


def _normal(line: Column) -> Column:
    """A line without quote marks, letter case and extra white space."""
    return F.lower(F.trim(F.regexp_replace(F.regexp_replace(line, _QUOTED, ""), r"\s+", " ")))


def parse_quotes(messages: DataFrame) -> DataFrame:
    """Add own (the text without quotations) and lines: level of quoting (0: own) and hash of each line that says something.

    A line that introduces a quotation ("... wrote:") goes with it.
    """
    lines = F.split(F.coalesce("text", F.lit("")), "\n")
    level = lambda line: F.length(F.regexp_replace(F.regexp_extract(line, _QUOTED, 0), r"[^>]", ""))
    split = messages.withColumn("_lines", F.transform(lines, lambda line: F.struct(level(line).alias("level"), line.alias("line"), F.xxhash64(_normal(line)).alias("hash"), (_normal(line) != "").alias("says"))))
    introduces = lambda line, k: line["line"].rlike(_ATTRIBUTION) & (F.coalesce(F.get("_lines", k + 1)["level"], F.lit(0)) > 0)
    own = F.filter("_lines", lambda line, k: (line["level"] == 0) & ~introduces(line, k))
    return (split.withColumn("own", F.trim(F.array_join(F.transform(own, lambda line: line["line"]), "\n")))
            .withColumn("lines", F.transform(F.filter("_lines", lambda line: line["says"]), lambda line: F.struct(line["level"].alias("level"), line["hash"].alias("hash")))).drop("_lines"))


def _passages(messages: DataFrame) -> DataFrame:
    """Each run of lines of one level: conv_id, turn, level and the lines' hashes in order."""
    text = F.xxhash64("text").alias("text")  # tells apart messages that share a turn
    lines = parse_quotes(messages.distinct()).select("conv_id", "turn", text, F.posexplode("lines").alias("at", "line")).select("conv_id", "turn", "text", "at", "line.*")
    same = Window.partitionBy("conv_id", "turn", "text", "level").orderBy("at")
    runs = lines.withColumn("run", F.col("at") - F.row_number().over(same)).groupBy("conv_id", "turn", "text", "level", "run")
    return runs.agg(F.array_sort(F.collect_list(F.struct("at", "hash")))["hash"].alias("hashes")).select("conv_id", "turn", "level", "hashes")


def _originals(quoted: DataFrame, own: DataFrame) -> DataFrame:
    """For each quoted hash, the last earlier message of the conversation that has it as its own."""
    earlier = Window.partitionBy("conv_id", "hash").orderBy("turn").rangeBetween(Window.unboundedPreceding, -1)
    both = quoted.select("conv_id", "turn", "hash", "level", "size").unionByName(own.select("conv_id", "turn", "hash", F.lit(0).alias("level"), F.lit(0).alias("size")))
    return both.withColumn("original", F.max(F.when(F.col("level") == 0, F.col("turn"))).over(earlier)).where("level > 0 and original is not null")


def link_replies(messages: DataFrame) -> DataFrame:
    """Which earlier message each message answers: conv_id, turn, reply_to.

    The original of a quoted passage is the last earlier message of the same
    conv_id that has all its lines, one after the other, as its own. The same
    goes for each line alone. The least nested quotes decide; among these whole
    passages come before lines, then the number of lines counts, then the later
    message. Messages that quote nothing known have no row.
    """
    storage.checkpoint_base(messages.sparkSession)
    passages = _passages(messages.select("conv_id", "turn", "text").where("conv_id is not null and turn is not null")).checkpoint()
    quoted, own = (passages.where(rule).withColumn("size", F.size("hashes")) for rule in ("level > 0", "level = 0"))
    # Own lines are hashed in runs only as long as passages quoted in the same conversation.
    sizes = quoted.where("size > 1").select("conv_id", F.col("size").alias("quoted")).distinct()
    windows = own.join(sizes, "conv_id").where("quoted <= size").withColumn("from", F.explode(F.expr("sequence(1, size - quoted + 1)")))
    whole = _originals(quoted.where("size > 1").withColumn("hash", F.xxhash64("hashes")), windows.withColumn("hash", F.xxhash64(F.slice("hashes", F.col("from"), F.col("quoted")))))
    single = lambda rows: rows.withColumn("hash", F.explode("hashes")).withColumn("size", F.lit(1))
    found = whole.withColumn("whole", F.lit(1)).unionByName(_originals(single(quoted), single(own)).withColumn("whole", F.lit(0)))
    votes = found.groupBy("conv_id", "turn", "original", "level", "whole").agg(F.sum("size").alias("lines"))
    return votes.groupBy("conv_id", "turn").agg(F.max(F.struct(-F.col("level"), "whole", "lines", "original"))["original"].alias("reply_to"))


def reply_ordered(messages: DataFrame) -> DataFrame:
    """Conversations without quotes, from messages with conv_id, turn, role and text.

    Returns a row for each message: conv_id, thread (its first turn), position
    (from 1, answers after what they answer), turn, reply_to (null if it quotes
    nothing known), role, text (without quotations) and chat (the turn with its role
    for training). Messages that neither quote nor are quoted are threads of their own,
    as are those with a null conv_id or turn. Rows that repeat conv_id and turn stand
    side by side; null texts count as empty, null roles as "user".
    """
    own = parse_quotes(messages.select("conv_id", "turn", "role", "text")).select("conv_id", "turn", "role", F.col("own").alias("text"))
    replies = link_replies(messages).checkpoint()
    node = lambda turn: F.xxhash64(F.isnull("conv_id"), "conv_id", F.isnull(turn), turn)  # the hash passes over nulls
    threads = components(replies.select(node("turn").alias("a"), node("reply_to").alias("b")))
    placed = (own.join(replies, ["conv_id", "turn"], "left").withColumn("node", node("turn")).join(threads, "node", "left")
              .withColumn("component", F.coalesce("component", "node")))
    first = placed.groupBy("component").agg(F.min("turn").alias("thread"))
    named = placed.withColumn("role", F.coalesce("role", F.lit("user"))).join(first, "component")
    ranked = bucketed_rank(named, ["component"], F.coalesce(F.floor(F.col("turn") / _RANKED_TURNS), F.lit(-1)), ["turn", "role", "text"], "position", ties_share=False)
    chat = F.concat(F.lit("<|"), "role", F.lit("|>\n"), "text", F.lit("\n"))
    return ranked.select("conv_id", "thread", "position", "turn", "reply_to", "role", "text", chat.alias("chat"))
