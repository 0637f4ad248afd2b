"""Rebuilding conversations from messages that quote each other."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopflow.session import materialize

# Quote marks at the start of a line, with optional spaces between them, as mail clients write them.
MARKS = r"^(?:[ \t]*>)+"
# Messages that one search window covers; longer histories of one passage pass on only their latest message.
RUN_MESSAGES = 10_000
# How a quote finds what it quotes, best first: the passage with what it answered, the passage alone, one of its lines.
IN_CONTEXT, WHOLE, LINE = range(3)
# Characters from which a single line is telling enough to be looked up.
LINE_LENGTH = 12


def _level(line: Column) -> Column:
    marks = F.regexp_extract(line, MARKS, 0)
    return F.length(marks) - F.length(F.replace(marks, F.lit(">")))


def passages(text: Column) -> Column:
    """``level, passage`` for each quote level of a message, its own words being level 0.

    A passage holds all lines of its level, without marks.
    """
    lines = F.transform(F.split(F.coalesce(text, F.lit("")), "\n"), lambda x: F.struct(
        _level(x).alias("level"), F.regexp_replace(x, MARKS + " ?", "").alias("line")))
    levels = F.array_distinct(F.transform(lines, lambda x: x["level"]))
    return F.transform(levels, lambda n: F.struct(n.alias("level"), F.trim(F.array_join(
        F.transform(F.filter(lines, lambda x: x["level"] == n), lambda x: x["line"]), "\n"), F.lit("\n ")).alias("passage")))


def normalised(passage: Column) -> Column:
    """SHA-256 of a passage without regard to case, line breaks and spacing; null if it has no letter or digit."""
    plain = F.trim(F.regexp_replace(F.lower(passage), r"\s+", " "))
    return F.when(plain.rlike(r"[\p{L}\p{N}]"), F.sha2(plain, 256))


def search_keys(parts: Column) -> Column:
    """``level, kind, hash`` of everything by which the ``passages`` of a message may be found or find their source."""
    hashed = F.transform(parts, lambda p: F.struct(p["level"].alias("level"), normalised(p["passage"]).alias("hash"), F.transform(
        F.filter(F.split(p["passage"], "\n"), lambda x: F.length(F.trim(x)) >= LINE_LENGTH), normalised).alias("lines")))

    def key(p: Column, kind: int, value: Column) -> Column:
        return F.struct(p["level"].alias("level"), F.lit(kind).alias("kind"), value.alias("hash"))

    def keys_of(p: Column) -> Column:
        answered = F.get(F.filter(hashed, lambda q: q["level"] == p["level"] + 1), F.lit(0))["hash"]
        both = F.when(p["hash"].isNotNull() & answered.isNotNull(), F.concat(p["hash"], answered))
        return F.concat(F.array(key(p, IN_CONTEXT, both), key(p, WHOLE, p["hash"])), F.transform(p["lines"], lambda x: key(p, LINE, x)))

    return F.array_distinct(F.filter(F.flatten(F.transform(hashed, keys_of)), lambda k: k["hash"].isNotNull()))


def link_quotes(messages: DataFrame) -> DataFrame:
    """``message_id, role, text, parent_id`` for messages with ``message_id, role, text``.

    Ids grow with time. ``text`` loses its quotes. The parent is an earlier
    message whose own words are quoted at the lowest level at which any source
    is found. Of several, one that itself answered what the next level quotes
    goes first, then one with the whole passage, then one with a line of it, for
    quotes that were cut; the latest is taken of those. Each passage's messages
    are searched in id order in bounded runs, with only the latest message handed
    from run to run, so a passage that very many messages share is spread over
    many tasks.
    """
    split = messages.where("message_id is not null").select("message_id", "role", F.explode(F.array(passages(F.col("text")))).alias("parts"))
    own = F.get(F.filter("parts", lambda p: p["level"] == 0), F.lit(0))["passage"]
    clean = materialize(split.select("message_id", "role", F.coalesce(own, F.lit("")).alias("text"), search_keys(F.col("parts")).alias("keys")).dropDuplicates(
        ["message_id"]), "messages")

    seen = clean.select("message_id", F.inline("keys")).withColumn("run", F.floor(F.col("message_id") / RUN_MESSAGES))
    wrote = F.when(F.col("level") == 0, F.col("message_id"))
    latest = seen.groupBy("kind", "hash", "run").agg(F.max(wrote).alias("latest"))
    before = Window.partitionBy("kind", "hash").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    carried = latest.select("kind", "hash", "run", F.max("latest").over(before).alias("carried"))
    inside = Window.partitionBy("kind", "hash", "run").orderBy("message_id").rangeBetween(Window.unboundedPreceding, -1)
    near = seen.withColumn("near", F.max(wrote).over(inside)).where("level > 0")
    sources = near.join(carried, ["kind", "hash", "run"]).withColumn("source", F.coalesce("near", "carried")).where("source is not null")
    parents = sources.groupBy("message_id").agg(F.min(F.struct("level", "kind", (-F.col("source")).alias("later"))).alias("best"))
    return clean.drop("keys").join(parents, "message_id", "left").select("message_id", "role", "text", (-F.col("best.later")).alias("parent_id"))


def conversations(messages: DataFrame) -> DataFrame:
    """Messages grouped by the conversation their quotes form, without the quotes.

    ``conversation_id`` is the message that started it and ``depth`` the number
    of replies in between; ordered by both and ``message_id``, every message
    comes after the one it answers. Chains are followed by doubling, so the
    number of passes grows with the logarithm of the longest. A message that
    quotes nothing known starts a conversation; null texts are empty messages,
    null ids are left out and repeated rows count once.
    """
    linked = materialize(link_quotes(messages), "links")
    start = linked.select("message_id", F.coalesce("parent_id", "message_id").alias("up"), F.col("parent_id").isNotNull().cast("long").alias("depth"))
    # Messages whose first ancestor is known are done; only the others are looked up again.
    done, open_ = start.where("depth = 0"), start.where("depth > 0")
    while not open_.isEmpty():
        above = done.withColumn("ends", F.lit(True)).union(open_.withColumn("ends", F.lit(False)))
        above = above.select(F.col("message_id").alias("up"), F.col("up").alias("next"), F.col("depth").alias("more"), "ends")
        further = materialize(open_.join(above, "up").select(
            "message_id", F.col("next").alias("up"), (F.col("depth") + F.col("more")).alias("depth"), "ends"), "steps")
        done, open_ = done.union(further.where("ends").drop("ends")), further.where("not ends").drop("ends")
    return linked.join(done, "message_id").select(F.col("up").alias("conversation_id"), "depth", "message_id", "parent_id", "role", "text")
