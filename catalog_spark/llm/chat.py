"""Chat formatting: conversations as single strings with marked turns.

Turns are sorted, neighbours of one role are merged into one turn, and everything is joined by
Spark expressions alone. Marks inside texts and roles are escaped, so that every original
turn can be read back.

    <|im_start|>role<|im_sep|>text<|im_next|>text of the same role<|im_end|>
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SEP, NEXT, STOP = "<|im_start|>", "<|im_sep|>", "<|im_next|>", "<|im_end|>"
TRAINED = "assistant"


def escape(text: Column) -> Column:
    r"""Put one more backslash into every ``<|``, ``<\|`` and so on; no mark is left."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _pieces(turns: Column) -> Column:
    """Pieces (text, loss) whose texts make up the formatted conversation."""
    def piece(text, loss=False):
        return F.struct(text.alias("text"), F.lit(loss).alias("loss"))

    def one(turn, i):
        before, after = (F.get(turns, i + step)["role"] for step in (-1, 1))
        merged = (i > 0) & before.eqNullSafe(turn["role"])
        goes_on = (i < F.size(turns) - 1) & after.eqNullSafe(turn["role"])
        head = F.when(merged, F.lit(NEXT)).otherwise(
            F.concat(F.lit(START), escape(F.coalesce(turn["role"], F.lit(""))), F.lit(SEP)))
        text = F.struct(escape(F.coalesce(turn["text"], F.lit(""))).alias("text"),
                        F.coalesce(turn["role"] == TRAINED, F.lit(False)).alias("loss"))
        return F.array(piece(head), text, piece(F.when(goes_on, F.lit("")).otherwise(F.lit(STOP))))

    return F.flatten(F.transform(turns, one))


def format_chats(turns: DataFrame, key: str = "conv_id") -> DataFrame:
    """Return (``key``, formatted, pieces) with a row for each conversation.

    ``turns`` has ``key``, turn, role and text. Turns without a number come first; turns with
    the same number are ordered by role, then text; repeated rows are kept. Null texts and
    roles are empty. ``pieces`` cuts ``formatted`` into texts to learn (``loss``) and the rest.
    """
    sorted_turns = F.array_sort(F.collect_list(F.struct(
        F.col("turn").isNotNull().alias("numbered"), F.coalesce("turn", F.lit(0)).alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))))
    chats = turns.groupBy(key).agg(sorted_turns.alias("turns")).select(key, _pieces(F.col("turns")).alias("pieces"))
    return chats.select(key, F.array_join(F.col("pieces.text"), "").alias("formatted"), "pieces")


def read_turns(formatted: Column) -> Column:
    """The original turns (role, text) of a formatted conversation."""
    def turn(part):
        role = F.substring_index(part, SEP, 1)
        texts = F.split(F.substring(part, F.length(role) + len(SEP) + 1, F.length(part)),
                        r"<\|im_next\|>")
        return F.transform(texts, lambda text: F.struct(unescape(role).alias("role"), unescape(text).alias("text")))

    parts = F.filter(F.split(formatted, r"<\|im_start\|>|<\|im_end\|>"), lambda part: part.contains(SEP))
    return F.flatten(F.transform(parts, turn))


def chat_digests(chats: DataFrame, key: str = "conv_id") -> DataFrame:
    """Digests of what can be read back from formatted conversations, to compare with the source."""
    turns = F.transform(read_turns(F.col("formatted")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    learned = F.array_join(F.transform(F.filter("pieces", lambda p: p["loss"]), lambda p: unescape(p["text"])), "")
    return chats.select(key, "formatted", turns.alias("turns"), learned.alias("learned")).select(
        key, F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join("turns", ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
