r"""Format conversations as training examples, one for each assistant turn.

An example holds all turns before its target and then the target, and only the
target's text is trained on. Turns are rendered as

    <|turn|>role<|text|>text<|end|>

and a line feed. Where a role or text contains a marker itself, a backslash goes
in after its ``<|``; backslashes that stand there already are kept, so removing
one restores the original exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TARGET_ROLE = "assistant"
TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>\n"

_MARKER = r"(turn|text|end)\|>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\|(\\*)" + _MARKER, r"<|\\$1$2|>")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\|\\(\\*)" + _MARKER, "<|$1$2|>")


def training_examples(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                      text: str = "text") -> DataFrame:
    """Rows (conversation, upto, text, loss_start, loss_chars), one for each assistant turn.

    ``upto`` is the number of turns in the example. The trained text starts
    after ``loss_start`` code points of ``text``. Turns after the last reply
    are in one more row, whose ``loss_start`` and ``loss_chars`` are null.
    Turns are in order of ``turn``, null first; ties in order of role, then
    text, and repeated rows are turns of their own. Null roles and texts are
    empty. Rows with a null conversation belong to one conversation.
    """
    said = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in ((role, "role"), (text, "text"))]
    rows = turns.select(F.col(conversation).alias("conversation"), F.struct(F.col(turn).alias("turn"), *said).alias("said"))
    talks = rows.groupBy("conversation").agg(F.sort_array(F.collect_list("said")).alias("said"))
    talks = talks.select(
        "conversation", "said",
        F.transform("said", lambda t: F.concat(F.lit(TURN), escape(t.role), F.lit(TEXT))).alias("heads"),
        F.transform("said", lambda t: F.concat(escape(t.text), F.lit(END))).alias("bodies"))
    talks = talks.withColumn("pieces", F.zip_with("heads", "bodies", lambda head, body: F.concat(head, body)))
    ends = F.filter(F.sequence(F.lit(1), F.size("said")),
                    lambda n: (F.element_at("said", n).role == TARGET_ROLE) | (n == F.size("said")))
    ended = talks.withColumn("upto", F.explode(ends))
    context = ended.withColumn("context", F.array_join(F.slice("pieces", F.lit(1), F.col("upto") - 1), ""))
    trained = F.element_at("said", F.col("upto")).role == TARGET_ROLE
    return context.select(
        F.col("conversation").alias(conversation), "upto",
        F.concat("context", F.element_at("pieces", F.col("upto"))).alias("text"),
        F.when(trained, F.length("context") + F.length(F.element_at("heads", F.col("upto")))).alias("loss_start"),
        F.when(trained, F.length(F.element_at("bodies", F.col("upto"))) - len(END)).alias("loss_chars"))


def trained_text(text: Column, loss_start: Column, loss_chars: Column) -> Column:
    """What an example trains on, as it was before formatting; null if nothing."""
    return unescape(F.substring(text, loss_start + 1, loss_chars))


def parsed_turns(text: Column) -> Column:
    """The turns (role, text) of a formatted example, as they were before formatting."""
    turn = r"(?s)<\|turn\|>(.*?)<\|text\|>(.*?)<\|end\|>\n"
    roles, texts = (F.regexp_extract_all(text, F.lit(turn), F.lit(group)) for group in (1, 2))
    return F.zip_with(roles, texts, lambda r, t: F.struct(unescape(r).alias("role"), unescape(t).alias("text")))


def conversation_digests(examples: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """What the examples of each conversation hold, read back from their formatted text.

    ``turns_sha256`` covers role and text of every turn, each with a line feed;
    ``loss_sha256`` covers the trained texts in order, with nothing between.
    """
    loss = F.struct("upto", trained_text(F.col("text"), F.col("loss_start"), F.col("loss_chars")).alias("loss"))
    talks = examples.groupBy(conversation).agg(
        F.max_by("text", "upto").alias("whole"), F.sum(F.length("text")).alias("formatted_chars"),
        F.sort_array(F.collect_list(F.when(F.col("loss_start").isNotNull(), loss))).alias("losses"))
    talks = talks.select(conversation, "formatted_chars", parsed_turns(F.col("whole")).alias("turns"),
                         F.array_join(F.col("losses.loss"), "").alias("loss"))
    lines = F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n")))
    return talks.select(conversation, F.size("turns").cast("long").alias("n_turns"),
                        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
                        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                        "formatted_chars")
