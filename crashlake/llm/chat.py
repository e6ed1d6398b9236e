"""Format conversations as chats by inferring reply threads from quotations, then stripping the quoted text.

Passages are joined to their source messages using only hashes. Message text is joined back at the end.
"""

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_set,
    flatten,
    floor,
    inline,
    isnull,
    lit,
    min_by,
    nullif,
    pandas_udf,
    size,
    sort_array,
    struct,
    when,
)

from crashlake.llm.quotes import own_text, extract_passages
from crashlake.llm.reply_order import with_reply_position
from crashlake.llm.rows import valid_utf8_text, text_hash
from crashlake.operators.lookup import skew_aware_join, lookup_join
from crashlake.operators.ordered import row_number, lag, scan_groups
from crashlake.scratch import pin, pin_result

MESSAGES_PER_CHAT = 512

# Shorter passages, such as "Thank you.", are too common to attribute to their first occurrence.
MIN_DISTINCTIVE_WORDS = 3

_MESSAGE_KEY = ["conv_id", "turn", "role", "digest"]


def link_quotations(messages: DataFrame) -> DataFrame:
    """Thread messages (``conv_id``, ``turn``, ``role``, ``text``) and return them with three added columns.

    Quotations are stripped from ``text``. ``quoted_turns`` lists the earlier messages in the conversation where
    a quoted passage first appeared. ``reply_to`` picks one of them by lowest quote depth, then most quoted words,
    then recency, and defaults to the previous message. ``position`` is the zero-based index in reply order,
    where every message is followed by its replies.

    A passage shorter than ``MIN_DISTINCTIVE_WORDS`` is linked if exactly one earlier message contains it
    unquoted, unless it is one line of a wrapped sentence that is already linked in full.

    Null text is treated as empty, and null is a valid conversation ID or role. Null turns sort last, and
    ties within a turn are broken by role and text hash. Duplicate rows are treated as one message and get
    the same result. Quotations with no matching source are still stripped. Other columns are not read.
    """

    @pandas_udf("array<struct<depth: int, hash: bigint, n_words: int, whole: bigint>>")
    def hash_passages(texts: pd.Series) -> pd.Series:
        return pd.Series(
            [
                [passage._asdict() for passage in extract_passages(text)]
                for text in texts
            ],
            dtype=object,
        )

    @pandas_udf("string")
    def strip_quotes(texts: pd.Series) -> pd.Series:
        return texts.map(own_text)

    keyed = messages.select(
        "conv_id", "turn", "role", text_hash(), valid_utf8_text().alias("text")
    )
    unique_keys = keyed.select(_MESSAGE_KEY).distinct()
    order_by = [isnull("turn"), "turn", "role", "digest"]
    numbered = pin(
        scan_groups(
            unique_keys,
            ["conv_id"],
            order_by,
            number=row_number(),
            turn_before=lag("turn"),
        )
    )
    parsed = lookup_join(
        keyed.withColumn("passages", hash_passages("text")), numbered, _MESSAGE_KEY
    )
    quote_links = _resolve_quoted_messages(
        pin(parsed.select("conv_id", "number", "turn", "passages"))
    )

    linked = lookup_join(numbered, quote_links, ["conv_id", "number"], "left").select(
        *_MESSAGE_KEY,
        "number",
        coalesce("answered.original", nullif(col("number") - 1, lit(0))).alias(
            "parent"
        ),
        when(isnull("answered"), col("turn_before"))
        .otherwise(col("answered.turn"))
        .alias("reply_to"),
        coalesce("quoted_turns", array()).alias("quoted_turns"),
    )
    threaded = lookup_join(
        keyed.withColumn("text", strip_quotes("text")),
        with_reply_position(linked),
        _MESSAGE_KEY,
    )
    return threaded.select(
        "conv_id", "turn", "role", "text", "position", "reply_to", "quoted_turns"
    )


def format_chats(
    threaded: DataFrame, messages_per_chat: int = MESSAGES_PER_CHAT
) -> DataFrame:
    """Group ``link_quotations`` output into ``conv_id``, ``part``, ``n_messages``, ``n_links`` and ``messages``.

    Messages are deduplicated and sorted in reply order. Conversations longer than ``messages_per_chat`` are
    split into parts numbered from 0, which bounds row size without truncating the conversation.
    """
    message = struct(
        "position",
        "turn",
        "role",
        col("text").alias("content"),
        "reply_to",
        "quoted_turns",
    )
    parts = threaded.groupBy(
        "conv_id", floor(col("position") / messages_per_chat).alias("part")
    )
    return parts.agg(sort_array(collect_set(message)).alias("messages")).select(
        "conv_id",
        "part",
        size("messages").alias("n_messages"),
        size(flatten("messages.quoted_turns")).alias("n_links"),
        "messages",
    )


def _resolve_quoted_messages(parsed: DataFrame) -> DataFrame:
    """Return ``quoted_turns`` and the reply target (``answered``) for each message with a matched quotation."""
    passages = parsed.select("conv_id", "number", "turn", inline("passages"))
    sources = pin_result(
        lambda: _find_passage_sources(passages.where(col("depth") == 0))
    )
    quotations = passages.where(col("depth") > 0).drop("turn")
    candidates = skew_aware_join(
        quotations, (sources, ["conv_id", "hash"]), spread_by="number"
    ).where("original < number")
    is_distinctive = col("n_words") >= MIN_DISTINCTIVE_WORDS
    unambiguous = candidates.where(
        is_distinctive | isnull("said_again") | (col("said_again") >= col("number"))
    )
    is_full_sentence = col("hash") == col("whole")
    has_sentence_match = bool_or(is_full_sentence).over(
        Window.partitionBy("conv_id", "number", "depth", "whole")
    )
    flagged = unambiguous.repartition("conv_id", "number").withColumn(
        "whole_links", has_sentence_match
    )
    links = flagged.where(is_distinctive | is_full_sentence | ~col("whole_links"))
    word_counts = links.groupBy("conv_id", "number", "depth", "original", "turn").agg(
        F.sum("n_words").alias("n_words")
    )
    return word_counts.groupBy("conv_id", "number").agg(
        F.max(struct(-col("depth"), "n_words", "original", "turn")).alias("answered"),
        sort_array(collect_set("turn")).alias("quoted_turns"),
    )


def _find_passage_sources(passages: DataFrame) -> DataFrame:
    """Find each passage's first message (``original``, ``turn``) and, if short, its second (``said_again``)."""
    keys = ["conv_id", "hash"]
    first_seen = pin(
        passages.groupBy(keys).agg(
            F.min("number").alias("original"), min_by("turn", "number").alias("turn")
        )
    )
    short_passages = passages.where(col("n_words") < MIN_DISTINCTIVE_WORDS).select(
        *keys, "number"
    )
    repeats = skew_aware_join(
        short_passages, (first_seen, keys), spread_by="number"
    ).where("original < number")
    return lookup_join(
        first_seen,
        repeats.groupBy(keys).agg(F.min("number").alias("said_again")),
        keys,
        "left",
    )
