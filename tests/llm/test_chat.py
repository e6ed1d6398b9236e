"""Quotation parsing, linking and reply order. All chat turns here are made up for the test."""

import random

import pytest

from crashlake.llm.chat import format_chats, link_quotations
from crashlake.llm.quotes import own_text, extract_passages
from crashlake.llm.reply_order import with_reply_position
from tests.llm.support import EDGE_CASE_TEXTS, with_clashing_columns
from tests.support import df_from_columns, collect_tuples


def messages(spark, rows):
    return df_from_columns(
        spark, **dict(zip(["conv_id", "turn", "role", "text"], zip(*rows)))
    )


@pytest.mark.parametrize(
    "text, said",
    [
        ("a > b\n\n", "a > b\n\n"),
        (
            "On Monday, Kim wrote:\n\n> one\n>> two\n\nYes.\n > > three\nNo.",
            "Yes.\nNo.",
        ),
        ("Kim wrote:\nnothing quoted", "Kim wrote:\nnothing quoted"),
        ("> how?\n```\n>>> 1 + 1\n```", "```\n>>> 1 + 1\n```"),
        ("Agreed.\r\n\r\n-----Original Message-----\r\nShall we?", "Agreed."),
        ("> only a quotation", ""),
    ],
)
def test_strips_quotes_and_attribution_lines(text, said):
    assert own_text(text) == said


def test_passage_matching_ignores_quote_depth_case_and_line_wrapping():
    (original,) = extract_passages("The café opens at nine.")
    assert original._replace(depth=2) in extract_passages(
        "> > Hello. THE cafe\u0301\n>>  opens, at nine"
    )


def test_threads_replies_under_quoted_messages(any_spark):
    turns = [
        "Shall we meet on Friday? I can bring the maps.",
        "The maps are out of date.",
        "> Shall we meet\n> on Friday?\nFriday suits me well.",
        "Kim wrote:\n> > I can bring the maps.\n> The maps are out of date.\nI have newer ones.",
        "Then bring those along.",
        "> Said in another conversation.\n> Said only much later.\nWho said that?",
        "Said only much later.",
    ]
    rows = [(1, turn, "user", text) for turn, text in enumerate(turns)] + [
        (2, 0, "user", turns[5][2:31])
    ]
    threaded = link_quotations(with_clashing_columns(messages(any_spark, rows))).filter(
        "conv_id = 1"
    )
    assert collect_tuples(
        threaded.orderBy("position").select("turn", "reply_to", "quoted_turns", "text")
    ) == [
        (0, None, [], turns[0]),
        (1, 0, [], turns[1]),
        (3, 1, [0, 1], "I have newer ones."),
        (4, 3, [], turns[4]),
        (5, 4, [], "Who said that?"),
        (6, 5, [], turns[6]),
        (2, 0, [0], "Friday suits me well."),
    ]


def test_reply_order_matches_dfs_on_deep_wide_and_random_trees(contrary_spark):
    rng = random.Random(0)
    parent_fns = [
        lambda n: n - 1,
        lambda n: 1,
        lambda n: max(1, n - 2),
        lambda n: rng.randint(max(1, n - 4), n - 1),
    ]
    rows = [
        (tree, n, parent_fn(n) if n > 1 else None)
        for tree, parent_fn in enumerate(parent_fns)
        for n in range(1, 120)
    ]

    def dfs(tree, node):
        replies = [
            n for row_tree, n, parent in rows if (row_tree, parent) == (tree, node)
        ]
        return [
            node,
            *(descendant for reply in replies for descendant in dfs(tree, reply)),
        ]

    ordered = with_reply_position(
        df_from_columns(
            contrary_spark, **dict(zip(["conv_id", "number", "parent"], zip(*rows)))
        )
    )
    expected = [
        (tree, position, node)
        for tree in range(4)
        for position, node in enumerate(dfs(tree, 1))
    ]
    assert (
        sorted(collect_tuples(ordered.select("conv_id", "position", "number")))
        == expected
    )


def test_deduplicates_edge_case_messages_and_splits_long_conversations(spark):
    rows = [(1, turn, "user", text) for turn, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (1, None, "user", "last"),
        (1, 50, "user", "tie"),
        (1, 50, None, "tie"),
        (None, None, None, None),
    ]
    chats = format_chats(
        link_quotations(messages(spark, rows * 2)), messages_per_chat=6
    ).orderBy("conv_id", "part")
    chats = chats.collect()
    assert [(chat.conv_id, chat.part, chat.n_messages) for chat in chats] == [
        (None, 0, 1),
        (1, 0, 6),
        (1, 1, 5),
    ]
    contents = [message.content for chat in chats[1:] for message in chat.messages]
    assert contents == [*(text or "" for text in EDGE_CASE_TEXTS), "tie", "tie", "last"]


def test_links_short_and_cjk_quotes_unless_source_is_ambiguous(spark):
    expected = {
        ("Which version?", "Hello there.", "> Which version?\nThe new one."): (0, [0]),
        ("Why?", "Hello there.", "> Why?\nWhy? Because."): (0, [0]),
        ("你用的是哪个版本？", "大家好。", "> 你用的是\n> 哪个版本？\n最新的。"): (
            0,
            [0],
        ),
        (
            "你用的是哪个版本？",
            "你用的是哪个版本？",
            "大家好。",
            "> 你用的是哪个版本？\n最新的。",
        ): (0, [0]),
        ("Thank you.", "Thank you.", "Hello there.", "> Thank you.\nWelcome."): (2, []),
        (
            "Shall we meet on Friday?",
            "On Friday.",
            "> Shall we meet\n> on Friday?\nYes.",
        ): (0, [0]),
        ("maps\nboots\nrope", "Hello there.", "> maps\n> boots\nI have both."): (
            0,
            [0],
        ),
    }
    rows = [
        (conv_id, turn, "user", text)
        for conv_id, turns in enumerate(expected)
        for turn, text in enumerate(turns)
    ]
    links = {
        row[:2]: row[-2:]
        for row in link_quotations(messages(spark, rows * 2)).collect()
    }
    assert {
        turns: links[conv_id, len(turns) - 1] for conv_id, turns in enumerate(expected)
    } == expected
