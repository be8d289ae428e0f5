"""Tests for quote-based reply threading. All messages are synthetic."""

import random
from collections import defaultdict

from pyspark.sql import functions as F

from airstrata.llm.quotations import (
    build_conversations,
    link_replies,
    parse_quoted_lines,
    strip_quotes,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import LONG_TEXT
from tests.samples import make_df

MESSAGES_SCHEMA = "conv_id long, turn long, role string, text string"


def quote_lines(text):
    return "\n".join(f"> {line}" for line in text.split("\n"))


def test_links_replies_in_example_conversations_with_edge_cases(spark):
    rows = [
        (1, 0, "ann", "Shall we meet\non Friday?\n\nAnd where?"),
        (1, 1, "bob", "Ann wrote:\n\n> SHALL we   meet on\r\n> friday?\nYes."),
        (1, 2, "cy", "Unrelated. She wrote:\nnothing"),
        (1, 3, "dee", ">And where?\nAt noon > later"),
        (1, 4, "ann", "> Ann wrote:\n>> Shall we meet on Friday?\n> Yes.\nGood."),
        (1, 4, "ann", "> Ann wrote:\n>> Shall we meet on Friday?\n> Yes.\nGood."),
        (1, 5, "bob", "> > Good.\n> a lost message\nFine."),
        (1, 6, "cy", "> Said later.\nToo early."),
        (1, None, None, "Said later."),
        (2, 0, "eve", "> Yes.\nAnother conversation."),
        (None, 0, "x", LONG_TEXT),
        (None, 1, "y", None),
        (None, 2, "z", quote_lines(LONG_TEXT.rpartition("\n")[2])),
    ]
    conflicting_columns = dict.fromkeys(
        ("key", "message", "position", "parent"), F.lit("mine")
    )
    assert_same_rows(
        link_replies(
            make_df(spark, rows, MESSAGES_SCHEMA).withColumns(conflicting_columns)
        ),
        [
            (1, 0, 0, None, 0, "ann", "Shall we meet\non Friday?\n\nAnd where?"),
            (1, 1, 1, 0, 1, "bob", "Yes."),
            (1, 2, 4, 1, 2, "ann", "Good."),
            (1, 3, 5, 4, 3, "bob", "Fine."),
            (1, 4, 3, 0, 1, "dee", "At noon > later"),
            (1, 5, 2, None, 0, "cy", "Unrelated. She wrote:\nnothing"),
            (1, 6, 6, None, 0, "cy", "Too early."),
            (1, 7, None, None, 0, None, "Said later."),
            (2, 0, 0, None, 0, "eve", "Another conversation."),
            (None, 0, 0, None, 0, "x", LONG_TEXT),
            (None, 1, 2, 0, 1, "z", ""),
            (None, 2, 1, None, 0, "y", ""),
        ],
    )


def test_reply_trees_are_ordered_depth_first_and_split_at_max_messages(spark):
    rng, rows, expected = random.Random(1), [], []
    for conv_id, size in enumerate((1, 2, 7, 90)):
        texts, children = [], defaultdict(list)
        for turn in range(size):
            parent = (
                rng.choice((None, 0, turn - 1, rng.randrange(turn))) if turn else None
            )
            children[parent].append(turn)
            texts.append(
                f"note {turn}"
                + ("" if parent is None else f"\n{quote_lines(texts[parent])}")
            )
        rows += [(conv_id, turn, "user", text) for turn, text in enumerate(texts)]

        def traverse(parent, depth):
            for turn in children[parent]:
                yield turn, parent, depth, "user", f"note {turn}"
                yield from traverse(turn, depth + 1)

        expected += [
            (conv_id, n // 40, n % 40, n, *row)
            for n, row in enumerate(traverse(None, 0))
        ]
    rng.shuffle(rows)
    parts = build_conversations(
        link_replies(make_df(spark, rows, MESSAGES_SCHEMA)), max_messages=40
    )
    exploded_df = parts.select("conv_id", "part", F.posexplode("messages"))
    assert_same_rows(exploded_df.select("conv_id", "part", "pos", "col.*"), expected)


def test_whitespace_is_collapsed_for_matching_but_preserved_in_text(spark):
    separators = (" ", "  ", "\t", " \t ", "\u00a0", " \u2003", "\u3000 ", "\r", "\x0c")
    messages = make_df(
        spark, [(f"> q\nÉ{sep}~b",) for sep in separators], "text string"
    )
    assert_same_rows(
        messages.select(
            parse_quoted_lines("text")[1]["words"].alias("words"), strip_quotes("text")
        ),
        [("é ~b", f"É{sep}~b") for sep in separators],
    )


def test_link_replies_reads_input_once(spark):
    read_count = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def count_reads(text):
        read_count.add(1)
        return text

    messages = make_df(
        spark, [(1, 0, "a", "Hello"), (1, 1, "b", "> Hello\nHi")], MESSAGES_SCHEMA
    )
    linked_df = link_replies(messages.withColumn("text", count_reads("text")))
    assert_same_rows(linked_df.select("reply_to", "text"), [(None, "Hello"), (0, "Hi")])
    assert read_count.value == 2


def test_keeps_distinct_messages_with_same_turn_and_handles_empty_input(spark):
    rows = [(1, 0, "a", None), (1, 0, None, "a")]
    assert_same_rows(
        link_replies(make_df(spark, rows, MESSAGES_SCHEMA)).select("position"),
        [(0,), (1,)],
    )
    assert (
        build_conversations(link_replies(make_df(spark, [], MESSAGES_SCHEMA))).collect()
        == []
    )
