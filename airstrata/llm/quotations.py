"""Reconstruct conversation threads from quoted replies using built-in Spark functions.

A line's quote level is its number of leading `>` markers. Quoted passages are normalised, hashed
and joined to their source message to find each message's parent. The resulting reply trees are put
in reading order by ranking their Euler tours (Tarjan and Vishkin, 1985), so a conversation never
has to fit in a single partition, however long it is.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airstrata.functions import ColumnOrName, let
from airstrata.operators.joins import adaptive_skew_join
from airstrata.operators.rows import add_row_index, with_column_evaluated_once
from airstrata.session import materialize_as_parquet as store

QUOTE_PREFIX_PATTERN = r"^[ \t>]*"

# Whitespace other than a plain space. Excluding printable ASCII first speeds up matching.
OTHER_WHITESPACE_PATTERN = r"(?U)[^ -~\S]"

# Endings of email attribution lines ("... wrote:") in English, German, French and Spanish.
ATTRIBUTION_PATTERN = (
    r"(?i)\b(?:wrote|writes|schrieb(?: [^:]{1,80})?|a écrit|escribió) ?:\s*$"
)


def parse_quoted_lines(text: ColumnOrName) -> Column:
    """Parse text into one struct of `level`, `line` and `words` per line.

    `words` is the lowercased line with quote markers removed and whitespace collapsed. Attribution
    lines that precede a quote, optionally with one blank line in between, have level -1.
    """

    def parse_line(line: Column) -> Column:
        prefix = F.regexp_extract(line, QUOTE_PREFIX_PATTERN, 0)
        body = F.regexp_replace(line, QUOTE_PREFIX_PATTERN, "")
        cleaned = F.regexp_replace(
            F.regexp_replace(body, OTHER_WHITESPACE_PATTERN, " "), "  +", " "
        )
        level = F.length(F.translate(prefix, " \t", "")).alias("level")
        return F.struct(
            level, line.alias("line"), F.lower(F.trim(cleaned)).alias("words")
        )

    def mark_attribution(lines: Column, line: Column, index: Column) -> Column:
        next_line = F.get(lines, index + 1)
        next_line = F.when(next_line["words"] == "", F.get(lines, index + 2)).otherwise(
            next_line
        )
        is_attribution = (next_line["level"] > line["level"]) & line["words"].rlike(
            ATTRIBUTION_PATTERN
        )
        return F.when(is_attribution, line.withField("level", F.lit(-1))).otherwise(
            line
        )

    normalized = F.replace(F.coalesce(text, F.lit("")), F.lit("\r\n"), F.lit("\n"))
    parsed = F.transform(F.split(normalized, "\n"), parse_line)
    return let(
        parsed,
        lambda lines: F.transform(lines, lambda x, i: mark_attribution(lines, x, i)),
    )


def strip_quotes(text: ColumnOrName) -> Column:
    """Remove quoted lines, attribution lines, and leading and trailing newlines."""
    return _extract_unquoted_text(parse_quoted_lines(text))


def link_replies(messages: DataFrame) -> DataFrame:
    """Link each message to its parent, compute its thread position and strip its quotes.

    Takes `conv_id`, `turn`, `role` and `text`, and adds:

    - `reply_to`: the turn of the parent message.
    - `depth`: the depth in the reply tree, where root messages have depth 0.
    - `position`: the zero-based index in a preorder traversal, with siblings ordered by turn.

    Each quoted paragraph or line is matched to the earliest message in the conversation that
    contains it unquoted, ignoring case and line wrapping. The parent is the earlier message quoted
    at the lowest level, with ties broken by most quoted text and then by recency. Conversations
    without quotes stay in turn order.

    Rows are deduplicated on all four input columns. Rows with a null `conv_id` form one
    conversation. Null turns sort last, and tied turns are ordered by a hash of role and text. Null
    text becomes an empty string, and long text is not truncated. Other columns are dropped. Empty
    input returns an empty DataFrame.
    """
    parsed = store(_parse_messages(messages))
    deduped = parsed.groupBy("key").agg(F.min("row").alias("row"))
    index = add_row_index(deduped, "message", "key").select(
        "row", "message", "key.conv_id", "key.turn"
    )

    tree = store(
        adaptive_skew_join(index, _find_parents(parsed, index), ["message"], "left")
    )
    positions = store(
        adaptive_skew_join(tree, _compute_reading_order(tree), ["message"])
    )
    linked = adaptive_skew_join(
        parsed.select("row", "role", "text"), positions, ["row"]
    )
    return linked.select(
        "conv_id", "position", "turn", "reply_to", "depth", "role", "text"
    )


def build_conversations(linked: DataFrame, max_messages: int = 256) -> DataFrame:
    """Group `link_replies` output into rows of `conv_id`, `part` and `messages` in reading order.

    Conversations longer than `max_messages` are split into multiple parts to limit row size.
    """
    message = F.struct("position", "turn", "reply_to", "depth", "role", "text")
    parts = linked.groupBy(
        "conv_id", F.expr(f"position div {max_messages}").alias("part")
    )
    return parts.agg(F.sort_array(F.collect_list(message)).alias("messages"))


def _parse_messages(messages: DataFrame) -> DataFrame:
    """Parse each message into a `row` ID, its unquoted text and its hashed passages.

    `written` holds the digests of unquoted passages, and `quotes` describes the quoted ones. This
    is the only pass over the input, and raw quoted text is not passed downstream.
    """
    digest = F.xxhash64(F.isnull("role"), "role", "text")
    key = F.struct("conv_id", F.isnull("turn"), "turn", digest)
    df = messages.select(key.alias("key"), "role", "text")
    df = with_column_evaluated_once(df, "lines", parse_quoted_lines("text"))
    df = with_column_evaluated_once(df, "passages", _extract_passages(F.col("lines")))
    return df.select(
        F.monotonically_increasing_id().alias("row"),
        "key",
        "role",
        _extract_unquoted_text(F.col("lines")).alias("text"),
        F.filter("passages", lambda passage: passage["level"] == 0)["digest"].alias(
            "written"
        ),
        F.filter("passages", lambda passage: passage["level"] > 0).alias("quotes"),
    )


def _extract_unquoted_text(lines: Column) -> Column:
    unquoted = F.filter(lines, lambda line: line["level"] == 0)
    return F.btrim(F.array_join(unquoted["line"], "\n"), F.lit("\n"))


def _extract_passages(lines: Column) -> Column:
    """Return the `level`, `digest` and `size` of each non-blank line and multi-line paragraph."""

    def build_passage(level: Column, words: Column) -> Column:
        digest = F.xxhash64(words).alias("digest")
        size = F.length(words).alias("size")
        return F.struct(level.alias("level"), digest, size)

    def extract_from_lines(lines: Column) -> Column:
        def is_break(index: Column) -> Column:
            previous = F.get(lines, index - 1)
            current = F.get(lines, index)
            non_blank = (previous["words"] != "") & (current["words"] != "")
            return ~F.coalesce(
                non_blank & (previous["level"] == current["level"]), F.lit(False)
            )

        def build_paragraph(start: Column, end: Column) -> Column:
            words = F.array_join(F.slice(lines, start + 1, end - start)["words"], " ")
            return F.when(end - start > 1, build_passage(lines[start]["level"], words))

        breaks = F.filter(F.sequence(F.lit(0), F.size(lines)), is_break)
        paragraphs = let(
            breaks, lambda b: F.zip_with(b, F.slice(b, 2, F.size(b)), build_paragraph)
        )
        single_lines = F.transform(
            lines, lambda line: build_passage(line["level"], line["words"])
        )
        return F.filter(F.concat(paragraphs, single_lines), lambda p: p["size"] > 0)

    return let(lines, extract_from_lines)


def _find_parents(parsed: DataFrame, index: DataFrame) -> DataFrame:
    """Return the parent's ID and turn for each message that quotes an earlier message."""
    index = index.select("row", "message", "turn", F.struct("conv_id").alias("scope"))
    unquoted = adaptive_skew_join(parsed.select("row", "written"), index, ["row"])
    sources = unquoted.withColumn("digest", F.explode("written")).groupBy(
        "scope", "digest"
    )
    sources = sources.agg(
        F.min("message").alias("parent"), F.min("turn").alias("reply_to")
    )
    quotes = adaptive_skew_join(parsed.select("row", "quotes"), index, ["row"])
    quotes = quotes.select("scope", "message", F.inline("quotes"))
    best_match = F.max(F.struct(-F.col("level"), "quoted", "parent", "reply_to")).alias(
        "best"
    )
    return (
        adaptive_skew_join(quotes, store(sources), ["scope", "digest"])
        .filter(F.col("parent") < F.col("message"))
        .groupBy("message", "parent", "reply_to", "level")
        .agg(F.sum("size").alias("quoted"))
        .groupBy("message")
        .agg(best_match)
        .select("message", "best.parent", "best.reply_to")
    )


def _compute_reading_order(tree: DataFrame) -> DataFrame:
    """Compute each message's preorder `position` and `depth` from an Euler tour.

    The tour enters message m at step 2m, visits its replies, and exits at step 2m + 1. Each step
    points to its predecessor. Position is the number of messages entered earlier, and depth is the
    number of those not yet exited.
    """
    message = F.col("message")
    sibling_index = F.col("seat")
    siblings = tree.select("message", F.struct("conv_id", "parent").alias("family"))
    indexed = add_row_index(siblings, "seat", "family", "message")
    prev_siblings = indexed.select(
        "family", (sibling_index + 1).alias("seat"), message.alias("elder")
    )
    last_children = (
        tree.groupBy("parent").agg(F.max(message)).toDF("message", "youngest")
    )
    nodes = adaptive_skew_join(indexed, prev_siblings, ["family", "seat"], "left")
    nodes = adaptive_skew_join(nodes, last_children, ["message"], "left")
    steps = nodes.selectExpr("""stack(2,
            2 * message,     coalesce(2 * elder + 1, 2 * family.parent), 1L, 0L,
            2 * message + 1, coalesce(2 * youngest + 1, 2 * message),    0L, 1L
        ) AS (step, before, entered, exited)""")
    entry_steps = _compute_tour_prefix_sums(store(steps)).filter(F.col("step") % 2 == 0)
    return entry_steps.selectExpr(
        "step div 2 AS message",
        "entered - 1 AS position",
        "entered - exited - 1 AS depth",
    )


def _compute_tour_prefix_sums(steps: DataFrame) -> DataFrame:
    """Compute inclusive prefix sums of `entered` and `exited` by pointer jumping.

    Each iteration doubles the distance a pointer spans. At most one step points to any other, so
    the join has no hot keys. Once a step has reached the start and nothing points to it, it can
    never be referenced again and is excluded from later iterations.
    """
    finished = []
    while not (pending := steps.filter(F.col("before").isNotNull())).isEmpty():
        successors = pending.select(
            F.col("before").alias("step"), F.struct("*").alias("asker")
        )
        updated = adaptive_skew_join(steps, successors, ["step"], "left").selectExpr(
            """stack(2,
                asker.step, before, entered + asker.entered, exited + asker.exited, false,
                if(before IS NULL, step, NULL), before, entered, exited, asker IS NULL
            ) AS (step, before, entered, exited, done)"""
        )
        updated = store(updated.filter(F.col("step").isNotNull()))
        finished.append(updated.filter("done").drop("done"))
        steps = updated.filter("NOT done").drop("done")
    return reduce(DataFrame.union, finished, steps)
