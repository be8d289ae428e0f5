"""Detect and redact credentials in text using built-in Spark functions.

A high-recall regex finds candidates, most of which are false positives such as commit hashes,
identifiers and placeholders. A random forest trained on labelled findings filters these out using
the candidate's length, character transitions, dictionary coverage, document path and nearby words.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airstrata.functions import let
from airstrata.llm.forest import train_forest_as_sql
from airstrata.session import materialize

# Keywords that indicate a credential, and keywords that indicate a benign lookalike.
SECRET_KEYWORD_PATTERN = "password|passwd|pwd|secret|token|key|credentials?|bearer"
BENIGN_KEYWORD_PATTERN = (
    "commit|revision|sha[0-9]*|md5|hash|checksum|digest|uuid|id|version|build|etag"
)

# Path fragments typical of sample data and of live configuration, respectively.
SAMPLE_PATH_PATTERN = (
    "test|example|sample|fixture|mock|docs?/|readme|changelog|[.-]lock"
)
CONFIG_PATH_PATTERN = (
    r"\.env|config|setting|credential|secret|deploy|\.ya?ml|\.ini|\.pem"
)

# Common words in identifiers and placeholders.
DICTIONARY = """
    access account admin application array buffer build cache change class client config content
    context controller create data default delete document dummy element enter environ error event
    example factory field file format handler header here hidden index input insert item layout list
    manager message model module name none null number object output page password placeholder
    redacted release replace request required response result sample secret server service session
    setting source string system table test text token update user value version view window your
""".split()

# Candidates start at a token boundary: a private key block, a value assigned to a secret keyword,
# or 16 or more token characters with a well-known key prefix or with both a letter and a digit.
TOKEN_SPECIAL_CHARS = "+/_-"
KEY_PREFIX_PATTERN = "AKIA|ASIA|AIza|gh[pousr]_|xox[abprs]-|[sr]k_live_"
PRIVATE_KEY_PATTERN = (
    r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]*+(?:-----END [A-Z ]*-----)?"
)
ASSIGNED_SECRET_PATTERN = rf"""(?<=[=:] ?["']?)(?<=(?i:{SECRET_KEYWORD_PATTERN})["']? ?[=:] ?["']?)[^\s"',;]{{6,}}+"""
LONG_TOKEN_PATTERN = (
    rf"(?=[A-Za-z0-9{TOKEN_SPECIAL_CHARS}]{{16}})"
    rf"(?={KEY_PREFIX_PATTERN}|(?=[A-Za-z{TOKEN_SPECIAL_CHARS}]*+[0-9])[0-9{TOKEN_SPECIAL_CHARS}]*+[A-Za-z])"
    rf"[A-Za-z0-9{TOKEN_SPECIAL_CHARS}]++(?:==?(?![^\s\"',;])|(?! ?=))"
)
CANDIDATE_PATTERN = rf"(?<![A-Za-z0-9{TOKEN_SPECIAL_CHARS}])(?:{PRIVATE_KEY_PATTERN}|{ASSIGNED_SECRET_PATTERN}|{LONG_TOKEN_PATTERN})"

CONTEXT_CHARS = 32
REDACTION = "[SECRET]"


@dataclass(frozen=True)
class SecretScanner:
    """Secret scanner backed by a random forest compiled to SQL and its training dictionary."""

    forest: str
    dictionary: Sequence[str]

    @classmethod
    def train(
        cls,
        findings: DataFrame,
        dictionary: Sequence[str] = DICTIONARY,
        max_findings: int = 100_000,
        num_trees: int = 21,
        max_depth: int = 9,
    ) -> Self:
        """Train on up to `max_findings` rows with the `extract_candidates` schema plus `is_secret`.

        Rows with a null value or label are dropped. Raises `ValueError` if no rows remain.
        """
        text_cols = [
            F.coalesce(name, F.lit("")) for name in ("value", "before", "after", "path")
        ]
        valid_findings = findings.dropna(subset=["value", "is_secret"])
        sample = valid_findings.orderBy(F.xxhash64(*text_cols), "is_secret").limit(
            max_findings
        )
        examples = materialize(
            sample.select(_build_features(*text_cols, dictionary), "is_secret")
        )
        if examples.isEmpty():
            raise ValueError("There are no labelled findings to train on.")
        return cls(
            train_forest_as_sql(
                examples.toDF("features", "label"), num_trees, max_depth
            ),
            dictionary,
        )

    def scan(
        self, documents: DataFrame, path_col: str = "source", threshold: float = 0.5
    ) -> DataFrame:
        """Redact secrets in `text` and add the `n_candidates` and `secrets` columns.

        A secret is a candidate whose score meets `threshold`. Each entry in `secrets` has a
        zero-based `start` and a `length`, both in code points of the original text, and the
        model's `score`. The secret value itself is not stored.

        Texts are not truncated and no shuffle is needed. Null and empty texts are unchanged and
        have no candidates, and a null path is treated as empty. Duplicate rows are preserved and
        get identical results. Existing columns with an output column's name are overwritten; all
        others pass through. Empty input returns an empty DataFrame.
        """
        values = F.col("values")
        gaps = F.col("gaps")
        scores = F.col("scores")

        def featurize(value: Column, index: Column) -> Column:
            return _build_features(
                value, *_extract_context(index), F.col("path"), self.dictionary
            )

        def redact(value: Column, index: Column) -> Column:
            replacement = F.when(scores[index] >= threshold, REDACTION)
            return F.concat(replacement.otherwise(value), gaps[index + 1])

        def build_span(end: Column, index: Column) -> Column:
            length = F.length(values[index])
            start = (end - length).alias("start")
            score = scores[index].alias("score")
            return F.struct(start, length.alias("length"), score)

        ends = _compute_prefix_sums(
            F.transform(values, lambda v, i: F.length(gaps[i]) + F.length(v))
        )
        secrets = F.filter(
            F.transform(ends, build_span), lambda span: span["score"] >= threshold
        )
        redacted = F.concat(gaps[0], F.array_join(F.transform(values, redact), ""))
        return (
            _split_on_candidates(documents.drop("n_candidates", "secrets"), path_col)
            .withColumn("described", F.transform(values, featurize))
            .withColumn(
                "scores", F.expr(f"transform(described, features -> {self.forest})")
            )
            .withColumns({"n_candidates": F.size(values), "secrets": secrets})
            .withColumn("document", F.col("document").withField("text", redacted))
            .select("document.*", "n_candidates", "secrets")
        )


def extract_candidates(documents: DataFrame, path_col: str = "source") -> DataFrame:
    """Return candidates for labelling, with `doc_id`, `path`, `before`, `value` and `after`."""
    candidates = _split_on_candidates(documents, path_col).select(
        "*", F.posexplode("values").alias("place", "value")
    )
    before, after = _extract_context(F.col("place"))
    return candidates.select(
        "document.doc_id", "path", before.alias("before"), "value", after.alias("after")
    )


def _split_on_candidates(documents: DataFrame, path_col: str) -> DataFrame:
    """Split each text into candidate `values` and the `gaps` before, between and after them."""
    values = F.regexp_extract_all(
        F.coalesce("text", F.lit("")), F.lit(CANDIDATE_PATTERN), 0
    )
    df = documents.select(F.struct("*"), F.coalesce(path_col, F.lit("")), values)
    text = F.col("document.text")
    gaps = F.when(F.size("values") > 0, F.split(text, CANDIDATE_PATTERN)).otherwise(
        F.array(text)
    )
    return df.toDF("document", "path", "values").withColumn("gaps", gaps)


def _extract_context(index: Column) -> tuple[Column, Column]:
    gaps, size = F.col("gaps"), F.lit(CONTEXT_CHARS)
    return F.right(gaps[index], size), F.left(gaps[index + 1], size)


def _build_features(
    value: Column,
    before: Column,
    after: Column,
    path: Column,
    dictionary: Sequence[str],
) -> Column:
    length = F.greatest(F.length(value), F.lit(1))

    def match_rate(pattern: str) -> Column:
        return F.regexp_count(value, F.lit(pattern)) / length

    def word_pattern(keywords: str) -> str:
        return f"(?i)(?<![a-z])(?:{keywords})(?![a-z])"

    known_words = "|".join(map(re.escape, sorted(dictionary, key=len, reverse=True)))
    features = {
        "length": length,
        "class_transitions": match_rate("[a-z]+|[A-Z]+|[0-9]+|[^a-zA-Z0-9]+"),
        "case_transitions": match_rate("[a-z](?=[A-Z])"),
        "repeats": match_rate(r"(.)(?=\1)"),
        "digits": match_rate("[0-9]"),
        "capitals": match_rate("[A-Z]"),
        "signs": match_rate("[^a-zA-Z0-9]"),
        "beyond_hex": match_rate("[g-zG-Z]"),
        "dictionary": 1
        - F.length(F.regexp_replace(value, f"(?i){known_words}", "")) / length,
        "sample_path": path.rlike(f"(?i){SAMPLE_PATH_PATTERN}"),
        "settings_path": path.rlike(f"(?i){CONFIG_PATH_PATTERN}"),
        "named_secret": before.rlike(rf"(?i)(?:{SECRET_KEYWORD_PATTERN})\W*$"),
        "named_harmless": before.rlike(rf"{word_pattern(BENIGN_KEYWORD_PATTERN)}\W*$"),
        "secret_nearby": F.concat_ws(" ", before, after).rlike(
            word_pattern(SECRET_KEYWORD_PATTERN)
        ),
        "harmless_nearby": F.concat_ws(" ", before, after).rlike(
            word_pattern(BENIGN_KEYWORD_PATTERN)
        ),
    }
    return F.array(*(feature.cast("double") for feature in features.values()))


def _compute_prefix_sums(numbers: Column, block_size: int = 256) -> Column:
    """Compute inclusive prefix sums, in blocks to limit the cost for texts with many candidates."""

    def sum_slice(values: Column, start: Column, count: Column) -> Column:
        return F.aggregate(
            F.slice(values, start + 1, count), F.lit(0), lambda acc, x: acc + x
        )

    def prefix_sum(values: Column, block_totals: Column, index: Column) -> Column:
        full_blocks_sum = sum_slice(
            block_totals, F.lit(0), (index / block_size).cast("int")
        )
        return full_blocks_sum + sum_slice(
            values, index - index % block_size, index % block_size + 1
        )

    def sum_by_blocks(values: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(values), F.lit(block_size))
        totals = F.transform(
            starts, lambda start: sum_slice(values, start, F.lit(block_size))
        )
        return let(
            totals, lambda t: F.transform(values, lambda _, i: prefix_sum(values, t, i))
        )

    return let(numbers, sum_by_blocks)
