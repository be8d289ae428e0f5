"""Compare differences decoded from fingerprints with Python set differences."""

import random

from pyspark.sql import functions as F

from airstrata.llm.fingerprints import (
    compare_fingerprints,
    compare_versions,
    build_fingerprint,
    hash_paragraphs,
)
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_TEXTS, make_documents


def make_paragraphs(numbers):
    return "\n".join(f"paragraph {n}" for n in numbers)


def make_version_digests(spark, pairs):
    old, new = map(list, zip(*pairs)) if pairs else ([], [])
    docs = make_documents(spark, old, sources=new).withColumn("cells", F.lit("mine"))
    return docs.withColumns(
        {"old": hash_paragraphs("text"), "new": hash_paragraphs("source")}
    )


def test_compare_versions_recovers_exact_paragraph_diff(spark):
    rng = random.Random(3)
    pairs = [
        (make_paragraphs(range(5_000)), make_paragraphs(range(1, 5_001))),
        (LONG_TEXT, make_paragraphs(range(9))),
    ]
    pairs += [
        (make_paragraphs(rng.choices(range(n), k=n)), make_paragraphs(range(n // 2)))
        for n in range(1, 120, 3)
    ]
    pairs += [
        (None, ""),
        (None, "x"),
        *zip(EDGE_CASE_TEXTS, EDGE_CASE_TEXTS),
        (None, "x"),
    ]
    diff_df = make_version_digests(spark, pairs).select(
        "doc_id", "old", "new", compare_versions("old", "new")
    )
    results = sorted(diff_df.collect())
    for _, old, new, diff in results:
        old, new = set(old), set(new)
        assert diff.complete
        assert sorted(diff.removed) == sorted(old - new)
        assert sorted(diff.added) == sorted(new - old)
        assert diff.likeness == (len(old & new) / len(old | new) if old | new else 1)

    small_diff_cells, large_diff_cells = (diff.cells for *_, diff in results[:2])
    assert small_diff_cells == 24 and large_diff_cells > 3_000
    assert len(results) == len(pairs)


def test_compare_fingerprints_recovers_small_diffs(spark):
    pairs = [
        (" a\r\n\n\nb \na", "b\na"),
        (None, " \n"),
        (make_paragraphs(range(300)), make_paragraphs(range(2, 301))),
        (make_paragraphs(range(300)), make_paragraphs(range(100))),
    ]
    fingerprints = make_version_digests(spark, pairs).select(
        "doc_id", build_fingerprint("old"), build_fingerprint("new")
    )
    fingerprints = fingerprints.toDF("doc_id", "a", "b").withColumn(
        "found", compare_fingerprints("a", "b")
    )
    assert [
        (a == b, len(diff.removed), len(diff.added), diff.complete)
        for _, a, b, diff in sorted(fingerprints.collect())
    ] == [
        (True, 0, 0, True),
        (True, 0, 0, True),
        (False, 2, 1, True),
        (False, 0, 0, False),
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        make_version_digests(spark, []).select(build_fingerprint("old")).collect() == []
    )
