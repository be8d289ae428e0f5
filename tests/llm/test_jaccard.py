"""Check the Jaccard similarity join against a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from airstrata.llm.jaccard import JaccardJoin
from tests.compare import assert_same_rows, find_connected_components
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    make_documents,
    make_edge_case_documents,
    make_prose,
)


def shingles(text, width):
    words = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
    return {
        tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))
    } - {()}


def apply_random_edits(rng, text, num_edits):
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = rng.choice(("", "new", "two more"))
    return " ".join(words)


@pytest.fixture(scope="module")
def texts():
    """Return near-duplicates, chained edits, texts sharing a passage, and pairs at the threshold."""
    rng = random.Random(1)
    original = make_prose(rng, 120)
    passage = make_prose(rng, 50)
    chain = [make_prose(rng, 100)]
    for _ in range(14):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    numbered_words = [f"n{n}" for n in range(24)]
    samples = [
        *(apply_random_edits(rng, original, rng.randint(0, 4)) for _ in range(60)),
        *chain,
        *(f"{passage} {make_prose(rng, rng.randint(1, 14))}" for _ in range(25)),
        *(make_prose(rng) for _ in range(20)),
        *(
            " ".join(words)
            for words in (numbered_words, numbered_words[:20], numbered_words[5:])
        ),
        *EDGE_CASE_TEXTS,
        "two  words",
        "NAÏVE",
        "naïve",
        f"A different beginning. {LONG_TEXT}",
    ]
    rng.shuffle(samples)
    return samples


def test_links_members_and_components_match_brute_force(spark, texts):
    sets = [shingles(text, 5) for text in texts]
    set_ids = [
        sets.index(shingle_set) if shingle_set else n
        for n, shingle_set in enumerate(sets)
    ]
    pairs = combinations(sorted({n for n in set_ids if sets[n]}), 2)
    overlaps = [(a, b, len(sets[a] & sets[b])) for a, b in pairs]
    candidates = [(a, b, n, len(sets[a]) + len(sets[b]) - n) for a, b, n in overlaps]
    links = [link for link in candidates if 100 * link[2] >= 80 * link[3]]
    component_by_set_id = find_connected_components([link[:2] for link in links])
    component_ids = [component_by_set_id.get(set_id, set_id) for set_id in set_ids]
    assert (16, 20) in {link[2:] for link in links}

    join = JaccardJoin(make_documents(spark, texts), block_size=7)
    sizes = list(map(len, sets))
    assert_same_rows(join.links(), links)
    assert_same_rows(join.members(), list(zip(range(len(texts)), sizes, set_ids)))
    assert_same_rows(
        join.components(), list(zip(range(len(texts)), sizes, component_ids))
    )


def test_deduplication_keeps_one_document_per_component_and_all_columns(spark):
    duplicates = make_documents(
        spark, ["A text without any ID", "two words", "X"], [50, 51, -1]
    )
    conflicting_columns = dict.fromkeys(
        ("key", "size", "set_id", "document", "label"), F.lit("mine")
    )
    docs = (
        make_edge_case_documents(spark)
        .union(duplicates)
        .withColumns(conflicting_columns)
    )
    deduplicated_df = JaccardJoin(docs).deduplicated()
    assert deduplicated_df.columns == docs.columns
    expected_ids = [-1, 0, 1, 2, 4, 4, 5, 6, 7, 8, 50]
    assert_same_rows(
        deduplicated_df.select("doc_id", "key"), [(n, "mine") for n in expected_ids]
    )


def test_empty_input_returns_no_rows_and_invalid_threshold_raises(spark):
    assert JaccardJoin(make_documents(spark, [])).components().collect() == []
    with pytest.raises(ValueError, match="percent"):
        JaccardJoin(make_documents(spark, []), percent=0)
