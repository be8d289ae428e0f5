"""Small test corpora. All prose, low-quality text and insults are synthetic."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wé".split()
INSULTS = ("nitwit", "buffoon", "dimwit", "scoundrel", "blockhead")

LONG_TEXT = " ".join(
    f"w{n * 7919 % 100_003}" + "\n" * (n % 40 == 0) for n in range(120_000)
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "Two WORDS",
    "naïve café\u00a0ÉTÉ 東京 😀👩\u200d👩\u200d👧 e\u0301 \x00 end",
    "it's  they'll\n\n\n  spaced\u3000 \u2003out\x85 , 12345. a.b,c <|endoftext|>  ",
    "z" * 30_000,
    LONG_TEXT,
]


def make_prose(rng: random.Random, num_words: int = 80) -> str:
    """Generate sentences of random pseudo-words with occasional line breaks."""
    parts = []
    for _ in range(num_words):
        parts += ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 3)))]
        parts += rng.choices((" ", ", ", ". ", ".\n"), (40, 3, 4, 1))
    return "".join(parts).strip()


def make_low_quality_text(rng: random.Random, num_words: int = 80) -> str:
    """Generate text that is all uppercase, symbol-heavy or repetitive."""
    words = make_prose(rng, num_words).split()
    uppercase = [f"{word.upper()}!!" for word in words]
    symbol_heavy = [word + 3 * rng.choice("#*$%") for word in words]
    repetitive = [word for word in words[:4] for _ in range(num_words // 4)]
    return " ".join(rng.choice((uppercase, symbol_heavy, repetitive)))


def make_toxic_text(
    rng: random.Random, insults: Iterable[str], num_words: int = 80
) -> str:
    """Generate prose with the given insults inserted at random positions."""
    parts = make_prose(rng, num_words).split(" ")
    for insult in insults:
        parts.insert(rng.randrange(len(parts)), insult)
    return " ".join(parts)


def make_labelled_texts(rng: random.Random, count: int) -> list[tuple[str, int, int]]:
    """Generate (text, quality, toxic) tuples: 20% are low quality and another 20% are toxic."""
    factories = [
        lambda num_words: (make_low_quality_text(rng, num_words + 40), 0, 0),
        lambda num_words: (
            make_toxic_text(rng, rng.choices(INSULTS, k=rng.randint(1, 3)), num_words),
            1,
            1,
        ),
        *[lambda num_words: (make_prose(rng, num_words), 1, 0)] * 3,
    ]
    return [factories[n % 5](rng.randint(12, 150)) for n in range(count)]


def make_documents(
    spark: SparkSession, texts: list, ids: list | None = None, sources=None
) -> DataFrame:
    """Build a documents DataFrame coalesced to three partitions. `ids` defaults to 0, 1, 2, ..."""
    columns = (
        range(len(texts)) if ids is None else ids,
        texts,
        [None] * len(texts),
        sources or [None] * len(texts),
        [text and len(text) or None for text in texts],
    )
    return spark.createDataFrame(
        pa.table([*map(list, columns)], schema=DOCUMENTS_SCHEMA)
    ).coalesce(3)


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Build the edge-case documents, plus a duplicate row, a conflicting ID and a null ID."""
    texts = [
        *EDGE_CASE_TEXTS,
        "Two WORDS",
        "another text under id four",
        "a text without any id",
    ]
    return make_documents(spark, texts, [*range(len(EDGE_CASE_TEXTS)), 4, 4, None])


def labels(spark: SparkSession, rows: list[tuple[str, int, int]]) -> DataFrame:
    """Build labels for `make_labelled_texts` rows, plus a duplicate, a null ID and null labels."""
    label_rows = [
        (doc_id, quality, toxic) for doc_id, (_, quality, toxic) in enumerate(rows)
    ]
    columns = zip(*label_rows, *label_rows[:1], (None, 1, 1), (len(rows), None, None))
    schema = pa.schema(
        {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
    )
    return spark.createDataFrame(pa.table(list(map(list, columns)), schema=schema))


def score_texts(spark: SparkSession, model, texts: list) -> list[float]:
    """Return the model's score for each text, in input order."""
    scored_df = make_documents(spark, texts).select("doc_id", model.score("text"))
    return [score for _, score in sorted(scored_df.collect())]
