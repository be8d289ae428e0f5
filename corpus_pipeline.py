"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output, and the table directory that holds the
classifiers' labelled training data. Its output is written to Parquet and read back.

All stages but the last preserve their input columns, including extra ones. Text is never truncated,
null text is treated as empty, other nulls pass through, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airstrata.llm import queries
from airstrata.llm.jaccard import JaccardJoin
from airstrata.operators.rows import repartition_if_needed
from airstrata.session import new_scratch_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents. Empty documents are kept; duplicates are all kept or all dropped."""
    score = queries.train_toxicity_model(spark, sf_dir).score("text")
    return repartition_if_needed(docs).filter(score < queries.DECISION_THRESHOLD)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents. Duplicates are all kept or all dropped, as are empty texts."""
    score = queries.train_quality_model(spark, sf_dir).score("text")
    return repartition_if_needed(docs).filter(score >= queries.DECISION_THRESHOLD)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID in each cluster linked by 80% Jaccard similarity of five-word shingles.

    Rows with the same ID and text are deduplicated. Texts without words are unclustered and all kept.
    """
    return JaccardJoin(docs, width=5, percent=80).deduplicated()


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials from each text and recompute `n_chars`. No rows are dropped."""
    input_df = docs.select("text", "source", F.struct("*").alias("document"))
    scanned_df = queries.train_secret_scanner(spark).scan(input_df)
    text, document = F.col("text"), F.col("document")
    document = document.withField("text", text).withField(
        "n_chars", F.length(text).cast("long")
    )
    return scanned_df.select(document.alias("document")).select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document segment: its token IDs and position in a 2,048-token sequence.

    Every row is packed, including duplicates; an empty text yields only the end-of-document token.
    """
    return queries.pack_document_segments(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, writing each output to the shared scratch folder."""
    docs = queries.read_corpus(spark, sf_dir)
    scratch_path = new_scratch_path(spark)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(
            f"{scratch_path}/{name}", compression="zstd"
        )
        docs = spark.read.parquet(f"{scratch_path}/{name}")
    return docs
