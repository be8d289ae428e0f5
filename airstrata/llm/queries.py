"""Queries that run the corpus operators on a directory of tables with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airstrata.llm.byte_pairs import BytePairCodec
from airstrata.llm.jaccard import JaccardJoin
from airstrata.llm.packing import SequenceLimits, pack_sequences, explode_segments
from airstrata.llm.quality_network import QualityNetwork
from airstrata.llm.quality_rules import COUNT_COLUMNS, NgramRegression, apply_rules
from airstrata.llm.secret_scan import SecretScanner
from airstrata.llm.sharding import assign_shards, write_shards
from airstrata.llm.starter_findings import generate_starter_findings
from airstrata.llm.tokenizing import TOKEN_ID_DTYPE, resolve_tokenizer_path
from airstrata.llm.toxicity import ToxicityClassifier
from airstrata.operators.rows import repartition_if_needed
from airstrata.session import new_scratch_path

# Scores at or above this threshold are classified as positive.
DECISION_THRESHOLD = 0.3

NUM_SHARDS = 16
BPE_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
PACKING_TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
SEQUENCE_LIMITS = SequenceLimits(tokens=2048, segments=64, loss_tokens=2048)


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read `<data_dir>/<table>.parquet`, which may be a file or a directory."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 85% Jaccard similarity over four-word shingles."""
    return JaccardJoin(
        repartition_if_needed(read_corpus(spark, data_dir)), width=4, percent=85
    ).components()


def mixture_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write 16 shards that preserve the corpus mixture and return a manifest of their documents."""
    sharded = assign_shards(read_corpus(spark, data_dir), NUM_SHARDS)
    text = F.coalesce("text", F.lit(""))
    return write_shards(sharded, new_scratch_path(spark)).select(
        "doc_id",
        (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "source",
    )


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning digests of its token IDs and decoded bytes."""
    codec = BytePairCodec(spark, resolve_tokenizer_path(BPE_RANKS_FILE))
    documents = repartition_if_needed(read_corpus(spark, data_dir))
    return documents.select("doc_id", codec.round_trip("text").alias("tokens")).select(
        "doc_id",
        (F.length("tokens.ids") / TOKEN_ID_DTYPE.itemsize)
        .cast("long")
        .alias("n_tokens"),
        F.sha2("tokens.ids", 256).alias("ids_sha256"),
        F.sha2("tokens.decoded", 256).alias("decoded_sha256"),
        F.zeroifnull(F.try_element_at("tokens.ends", F.lit(-1))).alias("last_offset"),
    )


def pack_document_segments(documents: DataFrame) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each segment with its token IDs."""
    tokenizer_path = resolve_tokenizer_path(PACKING_TOKENIZER_FILE)
    return explode_segments(
        pack_sequences(documents, tokenizer_path, END_OF_DOCUMENT_ID, SEQUENCE_LIMITS)
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the packed location and token ID checksum of each document segment."""
    return pack_document_segments(read_corpus(spark, data_dir)).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "loss_tokens",
    )


def train_quality_model(spark: SparkSession, data_dir: str) -> QualityNetwork:
    """Train the quality network, holding out 20% of the labels."""
    labels = read_corpus(spark, data_dir, "labels").filter(~_is_quality_holdout())
    return QualityNetwork.train(read_corpus(spark, data_dir), labels)


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityClassifier:
    """Train the toxicity classifier, holding out 25% of the labels."""
    labels = read_corpus(spark, data_dir, "labels").filter(~_is_toxicity_holdout())
    return ToxicityClassifier.train(read_corpus(spark, data_dir), labels)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, with a holdout flag."""
    score = train_quality_model(spark, data_dir).score("text")
    return _score_documents(read_corpus(spark, data_dir), score, _is_quality_holdout())


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being toxic, with a holdout flag."""
    score = train_toxicity_model(spark, data_dir).score("text")
    return _score_documents(read_corpus(spark, data_dir), score, _is_toxicity_holdout())


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the quality rules."""
    documents = read_corpus(spark, data_dir)
    model = NgramRegression.train(documents, read_corpus(spark, data_dir, "labels"))
    scored = apply_rules(repartition_if_needed(documents), model)
    return scored.select("doc_id", *COUNT_COLUMNS, "base_failed", "kept", "probability")


def train_secret_scanner(spark: SparkSession) -> SecretScanner:
    """Train the secret scanner on the starter findings, since the corpus has no secret labels."""
    return SecretScanner.train(generate_starter_findings(spark))


def redacted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's redacted text and the original locations of its secrets."""
    scanned = train_secret_scanner(spark).scan(read_corpus(spark, data_dir))
    return scanned.select("doc_id", "n_candidates", "secrets", "text")


def _score_documents(
    documents: DataFrame, score: Column, held_out: Column
) -> DataFrame:
    scored = repartition_if_needed(documents).select(
        "doc_id", held_out.alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= DECISION_THRESHOLD).cast("int")
    )


def _is_quality_holdout() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def _is_toxicity_holdout() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2
