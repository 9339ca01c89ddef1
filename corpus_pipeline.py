"""Convert raw documents to packed training sequences in five `cartlode.llm` stages.

Each stage takes a Spark session, the previous stage's output and the corpus directory. All but
the last preserve their input columns. Null text is treated as empty and remains null, and empty
input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlode.llm.corpus import (
    SEQUENCE_TOKENS,
    is_toxic,
    tokenize_corpus,
    table,
    train_toxicity_chain,
)
from cartlode.llm.decontamination import drop_contaminated
from cartlode.llm.near_duplicates import SimilarityConfig, drop_near_duplicates
from cartlode.llm.packing import pack_pieces
from cartlode.llm.personal_data import PersonalDataFinder
from cartlode.plans.staging import new_staging_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier chain trained on the corpus labels."""
    scored = train_toxicity_chain(spark, sf_dir).score(
        docs.select("text", F.struct("*").alias("row"))
    )
    return scored.filter(~is_toxic()).select("row.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID in each near-duplicate cluster and deduplicate repeated rows.

    Rows with no words or no ID are not clustered and are kept.
    """
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, threshold=0.8))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or an entire shorter item."""
    return drop_contaminated(docs, table(spark, sf_dir, "benchmark"), window_words=10)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and adjust `n_chars`, if present, by the change in length."""
    finder = PersonalDataFinder.fit(docs)
    if "n_chars" not in docs.columns:
        return finder.redact(docs)
    text_length = F.zeroifnull(F.length("text"))
    redacted = finder.redact(docs.withColumn("n_chars", F.col("n_chars") - text_length))
    return redacted.withColumn("n_chars", F.col("n_chars") + text_length)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk with its token IDs and its position in a training sequence.

    `cartlode.llm.packing.assemble_sequences` combines the chunks into one row per sequence.
    """
    return pack_pieces(tokenize_corpus(docs), SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, writing each to Parquet on shared storage."""
    staging_dir = new_staging_path(spark, "corpus")
    docs = table(spark, sf_dir, "documents")
    for name, stage_fn in STAGES:
        stage_fn(spark, docs, sf_dir).write.parquet(f"{staging_dir}/{name}")
        docs = spark.read.parquet(f"{staging_dir}/{name}")
    return docs
