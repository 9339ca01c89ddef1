"""Readers and default settings for a corpus with one `<name>.parquet` file or folder per table."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlode.llm.frames import use_small_batches
from cartlode.llm.pieces import tokenize_into_pieces
from cartlode.llm.toxicity import ClassifierChain

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2
TOXICITY_THRESHOLD = 0.5


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table: `documents`, `labels`, `benchmark`, `embeddings` or `pages`.

    Also configures the session's Arrow batch size for wide rows (see `use_small_batches`).
    """
    use_small_batches(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of `filename` in `tokenizer_dir`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def tokenize_corpus(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents into byte-level BPE ids, in pieces that fit a training sequence."""
    tokenizer_path = resolve_tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    return tokenize_into_pieces(
        documents, tokenizer_path, SEQUENCE_TOKENS, END_OF_DOCUMENT
    )


def train_toxicity_chain(spark: SparkSession, data_dir: str) -> ClassifierChain:
    """Train a classifier chain on the `labels` table: `spam` (quality 0), then `toxic`."""
    labels = table(spark, data_dir, "labels").withColumn("spam", 1 - F.col("quality"))
    return ClassifierChain.fit(
        table(spark, data_dir, "documents"), labels, ["spam", "toxic"]
    )


def is_toxic() -> Column:
    """Return the rejection predicate for documents scored by the `train_toxicity_chain` model."""
    return F.col("toxicity.toxic") >= TOXICITY_THRESHOLD
