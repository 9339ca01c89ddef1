"""Tests for the corpus pipeline on known cases. The toxic terms and email address are synthetic."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from cartlode.llm.corpus import resolve_tokenizer_path
from cartlode.llm.pieces import TOKEN_ID_DTYPE
from tests.llm.samples import (
    collect_and_check_passthrough,
    documents,
    replace_random_words,
    random_text,
)

BENCHMARK_ITEM = random_text(999, 20)
CLEAN_DOCS = {n: random_text(n, 150) for n in range(100)} | {
    100: None,
    101: "",
    102: random_text(102, 20_000),
}
TOXIC_DOCS = {n: f"{random_text(n, 50)} grumblot snarf" for n in range(200, 230)}
DUPLICATE_DOCS = {300: CLEAN_DOCS[1], 301: replace_random_words(CLEAN_DOCS[2], 1, 1)}
CONTAMINATED_DOCS = {400: f"{random_text(400, 50)} {BENCHMARK_ITEM}"}
# Survives deduplication because the toxicity filter drops its lower-ID near-duplicate first.
NON_TOXIC_VARIANT_DOCS = {500: random_text(200, 50)}
PII_DOCS = {600: "write to someone@example.org"}
TEXTS = (
    CLEAN_DOCS
    | TOXIC_DOCS
    | DUPLICATE_DOCS
    | CONTAMINATED_DOCS
    | NON_TOXIC_VARIANT_DOCS
    | PII_DOCS
)
ROWS = [*TEXTS.items(), (3, CLEAN_DOCS[3]), (None, "no id")]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("corpus")
    labels = [(n, 1, int(n in TOXIC_DOCS)) for n in [*range(80), *range(200, 225)]]
    tables = {
        "documents": documents(spark, ROWS).withColumn(
            "n_chars", F.length("text").cast("long")
        ),
        "labels": spark.createDataFrame(labels, "doc_id long, quality int, toxic int"),
        "benchmark": spark.createDataFrame(
            [(1, BENCHMARK_ITEM)], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_each_stage_drops_expected_rows_and_preserves_schema(spark, folder, tmp_path):
    docs_df = spark.read.parquet(f"{folder}/documents.parquet")
    remaining_ids = {doc_id for doc_id, _ in ROWS}
    for (name, stage), dropped_docs in zip(
        corpus_pipeline.STAGES, (TOXIC_DOCS, DUPLICATE_DOCS, CONTAMINATED_DOCS, {})
    ):
        result_df = stage(spark, docs_df, folder)
        assert result_df.dtypes == docs_df.dtypes
        result_df.write.parquet(str(tmp_path / name))
        docs_df, remaining_ids = spark.read.parquet(
            str(tmp_path / name)
        ), remaining_ids - set(dropped_docs)
        assert {
            row.doc_id for row in collect_and_check_passthrough(docs_df)
        } == remaining_ids
    assert docs_df.filter(~F.length("text").eqNullSafe(F.col("n_chars"))).isEmpty()


def test_packed_tokens_decode_to_cleaned_corpus(spark, folder):
    tokens_by_doc = defaultdict(list)
    for row in corpus_pipeline.run(spark, folder).orderBy("piece").collect():
        tokens_by_doc[row.doc_id] += np.frombuffer(
            row.token_ids, TOKEN_ID_DTYPE
        ).tolist()
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("byte_bpe_50k.json"))
    texts = {
        doc_id: tokenizer.decode(tokens[:-1])
        for doc_id, tokens in tokens_by_doc.items()
    }
    assert texts == CLEAN_DOCS | NON_TOXIC_VARIANT_DOCS | {
        100: "",
        600: "write to <EMAIL>",
        None: "no id",
    }


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_handles_empty_input(spark, folder, name):
    assert (
        dict(corpus_pipeline.STAGES)[name](
            spark, documents(spark, []), folder
        ).collect()
        == []
    )
