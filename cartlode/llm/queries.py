"""Queries that apply each operator to a full corpus table and return a compact per-row report."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlode.llm.corpus import (
    SEQUENCE_TOKENS,
    is_toxic,
    tokenize_corpus,
    table,
    resolve_tokenizer_path,
    train_toxicity_chain,
)
from cartlode.llm.decontamination import find_contamination
from cartlode.llm.near_duplicates import SimilarityConfig, find_near_duplicate_groups
from cartlode.llm.neighbours import MultiIndex
from cartlode.llm.packing import pack_pieces
from cartlode.llm.personal_data import PersonalDataFinder
from cartlode.llm.quality import QualityRanker, flag_by_quantile
from cartlode.llm.repeated_passages import remove_repeated_passages
from cartlode.llm.token_counts import with_token_counts
from cartlode.llm.url_filter import ALLOW, BLOCK, Rule, filter_urls
from cartlode.plans.staging import stage

URL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours, excluding itself, of each vector with `vec_id` % 50 = 0."""
    embeddings = table(spark, data_dir, "embeddings")
    index = MultiIndex.build(embeddings).tuned(k=5)
    return index.search(embeddings.filter(F.col("vec_id") % 50 == 0), k=5)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII per document: counts and a digest of the `certain` spans, plus all spans."""
    documents = table(spark, data_dir, "documents")
    pii_df = PersonalDataFinder.fit(documents).find(documents)
    certain_spans = F.filter("personal_spans", lambda span: span["certain"])

    def count_certain(kind: str) -> Column:
        return F.size(F.filter(certain_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    def format_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(parts, ",")

    return pii_df.select(
        "doc_id",
        *(
            count_certain(kind).alias(f"n_{kind}")
            for kind in ("email", "ip", "card", "phone")
        ),
        F.sha2(format_spans(certain_spans), 256).alias("base_sha256"),
        format_spans(F.col("personal_spans")).alias("spans"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates, linking pairs with Jaccard similarity >= 0.85 on 3-word shingles."""
    config = SimilarityConfig(shingle_words=3, threshold=0.85)
    return find_near_duplicate_groups(table(spark, data_dir, "documents"), config)


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using `URL_RULES`, falling back to host reputation."""
    verdicts_df = filter_urls(table(spark, data_dir, "pages"), URL_RULES)
    return verdicts_df.select(
        "page_id", "host", "path", "rule", "verdict", "trust", "distrust"
    )


def unigram_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's tokens using its best-scoring segmentation over a 32k vocabulary."""
    model_path = resolve_tokenizer_path("piece_bpe_32k.model", tokenizer_dir)
    counts_df = with_token_counts(table(spark, data_dir, "documents"), model_path)
    return counts_df.select("doc_id", "n_tokens")


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the packed training sequences, with a checksum."""
    pieces = tokenize_corpus(table(spark, data_dir, "documents"), tokenizer_dir)
    metadata_df = pieces.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids")
    return pack_pieces(metadata_df, SEQUENCE_TOKENS)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, `toxic` rejection flag and spam probability."""
    scored_df = train_toxicity_chain(spark, data_dir).score(
        table(spark, data_dir, "documents")
    )
    return scored_df.select(
        "doc_id",
        F.col("toxicity.toxic").alias("score"),
        is_toxic().alias("toxic"),
        F.col("toxicity.spam").alias("spam_score"),
    )


def repeated_passage_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what deduplicating substrings of 100 bytes or more removes from each document."""
    deduped_df = remove_repeated_passages(
        table(spark, data_dir, "documents"), min_bytes=100
    )
    zero = F.lit(0).cast("long")
    n_removed = F.aggregate(
        "removed_spans", zero, lambda acc, s: acc + s["end"] - s["start"]
    )
    return deduped_df.select(
        "doc_id",
        (F.octet_length("kept_bytes") + n_removed).alias("n_bytes"),
        n_removed.alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document match benchmark 10-grams, and the items matched."""
    overlap_df = find_contamination(
        table(spark, data_dir, "documents"),
        table(spark, data_dir, "benchmark"),
        window_words=10,
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return overlap_df.select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality, holding out 20% from training. `kept` is false for the bottom 10%.

    Rows with a null id are also scored, and their `held_out` is null.
    """
    documents = table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    ranker = QualityRanker.fit(
        documents, table(spark, data_dir, "labels").filter(~held_out)
    )
    scored_df = stage(ranker.score(documents).select("doc_id", "strength", "score"))
    return flag_by_quantile(scored_df, drop_share=0.1).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"),
        "strength",
        "kept",
    )
