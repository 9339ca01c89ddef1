"""Test the built-in queries on the provided tables against SQL, brute force or held-out labels."""

import zlib
from collections import defaultdict
from hashlib import sha256

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from cartlode.llm import queries, queries_sql
from cartlode.llm.__main__ import main
from cartlode.llm.corpus import resolve_tokenizer_path
from tests.llm import brute_force


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.01")


def column(folder, table_name, key_col, value_col):
    table = pq.read_table(f"{folder}/{table_name}.parquet")
    return dict(zip(table[key_col].to_pylist(), table[value_col].to_pylist()))


@pytest.fixture(scope="module")
def texts(folder):
    return column(folder, "documents", "doc_id", "text")


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.near_duplicate_documents, queries_sql.NEAR_DUPLICATE_DOCUMENTS),
        (queries.benchmark_overlap, queries_sql.BENCHMARK_OVERLAP),
    ],
    ids=["near duplicates", "benchmark overlap"],
)
def test_query_matches_reference_sql(spark, folder, query, statement):
    connection = duckdb.connect()
    for name in ("documents", "benchmark"):
        connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
    expected = connection.sql(statement)
    result_df = query(spark, folder)
    assert result_df.columns == expected.columns
    assert sorted(map(tuple, result_df.collect())) == sorted(expected.fetchall())


def test_nearest_embeddings_recall_is_at_least_90_percent(spark, data_root):
    vectors = column(data_root / "sf0.1", "embeddings", "vec_id", "embedding")
    actual = queries.nearest_embeddings(spark, str(data_root / "sf0.1")).collect()
    query_ids = [n for n in vectors if n % 50 == 0]
    expected = {
        (n, vec_id)
        for n in query_ids
        for vec_id, _ in brute_force.nearest_neighbours(vectors, n, 5)
    }
    assert len(actual) == len(expected)
    assert len(expected & {(row.query_id, row.vec_id) for row in actual}) >= 0.9 * len(
        expected
    )


def test_pii_spans_include_all_regex_matches_and_each_matches_in_isolation(
    spark, folder, texts
):
    actual = queries.personal_data_spans(spark, folder).collect()
    assert len(actual) == len(texts)
    for row in actual:
        expected_spans = brute_force.find_pii_spans(texts[row.doc_id])
        kinds = [span[0] for span in expected_spans]
        serialised = ",".join("%s:%d:%d" % span for span in expected_spans)
        counts = map(kinds.count, ("email", "ip", "card", "phone"))
        assert row[:-1] == (
            row.doc_id,
            *counts,
            sha256(serialised.encode()).hexdigest(),
        )

        span_fields = (span.split(":") for span in row.spans.split(",") if span)
        actual_spans = [
            (kind, int(start), int(end)) for kind, start, end in span_fields
        ]
        assert [
            span for span in actual_spans if span in expected_spans
        ] == expected_spans
        for kind, start, end in actual_spans:
            assert (kind, 0, end - start) in brute_force.find_pii_spans(
                texts[row.doc_id][start:end]
            )


def test_page_verdict_uses_longest_matching_rule_or_reputation(spark, folder):
    urls = column(folder, "pages", "page_id", "url")
    actual = queries.page_verdicts(spark, folder).collect()
    assert len(actual) == len(urls)
    for row in actual:
        assert f"://{row.host}{row.path}" in urls[row.page_id]
        matching_rules = {
            rule.host + rule.path: rule.verdict
            for rule in queries.URL_RULES
            if row.host.endswith(f".{rule.host}") and row.path.startswith(rule.path)
        }
        assert row.rule == max(matching_rules, key=len, default=None)
        reputation_verdict = "block" if row.distrust > 1.5 * row.trust else "allow"
        assert row.verdict == matching_rules.get(row.rule, reputation_verdict)


def test_cli_writes_token_count_for_every_document(spark, folder, texts, output):
    main(["unigram_token_counts", folder, output])
    counts = dict(spark.read.parquet(f"{output}/result").collect())
    assert all(
        0 < counts[doc_id] <= len(text.encode()) + 1 for doc_id, text in texts.items()
    )


def test_packed_pieces_have_correct_checksums_and_high_utilisation(
    spark, folder, texts
):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("byte_bpe_50k.json"))
    encodings = tokenizer.encode_batch_fast(
        list(texts.values()), add_special_tokens=False
    )
    token_ids = {
        doc_id: np.array([*encoding.ids, 2], "<u4")
        for doc_id, encoding in zip(texts, encodings)
    }
    loads = defaultdict(int)
    for row in queries.packed_pieces(spark, folder).orderBy("offset").collect():
        assert row.ids_crc32 == zlib.crc32(
            token_ids[row.doc_id][row.start : row.start + row.length]
        )
        assert row.offset == loads[row.sequence_id]
        loads[row.sequence_id] += row.length
    assert (
        sum(loads.values()) == sum(map(len, token_ids.values()))
        and max(loads.values()) == 1024
    )
    assert sum(loads.values()) > 0.99 * 1024 * len(loads)


def test_toxicity_predictions_match_held_out_labels(spark, data_root, tmp_path):
    labels = pq.read_table(data_root / "sf0.1/labels.parquet")
    is_held_out = labels["doc_id"].to_numpy() % 5 == 0
    pq.write_table(labels.filter(~is_held_out), tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(data_root / "sf0.1/documents.parquet")
    predictions = dict(
        queries.toxicity_scores(spark, str(tmp_path))
        .select("doc_id", "toxic")
        .collect()
    )
    held_out = labels.filter(is_held_out).to_pylist()
    assert (
        np.mean([predictions[row["doc_id"]] for row in held_out if row["toxic"]]) > 0.85
    )
    assert (
        np.mean([predictions[row["doc_id"]] for row in held_out if not row["toxic"]])
        < 0.01
    )


def test_repeated_passage_cuts_match_brute_force(spark, data_root):
    texts = column(data_root / "sf0.001", "documents", "doc_id", "text")
    expected = []
    for doc_id, (spans, kept_bytes) in brute_force.without_repeats(
        texts.items(), 100
    ).items():
        n_bytes = len(texts[doc_id].encode())
        expected.append(
            (
                doc_id,
                n_bytes,
                n_bytes - len(kept_bytes),
                len(spans),
                sha256(kept_bytes).hexdigest(),
            )
        )
    actual = queries.repeated_passage_cuts(spark, str(data_root / "sf0.001")).collect()
    assert sorted(map(tuple, actual)) == expected


def test_quality_predictions_match_held_out_labels_without_leakage(
    spark, folder, tmp_path
):
    labels = column(folder, "labels", "doc_id", "quality")
    scored_rows = sorted(queries.quality_scores(spark, folder).collect())
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in scored_rows
    )
    held_out = {
        row.doc_id: row for row in scored_rows if row.held_out and row.doc_id in labels
    }
    assert (
        np.mean([row.predicted == labels[doc_id] for doc_id, row in held_out.items()])
        > 0.95
    )

    flipped_labels = [
        (doc_id, 1 - label if doc_id in held_out else label)
        for doc_id, label in labels.items()
    ]
    labels_df = spark.createDataFrame(flipped_labels, "doc_id long, quality int")
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    (tmp_path / "documents.parquet").symlink_to(f"{folder}/documents.parquet")
    assert sorted(queries.quality_scores(spark, str(tmp_path)).collect()) == scored_rows
