"""End-to-end tests for the file-based jobs, using a dataset small enough to verify by hand."""

import re
from datetime import date, datetime
from pathlib import Path

import pytest

from cartlode import (
    MinSupport,
    baskets_from_text,
    cli,
    frequent_itemsets,
    mine_and_recommend,
)
from cartlode.jobs import mining, preparation, recommendation, rules
from cartlode.queries.catalog import QUERIES
from cartlode.sources.pattern_files import read_itemsets, read_rules, read_supports
from tests import brute_force
from tests.helpers import line_table, collect_as_dict, rows, table, read_text_lines

# Sixteen baskets, as a mapping from each distinct line to its number of occurrences.
BASKET_LINE_COUNTS = {
    "200 174 300 50 110": 3,
    "111 801 200 300": 3,
    "110 300 101 200": 3,
    "200 300 111 800": 2,
    "100 300 111 800": 1,
    "211 801 200 300": 1,
    "110 310 101 200": 1,
    "210 174 300 50 110": 1,
    "201 330 111 800": 1,
}
BASKET_LINES = [
    line for line, count in BASKET_LINE_COUNTS.items() for _ in range(count)
]
BASKETS = [line.split() for line in BASKET_LINES]
ITEMSET_COUNTS = brute_force.itemsets(BASKETS, 4)
# Expected recommendation for each of five user baskets at a minimum support of 0.25.
EXPECTED_RECOMMENDATIONS = {
    "200 174": "50",
    "110 310": "101",
    "111 801": "800",
    "98 78": "0",
    "200 114": "101",
}


@pytest.fixture
def files(spark, tmp_path):
    """Write a directory of two basket files and a user basket file, and return both paths."""
    (tmp_path / "sales").mkdir()
    (tmp_path / "sales" / "1.txt").write_text("\n".join(BASKET_LINES[:9]))
    (tmp_path / "sales" / "2.txt").write_text("\n\n".join(BASKET_LINES[9:]))
    (tmp_path / "users.txt").write_text("\n".join(EXPECTED_RECOMMENDATIONS))
    return str(tmp_path / "sales"), str(tmp_path / "users.txt")


def test_recommend_job_writes_four_outputs_that_round_trip(spark, files, output):
    cli.main(["recommend", *files, output, "--min-support", "0.25"])

    assert len(ITEMSET_COUNTS) == 33
    assert sorted(read_text_lines(output, "itemsets")) == sorted(
        map(" ".join, ITEMSET_COUNTS)
    )
    assert "110 200 300 : 6" in read_text_lines(output, "supports")
    assert (
        collect_as_dict(read_supports(spark, f"{output}/supports"), "items", "freq")
        == ITEMSET_COUNTS
    )
    assert read_text_lines(output, "rules")[0] == "110 174 300 ---> 50 conf: 1.0"
    ranked_rules = brute_force.rank_rules(brute_force.rules(ITEMSET_COUNTS))
    assert sorted(rows(read_rules(spark, f"{output}/rules").rules)) == [
        (rank, *rule[:3]) for rank, rule in enumerate(ranked_rules, 1)
    ]
    assert read_text_lines(output, "recommendations") == list(
        EXPECTED_RECOMMENDATIONS.values()
    )

    cli.main(["apply-rules", f"{output}/rules", files[1], f"{output}/again"])
    assert read_text_lines(f"{output}/again", "recommendations") == list(
        EXPECTED_RECOMMENDATIONS.values()
    )


def test_rerun_overwrites_output_and_resume_skips_mining(
    spark, files, output, monkeypatch
):
    mine_and_recommend(spark, *files, output, 0.092, resume=True)
    assert len(read_text_lines(output, "supports")) == 111
    mining.mine_itemsets(spark, files[0], output, 0.25)

    monkeypatch.delattr(recommendation, "mine_itemsets")
    mine_and_recommend(spark, *files, output, resume=True)
    assert [len(read_text_lines(output, name)) for name in ("supports", "rules")] == [
        33,
        58,
    ]
    assert read_text_lines(output, "recommendations") == list(
        EXPECTED_RECOMMENDATIONS.values()
    )


def test_recommendations_preserve_line_order_across_part_files(
    spark, output, many_partitions
):
    users_df = line_table(spark, [str(i % 7) if i % 5 else "" for i in range(200)])
    rule_lines_df = line_table(
        spark, [f"{item} ---> next{item} conf: 1" for item in range(7)] + ["broken"]
    )
    recommendation.recommend_from_rule_file(
        spark, rule_lines_df, users_df.repartition(3), output
    )
    assert read_text_lines(output, "recommendations") == [
        f"next{i % 7}" for i in range(200) if i % 5
    ]
    assert len(list(Path(output, "recommendations").glob("part-*"))) > 1
    assert rows(spark.read.parquet(f"{output}/malformed_rules")) == [
        (8, "broken", "no arrow")
    ]


def test_rounding_min_support_up_yields_fewer_itemsets(spark, output):
    assert (
        mining.mine_itemsets(
            spark, line_table(spark, BASKET_LINES), output, 0.4
        ).count()
        == 9
    )
    rules.mine_confidence_rules(
        spark, line_table(spark, BASKET_LINES), output, 0.4, min_confidence=0.9
    )
    supports = read_text_lines(output, "supports")
    assert len(supports) == 7 and "[200,300],12" in supports
    assert read_text_lines(output, "rules") == [f"200-->300-->{12 / 13}"]


def test_mines_itemsets_from_in_memory_text(spark):
    baskets_df = baskets_from_text(spark, "1,2\n1,3\n# a comment\n1, 2, 3\n\n4\n")
    assert collect_as_dict(frequent_itemsets(baskets_df, 0.5), "items", "freq") == {
        ("1",): 3,
        ("2",): 2,
        ("3",): 2,
        ("1", "2"): 2,
        ("1", "3"): 2,
    }


def test_item_names_with_spaces_round_trip_through_itemset_file(spark, output):
    mining.mine_itemsets(
        spark, line_table(spark, ["rye bread;tea"]), output, 1, separator=";"
    )
    itemsets_df = read_itemsets(spark, f"{output}/itemsets", ";")
    assert set(rows(itemsets_df, "items")) == set(
        zip(brute_force.subsets(["rye bread", "tea"]))
    )


@pytest.mark.parametrize(
    "option", [["--separator", ","], ["--separator-pattern", "[,;]"]]
)
def test_item_names_with_spaces_are_preserved_in_every_stage(spark, tmp_path, option):
    def to_named_lines(lines):
        return [",".join(f"no. {item} tea" for item in line.split()) for line in lines]

    def run_cli(command, *paths):
        extra_args = ["--min-support", "0.25"] if command == "mine" else []
        cli.main(
            [command, *(str(tmp_path / path) for path in paths), *option, *extra_args]
        )

    (tmp_path / "sales").write_text("\n".join(to_named_lines(BASKET_LINES)))
    (tmp_path / "users").write_text("\n".join(to_named_lines(EXPECTED_RECOMMENDATIONS)))
    run_cli("mine", "sales", "a")
    run_cli("count-saved", "a/itemsets", "sales", "b")
    run_cli("rules-from-saved", "a/itemsets", "sales", "c")
    run_cli("apply-rules", "c/rules", "users", "d")

    supports = collect_as_dict(
        read_supports(spark, str(tmp_path / "b/supports"), ","), "items", "freq"
    )
    assert supports == {
        tuple(to_named_lines(items)): freq for items, freq in ITEMSET_COUNTS.items()
    }
    expected = [
        item if item == "0" else f"no. {item} tea"
        for item in EXPECTED_RECOMMENDATIONS.values()
    ]
    assert read_text_lines(tmp_path / "d", "recommendations") == expected


def test_writing_item_containing_separator_or_arrow_raises(spark, output):
    lines_df = line_table(spark, ["rye bread/tea"])
    with pytest.raises(
        Exception, match="cannot be written with the separator ' '.*rye bread"
    ):
        mining.mine_itemsets(spark, lines_df, output, 1, re.compile("/"))
    with pytest.raises(Exception, match="holds the arrow"):
        rules.mine_rules(spark, line_table(spark, ["a ---> b,tea"]), output, 1, ",")


def test_read_options_apply_to_sales_and_user_inputs(spark, files, output):
    options = ["--readings", "2", "--min-partitions", "3", "--cache"]
    cli.main(["recommend", *files, output, "--min-support", "0.25", *options])
    assert "110 200 300 : 12" in read_text_lines(output, "supports")
    assert (
        read_text_lines(output, "recommendations")
        == list(EXPECTED_RECOMMENDATIONS.values()) * 2
    )

    cli.main(["apply-rules", f"{output}/rules", files[1], f"{output}/again", *options])
    assert (
        read_text_lines(f"{output}/again", "recommendations")
        == list(EXPECTED_RECOMMENDATIONS.values()) * 2
    )

    cli.main(
        ["confidence-rules", files[1], output, "--min-support", "0.4", *options[2:4]]
    )
    assert read_text_lines(output, "supports") == ["[200],2"]


def test_recommendations_preserve_line_numbers_across_files_and_blank_lines(
    spark, files, output
):
    rule_lines_df = line_table(spark, ["200 ---> x conf: 1"])
    recommendations_df = recommendation.recommend_from_rule_file(
        spark, rule_lines_df, files[0], output
    )
    line_numbers = [*range(1, 10), *range(10, 24, 2)]
    assert collect_as_dict(recommendations_df, "output_line", "basket_id") == dict(
        enumerate(line_numbers, 1)
    )


def test_report_lists_itemsets_by_ascending_size(spark, tmp_path, output):
    (tmp_path / "names.txt").write_text(
        "# x,y\ntea, rye bread\nrye bread,tea,お茶\nお茶\n", "utf-8"
    )
    cli.main(["report", str(tmp_path / "names.txt"), output, "--min-support", "0.6"])
    assert read_text_lines(output, "report") == [
        "[1] {rye bread}, {tea}, {お茶}",
        "[2] {rye bread, tea}",
    ]
    assert read_text_lines(output, "total") == ["Found 4 itemsets"]


def test_saved_itemsets_are_counted_when_singletons_are_missing(
    files, tmp_path, output
):
    (tmp_path / "saved.txt").write_text("300 200\n98 200\n200 300 200\n")
    cli.main(["count-saved", str(tmp_path / "saved.txt"), files[0], output])
    assert read_text_lines(output, "supports") == [
        "200 300 : 12",
        "200 98 : 0",
        "200 300 : 12",
    ]

    cli.main(["rules-from-saved", str(tmp_path / "saved.txt"), files[0], output])
    assert sorted(read_text_lines(output, "supports")) == ["200 300 : 12", "200 98 : 0"]
    assert read_text_lines(output, "rules") == [
        f"300 ---> 200 conf: {12 / 13}",
        f"200 ---> 300 conf: {12 / 14}",
        "98 ---> 200 conf: 0.0",
    ]


def test_levelwise_mining_resumes_from_first_incomplete_size(spark, output):
    lines_df = line_table(spark, BASKET_LINES)
    mining.mine_size_by_size(spark, lines_df, output, 0.25, max_size=2)
    size_1_files = set(Path(output, "size_1").iterdir())
    Path(output, "size_2", "_SUCCESS").unlink()

    resumed_df = mining.mine_size_by_size(spark, lines_df, output, 0.25, max_size=9)
    assert collect_as_dict(resumed_df, "items", "freq") == ITEMSET_COUNTS
    assert set(Path(output, "size_1").iterdir()) == size_1_files
    higher_support_df = mining.mine_size_by_size(
        spark, lines_df, output, MinSupport(0.5), max_size=9
    )
    assert collect_as_dict(higher_support_df, "items", "freq") == brute_force.itemsets(
        BASKETS, 8
    )
    assert spark.read.parquet(f"{output}/size_4").isEmpty()


def test_ingestion_is_idempotent(spark, output):
    sold_at = datetime(2025, 1, 6, 23, 59)
    lines_df = table(
        spark,
        "line_id bigint, line_text string, store_id bigint, sold_at timestamp_ntz",
        [
            (1, "b a", 7, sold_at),
            (2, "a", None, None),
            (3, " ", 7, sold_at),
            (4, None, 7, None),
        ],
    )
    for _ in range(2):
        preparation.ingest_lines(lines_df, output)
    baskets_df, skipped_df = (
        spark.read.parquet(f"{output}/{name}") for name in ("baskets", "skipped_lines")
    )
    assert collect_as_dict(baskets_df, "basket_id", "sale_date") == {
        1: date(2025, 1, 6),
        2: None,
    }
    assert collect_as_dict(skipped_df, "line_id", "reason") == {
        3: "blank",
        4: "unreadable",
    }
    with pytest.raises(ValueError, match="sold_at"):
        preparation.ingest_lines(lines_df.drop("sold_at"), output)


def test_item_names_are_encoded_by_descending_frequency(spark, output, either_plan):
    lines = ["rye bread,tea", "# skipped", ",", "tea", ",".join("abcdefgh")]
    preparation.encode_names(spark, line_table(spark, lines), output)
    dictionary = collect_as_dict(
        spark.read.parquet(f"{output}/dictionary"), "code", "item"
    )
    assert dictionary == dict(enumerate(["tea", *"abcdefgh", "rye bread"], 1))
    assert read_text_lines(output, "baskets") == ["1 10", "1", "2 3 4 5 6 7 8 9"]


def test_cli_lists_and_runs_queries(spark, data_root, output, capsys):
    cli.main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )

    cli.main(["query", "baskets_from_scans", str(data_root / "sf0.001"), output])
    result = rows(spark.read.parquet(f"{output}/result"), "itemset")
    assert result and sorted(zip(read_text_lines(output, "baskets"))) == sorted(result)


def test_readme_example_returns_expected_recommendations(spark):
    readme = (Path(__file__).parents[1] / "README.md").read_text("utf-8")
    namespace = {}
    exec(readme.split("```python")[1].split("```")[0], namespace)
    assert collect_as_dict(namespace["answers"], "basket_id", "item") == {
        1: "bread",
        2: "0",
    }
