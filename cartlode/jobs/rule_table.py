"""A persisted table of manually curated rules into which mined rules are merged."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlode.plans.staging import stage
from cartlode.sources.lines import LineSource
from cartlode.sources.pattern_files import read_rules
from cartlode.sources.results import ResultFolder
from cartlode.sources.tables import KeyedTable

_SCHEMA = "antecedent array<string>, consequent string, listed_score double, mined_score double"
_KEY_COLUMNS = ["antecedent", "consequent"]


class RuleTable:
    """Stores rule-file scores and mined scores, keyed by `antecedent` and `consequent`.

    Each source has its own column, so either can be refreshed without overwriting the other.
    Updates are idempotent: reloading the same rules writes nothing.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._folder = ResultFolder(path)
        self._table = KeyedTable(
            spark, self._folder.path("rules"), _SCHEMA, _KEY_COLUMNS
        )

    def load(self, rule_lines: LineSource) -> None:
        """Load `listed_score` from a rule file, keeping the first occurrence of each rule.

        Malformed lines are written to the `malformed_rules` table.
        """
        rule_file = read_rules(self._spark, rule_lines)
        self._folder.write_table("malformed_rules", rule_file.malformed)
        first_score = F.min_by("score", "rule_line_id").alias("score")
        self._replace(
            "listed_score", rule_file.rules.groupBy(_KEY_COLUMNS).agg(first_score)
        )

    def merge(self, mined_rules: DataFrame) -> DataFrame:
        """Upsert scored rules, replacing all previously mined scores, and return `rules()`."""
        self._replace("mined_score", mined_rules.select(*_KEY_COLUMNS, "score"))
        return self.rules()

    def rules(self) -> DataFrame:
        """Return every rule with its rule-file `old_score`, effective `score` and `status`."""
        listed_score = F.col("listed_score")
        mined_score = F.col("mined_score")
        status = F.when(listed_score.isNull(), "inserted").when(
            mined_score.isNull(), "kept"
        )
        return self._table.read().select(
            *_KEY_COLUMNS,
            listed_score.alias("old_score"),
            F.coalesce(mined_score, listed_score).alias("score"),
            status.otherwise("updated").alias("status"),
        )

    def _replace(self, score_col: str, new_scores: DataFrame) -> None:
        """Overwrite `score_col` with `new_scores`, deleting rules left with neither score."""
        joined = self._table.read().join(new_scores, _KEY_COLUMNS, "full")
        changed = joined.filter(~F.col("score").eqNullSafe(F.col(score_col)))
        changed = stage(changed.withColumn(score_col, F.col("score")))
        if not changed.isEmpty():
            upserts = changed.dropna(how="all", subset=["listed_score", "mined_score"])
            self._table.merge(self._table.next_batch(), upserts, replacing=changed)
