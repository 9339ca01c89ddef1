"""Read text files and line tables into a common schema: `line_id`, `line_text`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartlode.plans.lookup import join_lookup
from cartlode.plans.ranking import with_exclusive_cumsum
from cartlode.plans.staging import stage

LineSource = DataFrame | str

LINE_COLUMNS = "line_id bigint, line_text string"

_SPLIT = "_split"


def read_lines(
    spark: SparkSession, source: LineSource, numbered: bool = True
) -> DataFrame:
    """Read lines from a DataFrame, a `.parquet` path, or a UTF-8 text file or directory.

    Text lines are numbered from 1 across files in filename order, which requires staging a copy
    in shared storage. If order does not matter, pass `numbered=False` for arbitrary unique ids.
    """
    lines = scan_lines(spark, source)
    if _SPLIT not in lines.columns:
        return lines
    return assign_line_numbers(stage(lines)) if numbered else lines.drop(_SPLIT)


def scan_lines(spark: SparkSession, source: LineSource) -> DataFrame:
    """Read lines with unique ids. Text input includes split metadata for `assign_line_numbers`."""
    if isinstance(source, str) and source.rstrip("/").endswith(".parquet"):
        source = spark.read.parquet(source)
    if isinstance(source, DataFrame):
        return require_columns(source, LINE_COLUMNS).select("line_id", "line_text")
    return spark.read.text(source).select(
        F.monotonically_increasing_id().alias("line_id"),
        F.make_valid_utf8("value").alias("line_text"),
        F.struct("_metadata.file_path", "_metadata.file_block_start").alias(_SPLIT),
    )


def assign_line_numbers(df: DataFrame) -> DataFrame:
    """Replace `line_id` with the line number. `df` must be staged and cover every scanned line.

    Ids are consecutive within a file split, so a per-split offset gives a global order. A job can
    therefore stage and number just its result columns without copying the source text.
    """
    if _SPLIT not in df.columns:
        return df
    first_id = F.min("line_id")
    n_lines = F.max("line_id") - F.min("line_id") + 1
    splits = df.groupBy(_SPLIT).agg(n_lines.alias("freq"), first_id.alias("first"))
    offset = (F.col("before") + 1 - F.col("first")).alias("_shift")
    offsets = stage(
        with_exclusive_cumsum(splits, [_SPLIT], "freq", "before").select("*", offset)
    )
    joined = join_lookup(
        df, offsets.select(_SPLIT, "_shift"), [_SPLIT], key_counts=offsets
    )
    return joined.withColumn("line_id", F.expr("line_id + _shift")).drop(
        _SPLIT, "_shift"
    )


def spread(lines: DataFrame, min_partitions: int | None) -> DataFrame:
    """Repartition to `min_partitions` if the input has fewer partitions, e.g. one gzip file."""
    if min_partitions and lines.rdd.getNumPartitions() < min_partitions:
        return lines.repartition(min_partitions, "line_id")
    return lines


def require_columns(df: DataFrame, schema_ddl: str) -> DataFrame:
    """Return `df` if it has the columns and types in `schema_ddl`; otherwise raise ValueError."""
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{field.name} must be {field.dataType.simpleString()}"
        f" but is {actual_types.get(field.name, 'missing')}"
        for field in StructType.fromDDL(schema_ddl)
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise ValueError("unexpected input: " + "; ".join(mismatches))
    return df
