"""Helpers for building small DataFrames and collecting results as plain Python values."""

import uuid
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cartlode.sources.dataset import TABLE_COLUMNS
from cartlode.sources.lines import LINE_COLUMNS


def arrow_table(schema_ddl, data):
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in data], schema)


def table(spark, schema_ddl, data):
    return spark.createDataFrame(
        arrow_table(schema_ddl, data), StructType.fromDDL(schema_ddl)
    )


def line_table(spark, lines):
    """Create a DataFrame of lines with sequential IDs starting at 1."""
    return table(spark, LINE_COLUMNS, enumerate(lines, 1))


def rule_table(spark, rules):
    schema_ddl = (
        "antecedent array<string>, consequent string, score double, confidence double"
    )
    return table(spark, schema_ddl, rules)


def unreadable(df):
    """Wrap `df` so that reading its rows raises an error."""
    return df.where(F.raise_error("this table must not be read").cast("boolean"))


def rows(df, *columns):
    """Collect rows in order, converting lists to tuples."""
    selected_df = df.select(*columns) if columns else df
    return [
        tuple(tuple(value) if isinstance(value, list) else value for value in row)
        for row in selected_df.collect()
    ]


def collect_as_dict(df, key_cols, value_cols):
    """Collect `df` as a dict. `key_cols` and `value_cols` are space-separated column names."""
    n_keys = len(key_cols.split())
    records = rows(df, *key_cols.split(), *value_cols.split())
    entries = {
        _unwrap_single(row[:n_keys]): _unwrap_single(row[n_keys:]) for row in records
    }
    assert len(entries) == len(records), f"{key_cols} is not unique"
    return entries


def read_text_lines(folder, name):
    """Read the lines of a text output, concatenating its part files in name order."""
    parts = sorted(Path(folder, name).glob("part-*"))
    return "".join(part.read_text("utf-8") for part in parts).split("\n")[:-1]


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def measure_shuffle_bytes(spark, action):
    """Return the total shuffle bytes written by the jobs that `action()` triggers."""
    sc, tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        action()
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    stage_ids = {sid for job in jobs for sid in job.stageIds}
    known_ids = filter(sc.statusTracker().getStageInfo, stage_ids)
    return sum(
        jvm_sc.statusStore().lastStageAttempt(sid).shuffleWriteBytes()
        for sid in known_ids
    )


def run_sql(data_dir, sql):
    with duckdb.connect() as conn:
        for name in TABLE_COLUMNS:
            path = Path(data_dir, f"{name}.parquet")
            conn.read_parquet(str(path / "*" if path.is_dir() else path)).create_view(
                name
            )
        return conn.sql(sql).to_arrow_table()


def assert_same_rows(df, expected):
    """Compare a DataFrame with an Arrow table, ignoring row order and floating-point rounding."""
    actual = df.toArrow()
    assert list(zip(actual.column_names, actual.schema.types)) == list(
        zip(expected.column_names, expected.schema.types)
    )
    assert actual.num_rows == expected.num_rows
    sort_keys = [
        (field.name, "ascending")
        for field in actual.schema
        if field.type != pa.float64()
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in actual.schema:
        values = expected[field.name].to_pylist()
        if field.type == pa.float64():
            values = [
                None if value is None else pytest.approx(value, rel=1e-9)
                for value in values
            ]
        assert actual[field.name].to_pylist() == values, field.name


def _unwrap_single(values):
    return values[0] if len(values) == 1 else values
