"""Write text and Parquet results to a job's output directory."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame

from cartlode.sources.files import write_folder


@dataclass(frozen=True)
class ResultFolder:
    """An output directory with one subdirectory per result, each replaced independently on write.

    Text results are written in parallel. Concatenate the part files in name order for the full file.
    """

    root: str

    def path(self, name: str) -> str:
        if not name.isidentifier():
            raise ValueError(f"a result needs a plain name, got {name!r}")
        return f"{self.root.rstrip('/')}/{name}"

    def write_lines(
        self,
        name: str,
        df: DataFrame,
        line_col: Column | str,
        order: Sequence[Column | str] = (),
    ) -> None:
        """Write `line_col` as one text line per row, sorted by `order` if given."""
        ordered_df = df.orderBy(*order) if order else df
        write_folder(ordered_df.select(line_col), self.path(name), "text")

    def write_table(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Write a Parquet table and return a DataFrame that reads the written files."""
        write_folder(df, self.path(name), partition_by=partition_by)
        stored_df = df.sparkSession.read.schema(df.schema).parquet(self.path(name))
        return stored_df.select(df.columns)
