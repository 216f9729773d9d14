"""Storage for the train, val and test splits: plain Parquet for the stages, and CSV for other tools."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.types import StructType

from moodmill.sources import folders

# RFC 4180 quoting, with whitespace in string values preserved.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


@dataclass(frozen=True)
class SplitTable:
    """A table at a fixed path, partitioned by ``split_name`` and readable by any Parquet reader."""

    spark: SparkSession
    path: str
    schema: str

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and return the stored rows. A failed write changes nothing."""
        with folders.replacing(self.spark, self.path) as staging_path:
            df.write.parquet(staging_path, partitionBy="split_name")
        return self.read()

    def read(self) -> DataFrame:
        """Read the table, raising FileNotFoundError if it has not been written."""
        if not folders.exists(self.spark, self.path):
            raise FileNotFoundError(f"no stored splits at {self.path}")
        schema = StructType.fromDDL(self.schema)
        df = self.spark.read.schema(schema).parquet(self.path)
        # Spark reads an empty-string partition value back as null.
        return df.withColumn("split_name", coalesce("split_name", lit(""))).select(
            *schema.names
        )


def replace_csv(df: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with ``df`` as CSV files with headers, and return the rows read back.

    Null is written as an empty field, so empty strings are read back as null. Other strings are not.
    """
    spark = df.sparkSession
    with folders.replacing(spark, path) as staging_path:
        df.write.options(**_CSV_OPTIONS).csv(staging_path)
    return (
        spark.read.schema(df.schema).options(**_CSV_OPTIONS, multiLine=True).csv(path)
    )
