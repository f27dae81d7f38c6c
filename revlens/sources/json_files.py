"""Records-oriented JSON files: one object per row, types kept on read-back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def write_json_records(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write one JSON object per row; null fields are written as ``null``.

    Keeping null fields means a column that is null everywhere still exists
    in the files.
    """
    df.write.mode(mode).option("ignoreNullFields", "false").json(path)


def read_json_records(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read JSON records with a declared schema, failing on malformed lines.

    With a declared schema nothing is inferred, so numeric-looking text stays
    text and every declared column exists.
    """
    return spark.read.schema(schema).option("mode", "FAILFAST").json(path)
