"""Read the stored tables with their explicit schemas.

Each table lives at ``<base_dir>/<name>.<fmt>`` (a file or a folder of
files). Schemas are never inferred, so numeric-looking room codes stay text
and timestamps stay wall-clock (timestamp_ntz).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roomsense.schemas import TABLE_SCHEMAS


def read_table(spark: SparkSession, base_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """One stored table by name, read with its declared schema."""
    schema = TABLE_SCHEMAS[name]
    return spark.read.schema(schema).format(fmt).load(f"{base_dir.rstrip('/')}/{name}.{fmt}")


def scan_readings(spark: SparkSession, base_dir: str, fmt: str = "parquet") -> DataFrame:
    """All reading documents: ``_id, time, class, hub, node, id, data``."""
    return read_table(spark, base_dir, "readings", fmt)


def scan_surveys(spark: SparkSession, base_dir: str, fmt: str = "parquet") -> DataFrame:
    """All survey documents with their votes still nested."""
    return read_table(spark, base_dir, "surveys", fmt)


class Tables:
    """The tables of one data folder, read lazily by attribute name."""

    def __init__(self, spark: SparkSession, base_dir: str, fmt: str = "parquet"):
        self.spark = spark
        self.base_dir = base_dir
        self.fmt = fmt

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLE_SCHEMAS:
            return read_table(self.spark, self.base_dir, name, self.fmt)
        raise AttributeError(name)
