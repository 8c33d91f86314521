"""The category translation lookup (Portuguese category name to English)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emporium.schemas import RAW_SCHEMAS
from emporium.sources.files import conform, file_format

LOOKUP = "product_category_translation"


def load_category_lookup(spark: SparkSession, path: str) -> DataFrame:
    """Read the lookup as it is: both columns as strings, no cleaning."""
    if file_format(path) == "csv":
        df = spark.read.schema(RAW_SCHEMAS[LOOKUP]).options(header=True, escape='"').csv(path)
    else:
        df = spark.read.parquet(path)
    return conform(df, RAW_SCHEMAS[LOOKUP])
