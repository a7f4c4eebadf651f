"""Readers of the stored tables, always with a declared schema.

Doubles are read with NaN turned into null, so that every later comparison
behaves like SQL (in Spark NaN sorts above every number and compares true).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kvartal import schemas as S
from kvartal.functions.text import nan_to_null


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def table_stream(spark: SparkSession, path: str, schema: T.StructType, max_files: int | None = None) -> DataFrame:
    """A stored table as a stream, whether `path` is one Parquet file, a folder of part files or a pattern."""
    jvm = spark.sparkContext._jvm
    place = jvm.org.apache.hadoop.fs.Path(path)
    files = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(schema)
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if files.isFile(place):
        return reader.option("pathGlobFilter", place.getName()).parquet(place.getParent().toString())
    return reader.parquet(path)


def conform_log(df: DataFrame) -> DataFrame:
    """Cast a listing table to the declared log layout; missing columns become null."""
    out = []
    for field in S.LOG_SCHEMA.fields:
        if field.name in df.columns:
            c = F.col(field.name).cast(field.dataType)
        else:
            c = F.lit(None).cast(field.dataType)
        if isinstance(field.dataType, T.DoubleType):
            c = nan_to_null(c)
        out.append(c.alias(field.name))
    return df.select(*out)


def read_listing_log(spark: SparkSession, path: str) -> DataFrame:
    """The raw listing log (Parquet) in the 30-column declared layout."""
    return conform_log(spark.read.schema(S.LOG_SCHEMA).parquet(path))


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """Fetched pages (Parquet) with the declared page schema."""
    return spark.read.schema(S.PAGE_SCHEMA).parquet(path)


def distinct_pages(pages: DataFrame) -> DataFrame:
    """A replayed page repeats its whole row, so one row per page_id is kept."""
    return pages.dropDuplicates(["page_id"])


def read_location_dim(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(S.LOCATION_DIM_SCHEMA).parquet(path)


def read_property_dim(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(S.PROPERTY_DIM_SCHEMA).parquet(path)


def log_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_listing_log(spark, table_path(data_dir, "listing_log"))


def pages_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_pages(spark, table_path(data_dir, "listing_pages"))
