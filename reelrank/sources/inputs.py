"""Readers for the input tables, each a Parquet file or directory named `<table>.parquet` in the data directory."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelrank.functions.numbers import total
from reelrank.sources.schemas import INPUT_SCHEMAS, RATINGS_SCHEMA


def table_path(data_dir: str, table_name: str) -> str:
    return f"{data_dir}/{table_name}.parquet"


def compute_fingerprint(df: DataFrame) -> str:
    """Return an order-independent fingerprint of the rows, used to detect redelivered batches."""
    count, digest = df.agg(
        F.count("*"), total(F.xxhash64(*df.columns).cast("decimal(28)"))
    ).first()
    return f"{count}-{int(digest) % 2**64:016x}"


def compute_input_digest(spark: SparkSession, *paths: str) -> str:
    """Fingerprint a resumable job's input files by path, size and modification time."""
    files = spark.read.load(list(paths), format="binaryFile", recursiveFileLookup=True)
    return compute_fingerprint(files.select("path", "length", "modificationTime"))


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.schema(INPUT_SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read the table as a file stream that also picks up newly added files."""
    reader = spark.readStream.schema(INPUT_SCHEMAS[table_name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file stream source rejects a single-file path, but accepts a glob that matches one.
    return reader.parquet(table_path(data_dir, "{" + table_name + "}"))


def create_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from Python rows, using Arrow to avoid the tasks a plain list would launch."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select the columns of `schema` in order and cast them to their declared types."""
    return df.select(
        [F.col(field.name).cast(field.dataType) for field in StructType.fromDDL(schema)]
    )


def to_ratings_df(
    spark: SparkSession, batch: DataFrame | Iterable[Sequence]
) -> DataFrame:
    """Convert a DataFrame or (user, item, rating) rows to the ratings schema, casting integer ratings to double."""
    return (
        conform_to_schema(batch, RATINGS_SCHEMA)
        if isinstance(batch, DataFrame)
        else create_dataframe(spark, batch, RATINGS_SCHEMA)
    )
