"""Read headerless UTF-8 text files, plain or gzipped, into a DataFrame of lines with IDs."""

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.sources.inputs import create_dataframe

# Allows for eight million files of up to a terabyte each.
LINE_IDS_PER_FILE = 2**40


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a file, directory or glob as (line_id, file_name, line).

    Line IDs are unique and increase within each file and across sorted paths, but are not consecutive.
    They are derived from input split offsets, which avoids counting or shuffling the lines.
    """
    text_df = spark.read.text(path)
    uris = sorted(text_df.inputFiles())
    file_rows = [
        (uri, index, unquote(uri.rpartition("/")[2])) for index, uri in enumerate(uris)
    ]
    files = create_dataframe(
        spark, file_rows, "uri STRING, file_no BIGINT, file_name STRING"
    )
    split_offset = F.input_file_block_start()
    row_in_partition = F.monotonically_increasing_id() % 2**33
    lines = text_df.select(
        F.input_file_name().alias("uri"),
        # The line count of a file's first split can exceed its byte length by one.
        (split_offset + F.least(split_offset, F.lit(1)) + row_in_partition).alias(
            "place"
        ),
        F.col("value").alias("line"),
    )
    line_id = F.col("file_no") * LINE_IDS_PER_FILE + F.col("place") + 1
    indexed_lines = lines.join(files, "uri", "left").select(
        line_id.alias("line_id"), "file_name", "line"
    )
    # Gzip is not splittable, so repartition to parallelize downstream parsing.
    if (
        any(uri.endswith(".gz") for uri in uris)
        and len(uris) < spark.sparkContext.defaultParallelism
    ):
        return indexed_lines.repartition("line_id")
    return indexed_lines
