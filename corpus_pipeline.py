"""From raw documents to token files for training, in five stages.

Each stage takes a SparkSession, the previous stage's output and the data directory. Every stage except the
last preserves the input columns, and all stages accept an empty DataFrame.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from reelrank.llm.decontamination import drop_contaminated, find_contamination
from reelrank.llm.language import fit_language_model, filter_by_language
from reelrank.llm.mixing import apply_mixture
from reelrank.llm.near_duplicates import drop_near_duplicates
from reelrank.llm.queries import mixture_plan, token_file_report
from reelrank.llm.tables import read_table, scratch_tables
from reelrank.session import build_session
from reelrank.sources.workspace import materialize_large


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language classifier on the labelled documents and keep the documents it classifies confidently.

    Documents whose text is null or contains no letters are dropped. Unlabelled documents can still be kept.
    """
    return filter_by_language(docs, fit_language_model(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest-id document in each near-duplicate cluster. Also drop duplicate rows and null ids."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with the `benchmark` table."""
    return drop_contaminated(
        docs, find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents without replacement to match the target token share of each domain in `labels`.

    Clean text is kept and determines the mixture size; toxic and low-quality text is downsampled.
    Rows with a null id are dropped.
    """
    return apply_mixture(docs, mixture_plan(spark, sf_dir, docs))


def encode(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write token files, then read them back and return each document's location, length and checksum."""
    return token_file_report(spark, sf_dir, docs, output_dir)


STAGES = [
    ("identify_language", identify_language),
    ("deduplicate", deduplicate),
    ("decontaminate", decontaminate),
    ("mix", mix),
    ("encode", encode),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table, materializing intermediate results as Parquet.

    Token files are written to `tokens` in `output_dir`, which defaults to a new directory under
    `spark.checkpoint.dir`.
    """
    *filter_stages, (_, final_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with scratch_tables(spark) as materialize:
        for _, stage in filter_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return materialize_large(final_stage(spark, docs, sf_dir, output_dir))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data",
        required=True,
        help="folder that holds documents, benchmark and labels",
    )
    parser.add_argument("--output", required=True, help="folder for the token files")
    parser.add_argument("--master", help="Spark master; leave out under spark-submit")
    options = parser.parse_args()
    written = run(build_session(options.master), options.data, options.output)
    written.selectExpr("count(*) AS n_documents", "sum(n_tokens) AS n_tokens").show()
