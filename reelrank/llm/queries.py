"""Queries that run each corpus operator on its table in a data directory and return an auditable result."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm.boilerplate import remove_boilerplate, visible_text
from reelrank.llm.credentials import STRONG_DETECTORS, scan_credentials
from reelrank.llm.decontamination import find_contamination
from reelrank.llm.language import fit_language_model, identify_languages
from reelrank.llm.mixing import plan_mixture
from reelrank.llm.near_duplicates import near_duplicate_groups
from reelrank.llm.nearest import nearest_neighbours
from reelrank.llm.repeats import remove_repeats
from reelrank.llm.spans import total_span_length
from reelrank.llm.tables import read_table
from reelrank.llm.token_files import read_token_files, write_token_files
from reelrank.sources.workspace import resolve_output_folder

# Target fraction of tokens per domain in the training mixture. The toxic weight allows for the small
# toxic posteriors of clean text, which would otherwise cause clean text to be downsampled.
DOMAIN_WEIGHTS = {"clean": 0.948, "low_quality": 0.05, "toxic": 0.002}


def credential_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's credentials as kind:start:end, with counts and a digest of the strong findings.

    A strong finding spans its entire match, so for an assignment it starts at the variable name.
    """

    def to_span(finding: Column, index: Column) -> Column:
        start = F.when(finding["weak"], finding["start"]).otherwise(
            finding["match_start"]
        )
        fields = {
            "start": start,
            "weak": finding["weak"],
            "place": index,
            "kind": finding["kind"],
            "end": finding["end"],
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    def format_findings(findings: Column) -> Column:
        spans = F.sort_array(F.transform(findings, to_span))
        formatted_spans = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted_spans, ",")

    def count_findings(kind: str) -> Column:
        return (
            F.size(F.filter("findings", lambda finding: finding["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return scan_credentials(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(count_findings(detector.kind) for detector in STRONG_DETECTORS),
        F.sha2(
            format_findings(F.filter("findings", lambda finding: ~finding["weak"])), 256
        ).alias("base_sha256"),
        format_findings(F.col("findings")).alias("spans"),
        F.size(F.filter("findings", lambda finding: finding["linked"]))
        .cast("long")
        .alias("n_linked"),
    )


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using five-word shingles and Jaccard similarity >= 0.75."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))


def pages_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's visible text and remove the lines repeated across its site."""
    pages = read_table(spark, data_dir, "pages")
    return remove_boilerplate(
        pages.select("page_id", "url", visible_text(F.col("html")).alias("text"))
    )


def token_file_report(
    spark: SparkSession,
    data_dir: str,
    docs: DataFrame | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Tokenize `docs` (default: `documents`) to `<output_dir>/tokens` and read back their offsets and checksums."""
    path = (
        resolve_output_folder(spark, output_dir, "token_file_report") / "tokens"
    ).path
    write_token_files(
        read_table(spark, data_dir, "documents") if docs is None else docs, path
    )
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams, with a digest of the matching item ids."""
    report = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A third of the documents are held out from training to measure accuracy."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
    predictions = identify_languages(
        docs, fit_language_model(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def mixture_plan(
    spark: SparkSession, data_dir: str, docs: DataFrame | None = None
) -> DataFrame:
    """Plan how to sample `docs` (default: `documents`) into a mostly clean mixture, without oversampling.

    Domains are learned from the `labels` table, in priority order: toxic, low quality, clean. The amount of clean
    text sets the mixture size: it is retained, and the other two domains are downsampled to their target weights.
    """
    labelled_docs = read_table(spark, data_dir, "documents")
    quality, toxic = F.col("quality"), F.col("toxic")
    domain = (
        F.when(toxic == 1, "toxic")
        .when(quality == 0, "low_quality")
        .when((quality == 1) & (toxic == 0), "clean")
    )
    labels = read_table(spark, data_dir, "labels").select(
        "doc_id", domain.alias("domain")
    )
    docs = labelled_docs if docs is None else docs
    return plan_mixture(
        docs, labelled_docs, labels, DOMAIN_WEIGHTS, budget_share=None, max_rate=1
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours, among all embeddings, of each embedding whose id is divisible by 50."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors.filter(F.col("vec_id") % 50 == 0), vectors, k=5)


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document statistics for removing all repeated 400-byte substrings, including first occurrences."""
    return remove_repeats(
        read_table(spark, data_dir, "documents"), keep_first=False
    ).select(
        "doc_id",
        "n_bytes",
        total_span_length(F.col("spans")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
