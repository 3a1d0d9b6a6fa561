"""Exact substring deduplication of a corpus using suffix arrays.

A corpus-wide suffix array does not fit on one machine, so the suffixes are partitioned into many small arrays:

1. Texts are chunked so that identical byte windows share a key. Only keys and locations are
   shuffled to find duplicate keys, and only chunks with those keys are processed further.
2. For skewed keys, identical chunks are deduplicated and the rest are split by progressively longer keys.
3. A suffix array is built for each block of keys. The longest-previous-factor array then distinguishes
   windows that have an earlier match from first occurrences.

Hashes are only used for partitioning. Matches are determined by comparing bytes.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.llm.kernels.anchors import (
    CHUNK_LOCATIONS_SCHEMA,
    extract_chunks,
    locate_chunks,
)
from reelrank.llm.kernels.previous_factors import (
    FIRST_WINDOWS_SCHEMA,
    find_first_windows,
)
from reelrank.llm.spans import evaluate_once, merge_spans, span, subtract_spans
from reelrank.llm.tables import Store, filter_by_ids, scratch_tables, get_texts_by_id
from reelrank.operators.joins import FactTable, attach
from reelrank.session import use_small_batches
from reelrank.sources.workspace import materialize_large

CHUNKS_SCHEMA = "doc_id BIGINT, key BIGINT, start BIGINT, lead BIGINT, copies BIGINT, crowded BOOLEAN, text BINARY"

# Successive band widths, in windows, used to split the chunks of a skewed key.
BAND_WIDTHS = (64, 8, 1)


def remove_repeats(
    docs: DataFrame,
    window: int = 400,
    keep_first: bool = True,
    skew_threshold: int = 256,
) -> DataFrame:
    """Remove repeated `spans` from each text's UTF-8 bytes and return (doc_id, n_bytes, spans, kept).

    A byte is removed if a `window`-byte substring covering it also occurs earlier, in the same document or one
    with a smaller id. If `keep_first` is false, any other occurrence counts. Occurrences may overlap but never
    cross documents, and all are matched against the original input. `kept` is binary because a span can end
    mid-character. `skew_threshold`, the maximum number of chunks per key sent to a task, does not affect the result.

    Null texts are treated as empty, and texts shorter than the window are unchanged. Rows with a null id are
    dropped, duplicate ids are resolved by keeping the greatest text, and other columns are ignored.
    """
    if window < 8:
        raise ValueError("the window must be at least 8 bytes")
    use_small_batches(docs.sparkSession)
    texts = get_texts_by_id(docs)
    with scratch_tables(docs.sparkSession) as store:
        repeated_spans = materialize_large(
            _find_repeated_spans(texts, window, keep_first, skew_threshold, store)
        )
    spans = F.coalesce("spans", F.array())
    n_bytes = F.octet_length("text").cast("long")

    def remove_spans(content: Column) -> Column:
        gaps = subtract_spans(F.array(span(F.lit(0), n_bytes)), spans)
        segments = F.transform(
            gaps,
            lambda gap: _slice_bytes(content, gap["start"], gap["end"] - gap["start"]),
        )
        return F.array_join(segments.cast("array<string>"), "").cast("binary")

    retained_bytes = evaluate_once(F.col("text").cast("binary"), remove_spans)
    with_spans = attach(texts, repeated_spans, "doc_id", "left")
    return with_spans.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        spans.alias("spans"),
        retained_bytes.alias("kept"),
    )


def _slice_bytes(content: Column, start: Column, length: Column) -> Column:
    return content.substr((start + 1).cast("int"), length.cast("int"))


def _find_repeated_spans(
    texts: DataFrame, window: int, keep_first: bool, skew_threshold: int, store: Store
) -> DataFrame:
    """Return (doc_id, spans) for the documents that have bytes to remove.

    The suffix arrays report the candidate windows to retain, and all other candidates are removed. This avoids
    propagating results back to every original location of a deduplicated chunk.
    """
    locations = store(
        texts.mapInArrow(
            lambda batches: locate_chunks(batches, window), CHUNK_LOCATIONS_SCHEMA
        )
    )
    counts = locations.groupBy("key").agg(
        F.sum("copies").alias("total"), (F.count("*") > skew_threshold).alias("crowded")
    )
    repeated_locations = FactTable(locations, "key").join_salted(
        counts.filter(F.col("total") > 1)
    )
    location = F.struct("key", "start", "n_windows", "lead", "copies", "crowded")
    candidates = store(
        repeated_locations.groupBy("doc_id").agg(
            F.collect_list(location).alias("places")
        )
    )

    candidate_texts = filter_by_ids(texts, candidates, "left_semi").join(
        candidates, "doc_id"
    )
    chunks = store(
        candidate_texts.mapInArrow(
            lambda batches: extract_chunks(batches, window), CHUNKS_SCHEMA
        )
    )
    partitioned = (
        _split_skewed_keys(chunks, window, skew_threshold, store)
        .repartition("key")
        .sortWithinPartitions("key")
    )
    first_windows = partitioned.mapInArrow(
        lambda batches: find_first_windows(batches, window), FIRST_WINDOWS_SCHEMA
    )
    retained = first_windows if keep_first else first_windows.filter(~F.col("recurs"))
    retained_by_doc = retained.groupBy("doc_id").agg(
        F.collect_list(span(F.col("start"), F.col("end"))).alias("staying")
    )

    windows = F.transform(
        "places",
        lambda loc: span(loc["start"], loc["start"] + loc["n_windows"] * loc["copies"]),
    )
    removed_windows = subtract_spans(windows, F.coalesce("staying", F.array()))
    spans = merge_spans(
        F.transform(
            removed_windows, lambda run: span(run["start"], run["end"] + window - 1)
        )
    )
    return candidates.join(retained_by_doc, "doc_id", "left").select(
        "doc_id", spans.alias("spans")
    )


def _split_skewed_keys(
    chunks: DataFrame, window: int, skew_threshold: int, store: Store
) -> DataFrame:
    """Split and deduplicate chunks until no key exceeds `skew_threshold`. The last pass keys on the full window."""
    balanced = chunks.filter(~F.col("crowded")).drop("crowded")
    skewed = chunks.filter("crowded")
    if skewed.isEmpty():
        return balanced
    skewed = _deduplicate_chunks(skewed)
    for width in BAND_WIDTHS:
        bands = store(
            _deduplicate_chunks(
                _split_into_bands(skewed, min(width, window // 2), window)
            )
        )
        skewed_keys = store(
            bands.groupBy("key")
            .count()
            .filter(F.col("count") > skew_threshold)
            .select("key")
        )
        if skewed_keys.isEmpty():
            return balanced.unionByName(bands)
        balanced = balanced.unionByName(attach(bands, skewed_keys, "key", "left_anti"))
        skewed = attach(bands, skewed_keys, "key", "left_semi")
    return balanced.unionByName(skewed)


def _deduplicate_chunks(chunks: DataFrame) -> DataFrame:
    """Keep the earliest occurrence of each distinct chunk, with its total number of copies."""
    earliest = F.min(F.struct("doc_id", "start")).alias("earliest")
    copies = F.sum("copies").alias("copies")
    return (
        chunks.groupBy("key", "lead", "text")
        .agg(earliest, copies)
        .select("*", "earliest.*")
        .drop("earliest")
    )


def _split_into_bands(chunks: DataFrame, width: int, window: int) -> DataFrame:
    """Split chunks into anchor-aligned bands of `width` windows, keyed by the bytes those windows share."""
    lead, text = F.col("lead"), F.col("text")
    last_lead = lead - (F.length(text) - window)
    banded = chunks.withColumn(
        "band", F.explode(F.sequence(F.floor(last_lead / width), F.floor(lead / width)))
    )
    lower_bound = F.col("band") * width
    max_lead = F.least(lead, lower_bound + width - 1)
    min_lead = F.greatest(last_lead, lower_bound)
    return banded.select(
        "doc_id",
        F.xxhash64(
            "key",
            "band",
            _slice_bytes(text, lead - lower_bound, F.lit(window - width + 1)),
        ).alias("key"),
        (F.col("start") + lead - max_lead).alias("start"),
        max_lead.alias("lead"),
        "copies",
        _slice_bytes(text, lead - max_lead, max_lead - min_lead + window).alias("text"),
    )
