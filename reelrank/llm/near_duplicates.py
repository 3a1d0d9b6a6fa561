"""Group near-duplicate documents using an exact Jaccard similarity join on word shingles.

1. Count shingles and prune documents that have too many unique ones to match any other document.
2. Deduplicate identical shingle sets, keeping one representative of each.
3. Apply prefix filtering: similar sets share one of their rarest shingles, whose posting lists form neighbourhoods.
4. Search each neighbourhood with DivideSkip, in cells of bounded size.
5. If a neighbourhood spans several cells, probe all of them with the documents outside its largest component.

No step discards a pair that could match. Grouping a cluster of near-duplicates takes time linear in its
size, because pairs that are already connected are not compared. Shingles are identified by 64-bit hashes.
"""

import math
from collections.abc import Callable
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.llm.kernels import shingles
from reelrank.llm.kernels.divide_skip import join_cells
from reelrank.llm.kernels.link_counts import LINK_COUNTS_SCHEMA, count_links
from reelrank.llm.tables import (
    Store,
    filter_by_ids,
    deduplicate_by_id,
    scratch_tables,
    get_texts_by_id,
)
from reelrank.operators.components import component_roots
from reelrank.operators.joins import FactTable, attach
from reelrank.session import get_shuffle_partitions, use_small_batches
from reelrank.sources.workspace import materialize_large

# Task sizing: bytes of text per shingle-counting task, and shingle buckets per task that sums the counts.
TEXT_BYTES_PER_BUCKET = 16 << 20
SHINGLE_BUCKETS_PER_DOC_BUCKET = 2

# A document's weight towards the cell size is 1 + n_shingles / SHINGLES_PER_WEIGHT.
SHINGLES_PER_WEIGHT = 4096


def near_duplicate_groups(
    docs: DataFrame, width: int = 5, similarity: float = 0.75, cell_size: int = 256
) -> DataFrame:
    """Return (doc_id, n_shingles, component_id), labelling each document with the smallest id in its connected component.

    Shingles are sequences of `width` words, split on ASCII whitespace with ASCII letters lowercased. A shorter
    text is a single shingle. Two documents are linked if the Jaccard index of their shingle sets is at least
    `similarity`. `cell_size` is roughly the number of documents searched together and does not affect the result.

    Null texts and texts with no words have an empty set and match nothing. Rows with a null id are dropped,
    duplicate ids are deduplicated (keeping the greatest text), and other columns are ignored.
    """
    with scratch_tables(docs.sparkSession) as store:
        return materialize_large(
            _SimilarityJoin(docs, width, similarity, cell_size, store).groups()
        )


def jaccard_join(
    docs: DataFrame, width: int = 5, similarity: float = 0.75, cell_size: int = 1024
) -> DataFrame:
    """Return `near_duplicate_groups` plus `n_links`, the number of other documents matched, including exact duplicates.

    Invalid and duplicate rows are handled as in `near_duplicate_groups`, and a document with no words has no
    links. Pairs are counted within cells and never materialized. However, every pair of tiles in a neighbourhood
    is compared, so the cost is quadratic in the size of a cluster of distinct near-duplicates. The work is
    distributed evenly across tasks.
    """
    with scratch_tables(docs.sparkSession) as store:
        join = _SimilarityJoin(docs, width, similarity, cell_size, store)
        return materialize_large(
            join.groups()
            .join(join.link_counts(), "doc_id", "left")
            .fillna({"n_links": 0})
        )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, similarity: float = 0.75
) -> DataFrame:
    """Keep one row per group from `near_duplicate_groups`: the document with the smallest id, with all its columns."""
    duplicates = near_duplicate_groups(docs, width, similarity).filter(
        F.col("doc_id") != F.col("component_id")
    )
    return filter_by_ids(
        deduplicate_by_id(docs, "doc_id", "text"), duplicates, "left_anti"
    )


class _SimilarityJoin:
    """Similarity self-join over neighbourhoods of distinct shingle sets, with intermediate tables kept in `store`."""

    def __init__(
        self,
        docs: DataFrame,
        width: int,
        similarity: float,
        cell_size: int,
        store: Store,
    ) -> None:
        if not 0 < similarity <= 1 or width < 1:
            raise ValueError(
                "similarity must be above 0 and at most 1, and width at least 1"
            )
        use_small_batches(docs.sparkSession)
        texts = get_texts_by_id(docs)
        threshold = Fraction(similarity).limit_denominator(10**6)
        self.least = threshold
        self.cell_size = cell_size
        self.store = store
        self.sizes = store(_count_unique_shingles(texts, width, threshold))
        candidate_sizes = self.sizes.filter(
            (F.col("n_shingles") > 0)
            & _meets_min_overlap(F.col("n_shingles") - F.col("n_unique"), threshold)
        )
        candidates = filter_by_ids(texts, candidate_sizes, "left_semi")
        self.sets = store(
            candidates.mapInArrow(
                lambda batches: shingles.build_shingle_set_rows(batches, width),
                shingles.SHINGLE_SETS_SCHEMA,
            )
        )
        sets_by_digest = self.sets.groupBy("digest")
        self.classes = store(
            sets_by_digest.agg(
                F.min("doc_id").alias("node"), F.count("*").alias("copies")
            )
        )
        self.distinct = filter_by_ids(
            self.sets, self.classes.select(F.col("node").alias("doc_id")), "left_semi"
        )
        self.members = store(_build_neighbourhoods(self.distinct, threshold, store))
        self.tiling = store(
            self.members.groupBy("leader").agg(
                F.ceil(F.sum("weight") / cell_size).alias("n_tiles")
            )
        )

    def groups(self) -> DataFrame:
        """Return (doc_id, n_shingles, component_id) for every document."""
        roots = component_roots(
            self.store(self._links(_assign_initial_cells(self.members, self.tiling)))
        )
        multi_tile = self.tiling.filter(F.col("n_tiles") > 1)
        if not multi_tile.isEmpty():
            probe_cells = self.store(
                _build_probe_cells(
                    attach(self.members, multi_tile, "leader"),
                    roots,
                    self.cell_size,
                    self.store,
                )
            )
            known_links = roots.filter(F.col("node") != F.col("lowest")).toDF(
                "high", "low"
            )
            roots = component_roots(
                self.store(known_links.union(self._links(probe_cells)))
            )
        doc_roots = self._per_document(roots).select(
            "doc_id", F.coalesce("lowest", "node").alias("root")
        )
        component = F.coalesce("root", "doc_id").alias("component_id")
        return self.sizes.join(doc_roots, "doc_id", "left").select(
            "doc_id", "n_shingles", component
        )

    def link_counts(self) -> DataFrame:
        """Return (doc_id, n_links) for the documents that were not pruned by their unique shingle count."""
        preceding_window = (
            Window.partitionBy("doc_id")
            .orderBy("leader")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        members = self.members.withColumn(
            "earlier_leaders", F.collect_list("leader").over(preceding_window)
        )
        members = self.store(
            attach(
                members,
                self.classes.select(F.col("node").alias("doc_id"), "copies"),
                "doc_id",
            )
        )
        partial_counts = self._search(
            _build_tile_pairs(members, self.tiling), count_links, LINK_COUNTS_SCHEMA
        )
        totals = self.store(
            partial_counts.groupBy(F.col("doc_id").alias("node")).agg(
                F.sum("n_links").alias("to_others")
            )
        )
        n_links = F.zeroifnull("to_others") + F.col("copies") - 1
        return self._per_document(totals).select("doc_id", n_links.alias("n_links"))

    def _links(self, cells: DataFrame) -> DataFrame:
        """Return the distinct (high, low) label pairs linked within `cells` (cell, doc_id, label, asks, listed)."""
        return self._search(cells, join_cells, "high BIGINT, low BIGINT").distinct()

    def _search(self, cells: DataFrame, kernel: Callable, schema: str) -> DataFrame:
        cells_with_shingles = FactTable(cells, "doc_id").join_salted(
            self.distinct.select("doc_id", "shingles")
        )
        threshold = self.least
        sorted_cells = cells_with_shingles.repartition("cell").sortWithinPartitions(
            "cell", "asks", "doc_id"
        )
        return sorted_cells.mapInArrow(
            lambda batches: kernel(batches, threshold), schema
        )

    def _per_document(self, node_results: DataFrame) -> DataFrame:
        """Join the results for each distinct shingle set back to all documents with that set."""
        return attach(
            attach(self.sets.select("doc_id", "digest"), self.classes, "digest"),
            node_results,
            "node",
            "left",
        )


def _meets_min_overlap(overlap: Column, threshold: Fraction) -> Column:
    """Check whether `overlap` is large enough for the row's document to possibly reach the similarity threshold."""
    return overlap * threshold.denominator >= F.col("n_shingles") * threshold.numerator


def _count_unique_shingles(
    texts: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Return (doc_id, n_shingles, n_unique), where `n_unique` is a lower bound on shingles found in no other document.

    Only part of the hash range is counted, wide enough to prove that an original text has too many unique
    shingles to match. Documents that are not pruned here proceed to the exact steps.
    """
    text_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_buckets = max(
        get_shuffle_partitions(texts.sparkSession),
        math.ceil(text_bytes / TEXT_BYTES_PER_BUCKET),
    )
    sample_fraction = min(1.0, float(1 - threshold) + 0.15)
    bucketed = texts.mapInArrow(
        lambda batches: shingles.bucket_shingles(
            batches, width, sample_fraction, n_buckets
        ),
        shingles.SHINGLE_BUCKETS_SCHEMA,
    )
    partitioned = bucketed.repartitionById(n_buckets, "bucket")
    n_doc_buckets = math.ceil(n_buckets / SHINGLE_BUCKETS_PER_DOC_BUCKET)
    partial_counts = partitioned.mapInArrow(
        lambda batches: shingles.count_unique_in_bucket(batches, n_doc_buckets),
        shingles.BUCKET_COUNTS_SCHEMA,
    )
    return partial_counts.repartitionById(n_doc_buckets, "bucket").mapInArrow(
        shingles.add_tallies, shingles.UNIQUE_COUNTS_SCHEMA
    )


def _build_neighbourhoods(
    shingle_sets: DataFrame, threshold: Fraction, store: Store
) -> DataFrame:
    """Return (leader, doc_id, weight) rows such that any two linked documents share a leader.

    With shingles ordered from rare to frequent, the first one shared by two linked sets must leave enough
    `remaining` in both to cover their overlap. Each posting list uses its most representative document as the
    leader, so the many lists from one cluster of near-duplicates merge into the same neighbourhood.
    """
    postings = shingle_sets.select(
        "doc_id", "n_shingles", F.explode("shingles").alias("shingle")
    )
    frequencies = store(postings.groupBy("shingle").count().filter(F.col("count") > 1))
    doc_window = Window.partitionBy("doc_id").orderBy(
        F.desc("count"), F.desc("shingle")
    )
    unbounded_window = doc_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = (
        FactTable(postings, "shingle")
        .join_salted(frequencies)
        .withColumns(
            {
                "remaining": F.row_number().over(doc_window).cast("long"),
                "n_shared": F.count("*").over(unbounded_window),
            }
        )
    )
    prefixes = store(
        ranked.filter(_meets_min_overlap(F.col("remaining"), threshold)).drop("count")
    )

    leader = F.min_by(
        "doc_id",
        F.struct(F.col("n_shingles") - F.col("n_shared"), -F.col("n_shared"), "doc_id"),
    )
    posting_stats = prefixes.groupBy("shingle").agg(
        leader.alias("leader"),
        F.min("n_shingles").alias("smallest"),
        F.count("*").alias("length"),
    )
    entries = FactTable(prefixes, "shingle").join_salted(
        posting_stats.filter(F.col("length") > 1)
    )
    min_union_size = F.col("n_shingles") + F.col("smallest") - F.col("remaining")
    candidates = entries.filter(
        F.col("remaining") * threshold.denominator
        >= min_union_size * threshold.numerator
    )
    return candidates.select(
        "leader",
        "doc_id",
        (1 + F.col("n_shingles") / SHINGLES_PER_WEIGHT).alias("weight"),
    ).distinct()


def _hash_partition_id(n_partitions_col: str) -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.col(n_partitions_col))


def _explode_partition_ids(n_partitions_col: str) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.col(n_partitions_col) - 1))


def _assign_initial_cells(members: DataFrame, tiling: DataFrame) -> DataFrame:
    """Assign each member to one tile of its neighbourhood, and replicate the leader to all tiles to connect them."""
    non_leaders = attach(
        members.filter(F.col("doc_id") != F.col("leader")), tiling, "leader"
    )
    tiled = non_leaders.select(
        "leader", "doc_id", _hash_partition_id("n_tiles").alias("tile")
    )
    return tiled.union(
        tiling.select("leader", "leader", _explode_partition_ids("n_tiles"))
    ).select(
        F.xxhash64("leader", "tile").alias("cell"),
        "doc_id",
        F.col("doc_id").alias("label"),
        (F.col("doc_id") != F.col("leader")).alias("asks"),
        F.lit(True).alias("listed"),
    )


def _build_probe_cells(
    members: DataFrame, roots: DataFrame, cell_size: int, store: Store
) -> DataFrame:
    """Build cells in which batches of the members outside a neighbourhood's largest component probe each of its tiles.

    Any missing link connects two components, so at least one of its endpoints is outside the largest.
    """
    members_with_roots = attach(
        members, roots.toDF("doc_id", "label"), "doc_id", "left"
    )
    labelled = store(
        members_with_roots.withColumn("label", F.coalesce("label", "doc_id"))
    )
    component_weights = labelled.groupBy("leader", "label").agg(
        F.sum("weight").alias("weight")
    )
    probe_plan = component_weights.groupBy("leader").agg(
        F.max_by("label", F.struct("weight", "label")).alias("largest"),
        F.ceil((F.sum("weight") - F.max("weight")) / cell_size).alias("n_parties"),
    )
    unresolved = attach(
        labelled, store(probe_plan.filter(F.col("n_parties") > 0)), "leader"
    )

    def assign_cells(
        df: DataFrame, tile: Column, probe_batch: Column, is_probe: bool
    ) -> DataFrame:
        assigned = df.select(
            "leader", "doc_id", "label", tile.alias("tile"), probe_batch.alias("party")
        )
        role_flags = F.lit(is_probe).alias("asks"), F.lit(not is_probe).alias("listed")
        return assigned.select(
            F.xxhash64("leader", "tile", "party").alias("cell"),
            "doc_id",
            "label",
            *role_flags
        )

    probes = assign_cells(
        unresolved.filter(F.col("label") != F.col("largest")),
        _explode_partition_ids("n_tiles"),
        _hash_partition_id("n_parties"),
        True,
    )
    return probes.union(
        assign_cells(
            unresolved,
            _hash_partition_id("n_tiles"),
            _explode_partition_ids("n_parties"),
            False,
        )
    )


def _build_tile_pairs(members: DataFrame, tiling: DataFrame) -> DataFrame:
    """Build a cell for each tile and each pair of tiles in a neighbourhood, so any two members are compared once."""
    replicated = attach(members, tiling, "leader").select(
        "*",
        _hash_partition_id("n_tiles").alias("own"),
        _explode_partition_ids("n_tiles").alias("met"),
    )
    return replicated.select(
        F.xxhash64("leader", F.least("own", "met"), F.greatest("own", "met")).alias(
            "cell"
        ),
        "doc_id",
        "copies",
        "earlier_leaders",
        (F.col("own") >= F.col("met")).alias("asks"),
        (F.col("own") <= F.col("met")).alias("listed"),
    )
