"""An exact self-join of documents on the Jaccard similarity of their word shingles.

A corpus does not fit in one R-tree, so the shingle sets are first partitioned into cells without
losing any matching pair:

1. Prefix filtering: shingles are sorted by document frequency, and similar sets must share a
   shingle in their prefixes. A set whose prefix has only unique shingles is pruned.
2. Texts that differ only in shingles unique to them have the same *shape* and the same matches.
   They are collapsed into one set, so templated texts cost no more than exact duplicates.
3. Sets in the same size band that share a prefix shingle go to a cell keyed by their minimum node
   ID, so near-duplicates are compared in a few cells rather than once per shingle. Large cells are
   split into slices, and each pair of slices forms a tile.
4. Within a tile, a count-vector R-tree (:mod:`tillroll.llm.count_tree`) bounds the overlaps, and
   the remaining candidate pairs are verified (:mod:`tillroll.llm.tile_links`). Tasks never emit
   the full list of pairs.

Shingles are compared as 64-bit hashes.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    expr,
    first,
    floor,
    greatest,
    least,
    length,
    lit,
    log,
    md5,
    min_by,
    pmod,
    sequence,
    shiftright,
    struct,
    unhex,
    when,
    xxhash64,
)

from tillroll.llm.arrays import Lists, run_start_mask
from tillroll.llm.blocks import BLOCK_BYTES, Block, CountLookup, map_counted_blocks
from tillroll.llm.columns import text_digest, join_lookup
from tillroll.llm.count_tree import meets_jaccard_threshold
from tillroll.llm.tasks import Columns, map_partitions
from tillroll.llm.tile_links import FOREST_SCHEMA, link_tiles
from tillroll.llm.words import NON_SPACE, Words, ngrams
from tillroll.scaling.components import with_components
from tillroll.scaling.joins import Lookup, salted_join
from tillroll.scaling.reuse import materialize
from tillroll.settings import get_shuffle_partitions

_BYTES_PER_WORD = 6
_MIN_SLICE_SIZE = 96


@dataclass(frozen=True)
class SimilarityConfig:
    """Match criteria and partitioning settings. Partitioning never affects the result.

    Each document is represented by its distinct shingles of ``shingle_words`` words; a shorter
    document becomes a single shingle. Words are split on ASCII whitespace, and A-Z are lowercased.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    token_groups: int = 256
    slice_sets: int = 4096
    slice_shingles: int = 1 << 20
    block_bytes: int = BLOCK_BYTES

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingle_words must be positive, and threshold above 0 and at most 1"
            )

    @property
    def fraction(self) -> Fraction:
        """The threshold as a fraction, to avoid rounding errors for pairs exactly on it."""
        return Fraction(self.threshold).limit_denominator(1_000_000)


def link_documents(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each input row.

    ``component_id`` is the minimum ID in the row's connected component, including its own, and
    ``n_links`` is the number of other rows it matches. Text that is null or has no words has no
    shingles or links. Duplicate rows match each other. Rows with a null ID are matched normally,
    but ``component_id`` is null only if the component has no other ID. Other columns are ignored.
    """
    sets = _build_shingle_sets(docs, similarity)
    doc_digests = docs.select(
        col("doc_id").cast("bigint"), text_digest().alias("digest")
    )
    doc_sizes = salted_join(
        doc_digests, sets.select("digest", "size"), ["digest"], "inner"
    )
    return (
        Lookup(_link_texts(sets, similarity), "digest")
        .join(doc_sizes)
        .select(
            "doc_id",
            col("size").alias("n_shingles"),
            coalesce("component_id", "doc_id").alias("component_id"),
            coalesce("n_links", lit(0)).alias("n_links"),
        )
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row per connected component of near-duplicates, preserving all columns.

    The row with the smallest ``doc_id`` is kept (nulls last), with ties broken by a hash of the
    row. Rows without words never match, so they are all kept.
    """
    linked_texts = _link_texts(_build_shingle_sets(docs, similarity), similarity)
    joined, component_col = join_lookup(
        docs, text_digest(), linked_texts.select("digest", "component")
    )
    duplicates = joined.filter(col(component_col).isNotNull()).select(
        col(component_col).alias("group"),
        struct("*").dropFields(component_col).alias("row"),
    )
    doc_id = col("row.doc_id")
    sort_key = struct(doc_id.isNull(), doc_id, md5(col("row").cast("string")))
    deduplicated = (
        duplicates.groupBy("group")
        .agg(min_by("row", sort_key).alias("row"))
        .select("row.*")
    )
    return (
        joined.filter(col(component_col).isNull())
        .drop(component_col)
        .union(deduplicated)
    )


def _build_shingle_sets(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return one row per distinct text, with an empty prefix and shingles for non-candidates."""
    return map_counted_blocks(
        docs,
        lambda texts: _hash_shingles(texts, similarity.shingle_words).values,
        partial(_with_prefixes, similarity),
        "node bigint, digest binary, first_id bigint, copies bigint, size bigint, "
        "prefix array<bigint>, shingles binary",
        _BYTES_PER_WORD,
        similarity.block_bytes,
    )


def _hash_shingles(texts: pa.Array, n_words: int) -> Lists:
    """Return each text's distinct shingle hashes in ascending order."""
    shingles = ngrams(Words(texts, NON_SPACE).hashed(), n_words)
    for text_shingles in shingles.each():
        text_shingles.sort()
    return shingles.where(
        run_start_mask(shingles.values) | run_start_mask(shingles.owners)
    )


def _with_prefixes(
    similarity: SimilarityConfig, block: Block, count: CountLookup
) -> Columns:
    """Build the shingle sets and prefixes for a block.

    Shingles unique to one text are dropped because they cannot contribute to any overlap.
    """
    sets = _hash_shingles(block.texts, similarity.shingle_words)
    doc_freqs = count(sets.values)
    sizes = sets.sizes
    threshold = similarity.fraction
    min_overlap = -(-sizes * threshold.numerator // threshold.denominator)
    n_shared = sets.where(doc_freqs > 1).sizes
    prefix_sizes = np.clip(n_shared - min_overlap + 1, 0, n_shared)

    keep_mask = (doc_freqs > 1) & np.repeat(prefix_sizes > 0, sizes)
    shared = sets.where(keep_mask)
    set_indices = shared.owners
    rarest_first = Lists(
        shared.values[np.lexsort((doc_freqs[keep_mask], set_indices))], shared.offsets
    )
    ranks = np.arange(len(set_indices)) - shared.offsets[set_indices]
    prefixes = rarest_first.where(ranks < prefix_sizes[set_indices])
    return {
        "node": (block.number << 32) + np.arange(len(sizes)),
        "digest": block.digests,
        "first_id": block.first_ids,
        "copies": block.copies,
        "size": sizes,
        "prefix": Lists(prefixes.values.view(np.int64), prefixes.offsets).to_arrow(),
        "shingles": shared.to_binary(),
    }


def _link_texts(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return ``digest``, ``component``, ``component_id`` and ``n_links`` for each linked text."""
    shape = unhex(md5(concat("shingles", col("size").cast("string").cast("binary"))))
    texts = sets.withColumn("shape", when(F.size("prefix") > 0, shape))
    candidates = texts.filter("shape IS NOT NULL OR copies > 1 AND size > 0")
    other_copies = coalesce("mutual_copies", "copies") - 1
    linked_texts = materialize(
        Lookup(_link_shapes(texts.filter("shape IS NOT NULL"), similarity), "shape")
        .join(candidates.drop("prefix", "shingles"))
        .select(
            "digest",
            "first_id",
            coalesce("component", "node").alias("component"),
            (coalesce("n_links", lit(0)) + other_copies).alias("n_links"),
        )
        .filter("n_links > 0")
    )
    component_ids = linked_texts.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    joined = Lookup(component_ids, "component").join(linked_texts)
    return joined.select("digest", "component", "component_id", "n_links")


def _link_shapes(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each linked ``shape`` with its ``component`` and ``n_links`` to rows of other shapes.

    If texts within a shape match each other, ``mutual_copies`` is their total row count.
    """
    shape_columns = (first(name).alias(name) for name in ("size", "prefix", "shingles"))
    shapes = materialize(
        texts.groupBy("shape").agg(
            F.min("node").alias("node"), F.sum("copies").alias("copies"), *shape_columns
        )
    )
    link_partition = partial(link_tiles, similarity.fraction, similarity.token_groups)
    forests = materialize(
        map_partitions(
            _partition_by_tile(shapes, similarity), link_partition, FOREST_SCHEMA
        )
    )
    is_self_match = meets_jaccard_threshold(
        length("shingles") / 8, 2 * col("size"), similarity.fraction
    )
    self_matches = shapes.filter(is_self_match & (col("copies") > 1)).select(
        "node", "shape", "copies"
    )
    linked_shapes = (
        forests.unionByName(self_matches, allowMissingColumns=True)
        .groupBy("node", "shape")
        .agg(F.sum("n_links").alias("n_links"), F.max("copies").alias("mutual_copies"))
    )
    return with_components(linked_shapes, forests).drop("node")


def _assign_cells(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return ``node``, ``size`` and ``cells`` for each set that shares a cell with another set."""
    postings = sets.withColumn("band", explode(_size_bands(threshold))).select(
        "node", "size", "band", explode("prefix").alias("shingle")
    )
    shingle_cells = (
        postings.groupBy("band", "shingle")
        .agg(F.min("node").alias("cell"), F.count("*").alias("n_sets"))
        .filter("n_sets > 1")
        .drop("n_sets")
    )
    return (
        salted_join(postings, shingle_cells, ["band", "shingle"], "inner")
        .groupBy("node", "size")
        .agg(collect_set("cell").alias("cells"))
    )


def _size_bands(threshold: Fraction) -> Column:
    """Return the size bands of a set and its largest possible match, which are usually the same.

    Banding prevents a compilation from being replicated to the cell of every text it contains.
    """
    band_width = max(-4 * math.log(threshold), 0.1)
    sizes = col("size"), expr(
        f"size * {threshold.denominator} DIV {threshold.numerator}"
    )
    return array_distinct(array(*(floor(log(size) / band_width) for size in sizes)))


def _partition_by_tile(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Replicate each set to all of its tiles, then repartition and sort by tile."""
    cell_assignments = materialize(_assign_cells(sets, similarity.fraction))
    # Split a cell until its tiles can fill every partition; split further only to bound memory.
    n_partitions = get_shuffle_partitions(sets.sparkSession)
    target_slices = greatest(
        least(F.count("*") / _MIN_SLICE_SIZE, lit(math.isqrt(2 * n_partitions))),
        F.count("*") / similarity.slice_sets,
        F.sum("size") / similarity.slice_shingles,
    )
    large_cells = (
        cell_assignments.select("size", explode("cells").alias("cell"))
        .groupBy("cell")
        .agg(least(ceil(target_slices), F.count("*")).alias("n_slices"))
        .filter("n_slices > 1")
    )
    assigned_sets = sets.drop("prefix").join(cell_assignments.drop("size"), "node")
    n_slices = coalesce("n_slices", lit(1))
    low = least("slice", "facing")
    high = greatest("slice", "facing")
    partition_id = pmod(
        F.hash("cell") + shiftright(high * (high + 1), 1) + low, lit(n_partitions)
    )
    return (
        Lookup(large_cells, "cell")
        .join(assigned_sets.withColumn("cell", explode("cells")))
        .withColumn("slice", pmod(xxhash64("node"), n_slices))
        .withColumn("facing", explode(sequence(lit(0), n_slices - 1)))
        .withColumn("tile", concat_ws(" ", "cell", low, high))
        .repartitionById(n_partitions, partition_id.cast("int"))
        .sortWithinPartitions("tile", "slice")
    )
