"""Detect benchmark items in training documents, including edited copies.

Each item's rarest word n-grams are used as seeds. Documents are joined to items on these seeds, and
the passage around the hits is aligned with the item using Smith-Waterman. A size-bounded Bloom
filter prefilters the corpus, so only documents with a seed are shuffled, once per distinct text.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    asc_nulls_first,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    first,
    floor,
    greatest,
    inline,
    least,
    lit,
    log1p,
    min_by,
    posexplode,
    row_number,
    size,
    struct,
)

from tillroll.llm.alignment import MATCH, align
from tillroll.llm.arrays import Lists
from tillroll.llm.bloom import broadcast_bloom_filter, might_contain
from tillroll.llm.columns import (
    make_struct,
    text_digest,
    sanitize_text,
    with_struct_fields,
    join_lookup,
)
from tillroll.llm.tasks import (
    Columns,
    map_partitions,
    iter_text_batch_slices,
    map_text_batches,
)
from tillroll.llm.words import ALPHANUMERIC, Words, normalize_texts, ngrams
from tillroll.scaling.joins import Lookup
from tillroll.scaling.reuse import materialize


@dataclass(frozen=True)
class ContaminationRule:
    """Thresholds for deciding whether a document contains a benchmark item.

    Words are case-insensitive runs of letters and digits. An item's seeds are the rarest
    ``seed_share`` of its n-grams of ``seed_words`` words, ranked by how many items contain them and
    then by corpus word frequency. A document is aligned if it has at least ``min_seeds`` seed hits,
    capped at the item's seed count.

    A matching word scores 1, and a substitution, insertion or deletion costs 1/2. An item matches
    if the score reaches ``min_score`` times its length, and at least the smaller of ``min_words``
    and its length. A score of ``enough_words`` is sufficient for an item of any length.
    """

    seed_words: int = 3
    seed_share: float = 0.6
    min_seeds: int = 2
    min_score: float = 0.4
    min_words: int = 8
    enough_words: int = 40


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Add ``contaminated``, ``n_items`` and columns describing each row's best benchmark match.

    ``benchmark`` must have ``item_id`` and ``text``. The match columns are ``item_id``, ``score``
    (1 for a verbatim copy), and the zero-based document positions ``first_word`` and ``last_word``.
    Clean rows have a score of 0 and nulls. Ties are broken by the smallest ``item_id``, and items
    with identical text count as one. Null texts have no words, and items shorter than a seed never
    match. Rows with identical text get the same result regardless of id.
    """
    joined, match_col = join_lookup(
        docs, text_digest(), _find_contaminated_texts(docs, benchmark, rule)
    )
    match = col(match_col)
    result = make_struct(
        contaminated=match.isNotNull(),
        score=coalesce(match["score"], lit(0.0)),
        n_items=coalesce(match["n_items"], lit(0)),
        **{field: match[field] for field in ("item_id", "first_word", "last_word")},
    )
    return with_struct_fields(joined, result).drop(match_col)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Drop the rows that :func:`flag_contamination` would flag, leaving the rest unchanged."""
    joined, match_col = join_lookup(
        docs, text_digest(), _find_contaminated_texts(docs, benchmark, rule)
    )
    return joined.filter(col(match_col).isNull()).drop(match_col)


def _find_contaminated_texts(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule
) -> DataFrame:
    """Return the matched item count and best alignment for each contaminated ``digest``."""
    items = _prepare_benchmark_items(benchmark, rule)
    seeds = Lookup(_select_rare_seeds(items, docs, rule), "seed")
    candidates = materialize(
        map_partitions(
            docs.select(text_digest().alias("digest"), sanitize_text().alias("text")),
            partial(
                _find_seed_hits,
                broadcast_bloom_filter(seeds.table.select("seed")),
                rule,
            ),
            "digest binary, words array<int>, seed array<bigint>, at array<int>",
        ).dropDuplicates(["digest"])
    )
    hits = seeds.join(
        candidates.select("digest", inline(arrays_zip("seed", "at"))), "inner"
    )
    passage = F.slice("words", col("start") + 1, col("end") - col("start"))
    passages = (
        _build_passage_ranges(hits, rule)
        .join(candidates.select("digest", "words"), "digest")
        .select("digest", "item", "start", passage.alias("passage"))
    )
    aligned = map_partitions(
        Lookup(items.select("item", "item_id", "words"), "item").join(
            passages, "inner"
        ),
        _align_batches,
        "digest binary, item binary, item_id bigint, length int, earned double, "
        "first_word bigint, last_word bigint",
    )
    length = col("length")
    threshold = greatest(rule.min_score * length, least(length, lit(rule.min_words)))
    matches = aligned.filter(col("earned") >= least(threshold, lit(rule.enough_words)))
    match = struct("item_id", "first_word", "last_word", "score")
    sort_key = struct(-col("score"), col("item_id").isNull(), match)
    return (
        matches.withColumn("score", col("earned") / length)
        .groupBy("digest")
        .agg(min_by(match, sort_key).alias("best"), collect_set("item").alias("items"))
        .select("digest", size("items").cast("bigint").alias("n_items"), "best.*")
    )


def _hash_words(texts: pa.Array) -> Lists:
    return Words(normalize_texts(texts), ALPHANUMERIC).hashed()


def _to_signed_array(hashes: Lists, dtype: type = np.int64) -> pa.ListArray:
    return Lists(hashes.values.astype(dtype), hashes.offsets).to_arrow()


def _prepare_benchmark_items(
    benchmark: DataFrame, rule: ContaminationRule
) -> DataFrame:
    """Deduplicate benchmark items by digest and hash their ``words`` and ``ngrams``."""

    def hash_batch(texts: pa.Array) -> Columns:
        words = _hash_words(texts)
        return {
            "words": _to_signed_array(words),
            "ngrams": _to_signed_array(ngrams(words, rule.seed_words)),
        }

    distinct = benchmark.groupBy(text_digest().alias("item")).agg(
        F.min("item_id").cast("bigint").alias("item_id"), first("text").alias("text")
    )
    schema = "words array<bigint>, ngrams array<bigint>"
    items = map_text_batches(distinct, sanitize_text(), hash_batch, schema).drop("text")
    return materialize(items.filter(size("words") >= rule.seed_words))


def _select_rare_seeds(
    items: DataFrame, docs: DataFrame, rule: ContaminationRule
) -> DataFrame:
    """Return one row per seed and item with its first position, item length and seed count."""
    vocabulary = broadcast_bloom_filter(items.select(explode("words")))
    word_counts = (
        map_partitions(
            docs.select(sanitize_text().alias("text")),
            partial(_count_words, vocabulary),
            "word bigint, uses bigint",
        )
        .groupBy("word")
        .agg(F.sum("uses").alias("uses"))
    )
    exploded = items.select(
        "item", size("words").alias("length"), posexplode(arrays_zip("words", "ngrams"))
    ).selectExpr(
        "item", "length", "pos AS place", "col.words AS word", "col.ngrams AS seed"
    )
    item_window = Window.partitionBy("item")
    seed_window = item_window.orderBy("place").rowsBetween(0, rule.seed_words - 1)
    candidates = materialize(
        Lookup(word_counts, "word")
        .join(exploded)
        .withColumn(
            "commonness", F.sum(log1p(coalesce("uses", lit(0)))).over(seed_window)
        )
        .filter("seed IS NOT NULL")
        .groupBy("item", "length", "seed")
        .agg(F.min("place").alias("place"), F.min("commonness").alias("commonness"))
    )
    shared_seeds = candidates.groupBy("seed").count().filter("count > 1")
    rarity_window = item_window.orderBy(asc_nulls_first("count"), "commonness", "place")
    return (
        Lookup(shared_seeds, "seed")
        .join(candidates)
        .withColumn("rank", row_number().over(rarity_window))
        .withColumn("n_seeds", ceil(rule.seed_share * count("*").over(item_window)))
        .filter("rank <= n_seeds")
        .select("seed", "item", "place", "length", "n_seeds")
    )


def _count_words(
    vocabulary: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Yield partial counts of benchmark words for each batch slice of the corpus."""
    for batch in batches:
        for chunk in iter_text_batch_slices(batch["text"]):
            words = _hash_words(batch["text"][chunk]).values
            distinct, counts = np.unique(
                words[might_contain(vocabulary.value, words)], return_counts=True
            )
            yield {"word": distinct.view(np.int64), "uses": counts}


def _find_seed_hits(
    seeds: Broadcast, rule: ContaminationRule, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Yield texts that may contain a seed, with their 32-bit word hashes and hit positions."""
    for batch in batches:
        for chunk in iter_text_batch_slices(batch["text"]):
            words = _hash_words(batch["text"][chunk])
            grams = ngrams(words, rule.seed_words)
            is_hit = might_contain(seeds.value, grams.values)
            hits = grams.where(is_hit)
            positions = Lists(
                np.flatnonzero(is_hit) - grams.offsets[hits.owners], hits.offsets
            )
            candidate_rows = np.flatnonzero(hits.sizes)
            yield {
                "digest": batch["digest"][chunk].take(candidate_rows),
                "words": _to_signed_array(words.take(candidate_rows), np.int32),
                "seed": _to_signed_array(hits.take(candidate_rows)),
                "at": _to_signed_array(positions.take(candidate_rows), np.int32),
            }


def _build_passage_ranges(hits: DataFrame, rule: ContaminationRule) -> DataFrame:
    """Build the word ranges to align, merging hits that imply a similar item start position."""
    length = col("length")
    item_start = col("at") - col("place")
    padding = ceil(length / 2).cast("int")
    return (
        hits.repartition("digest")
        .groupBy("digest", "item", "length", "n_seeds", floor(item_start / length))
        .agg(
            greatest(F.min(item_start) - padding, lit(0)).alias("start"),
            (F.max(item_start) + length + padding).alias("end"),
            count("*").alias("n_hits"),
        )
        .withColumn(
            "n_hits", F.sum("n_hits").over(Window.partitionBy("digest", "item"))
        )
        .filter(col("n_hits") >= least("n_seeds", lit(rule.min_seeds)))
    )


def _align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        items = Lists.of_lists(batch["words"])
        passages = Lists.of_lists(batch["passage"])
        pairs = zip(items.each(), passages.each())
        score, start, end = np.array(
            [align(item.astype(np.int32), passage) for item, passage in pairs]
        ).T
        passage_offset = batch["start"].to_numpy()
        yield {
            **{name: batch[name] for name in ("digest", "item", "item_id")},
            "length": items.sizes,
            "earned": score / MATCH,
            "first_word": passage_offset + start,
            "last_word": passage_offset + end - 1,
        }
