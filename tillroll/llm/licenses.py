"""Detect license notices with an exact set-similarity join of text blocks and templates.

Blocks and templates are sets of tokens, where a token is a word bigram. A block matches a template
if it contains enough of the template's tokens. The join follows Xiao et al., "Efficient similarity
joins for near duplicate detection" (WWW 2008): tokens are ordered by block frequency in the corpus,
and prefix, length and positional filters prune the candidate pairs without false negatives.

The texts are scanned once, and the scan emits only tokens that occur in a template.
"""

import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    array_min,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    from_json,
    inline,
    lit,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    transform,
)

from tillroll.llm.arrays import Lists, run_start_mask
from tillroll.llm.columns import make_struct, sanitize_text
from tillroll.llm.license_notices import PHRASES, TEMPLATES
from tillroll.llm.tasks import Columns, map_text_batches
from tillroll.llm.words import ALPHANUMERIC, Words, ngrams
from tillroll.scaling.reuse import materialize

# Template tokens and prefixes are broadcast, so the total template word count is capped.
MAX_TEMPLATE_WORDS = 1 << 20

LabelledTexts = Sequence[tuple[str, str]]


@dataclass(frozen=True)
class _LicensePatterns:
    """Search patterns for the scan: labelled phrase hashes and the template token vocabulary."""

    phrases: list[tuple[str, np.ndarray]]
    tokens: np.ndarray
    stride: int


def scan_licenses(
    docs: DataFrame,
    templates: LabelledTexts = TEMPLATES,
    phrases: LabelledTexts = PHRASES,
    containment: float = 0.8,
) -> DataFrame:
    """Return one row per row of ``docs`` with the licenses that its text mentions or applies.

    Words are split on non-alphanumeric ASCII characters, and A-Z are lower-cased. ``n_base`` counts
    the occurrences of ``phrases``, ``first_word`` and ``last_word`` are the 0-based start positions
    of the first and last occurrence (null if there are none), and ``base_labels`` holds the phrase
    labels. ``labels`` also includes the labels of matching ``templates``; both are sorted and
    comma-separated. ``matches`` lists each matching block's ``first_word``, ``label`` and
    ``containment``, and ``score`` is the highest containment, or 0 if there is no match.

    Blocks overlap by half, and the stride is 1.25 times the longest template, so line breaks and
    inserted words do not prevent a match. Null text is treated as empty. Rows are scanned
    independently, even if their ids are null or duplicated. Other columns are ignored.
    """
    template_words = _hash_words([text for _, text in templates])
    if not 0 < containment <= 1 or not templates or template_words.sizes.min() < 2:
        raise ValueError(
            "containment must be above 0 and at most 1, and templates need two words"
        )
    if len(template_words.values) > MAX_TEMPLATE_WORDS:
        raise ValueError(f"the templates have more than {MAX_TEMPLATE_WORDS} words")
    bigrams = ngrams(template_words, 2)
    tokens, token_ids = np.unique(bigrams.values, return_inverse=True)
    patterns = _LicensePatterns(
        [(label, _hash_words([text]).values) for label, text in phrases],
        tokens,
        stride=math.ceil(1.25 * template_words.sizes.max()),
    )
    scanned = map_text_batches(
        docs.select("doc_id", "text"),
        sanitize_text(),
        partial(_scan_batch, docs.sparkSession.sparkContext.broadcast(patterns)),
        "n_words bigint, places array<struct<word bigint, label string>>, "
        "blocks array<struct<first_word bigint, tokens array<int>>>",
    )
    scanned = materialize(
        scanned.drop("text").withColumn("row", monotonically_increasing_id())
    )
    token_sets = [set(ids.tolist()) for ids in Lists(token_ids, bigrams.offsets).each()]
    labelled_sets = [
        (label, token_set) for (label, _), token_set in zip(templates, token_sets)
    ]
    matches = (
        _containment_join(
            scanned.select("row", inline("blocks")), labelled_sets, containment
        )
        .groupBy("row")
        .agg(sort_array(collect_set("match")).alias("matches"))
    )
    matches_or_empty = coalesce("matches", array())
    return scanned.join(matches, "row", "left").select(
        "doc_id",
        "n_words",
        F.size("places").cast("bigint").alias("n_base"),
        array_min("places.word").alias("first_word"),
        array_max("places.word").alias("last_word"),
        _format_labels(col("places.label")).alias("base_labels"),
        _format_labels(concat("places.label", matches_or_empty["label"])).alias(
            "labels"
        ),
        coalesce(array_max("matches.containment"), lit(0.0)).alias("score"),
        matches_or_empty.alias("matches"),
    )


def _format_labels(labels: Column) -> Column:
    return array_join(sort_array(array_distinct(labels)), ",")


def _hash_words(texts: Sequence[str] | pa.Array) -> Lists:
    return Words(pa.array(texts, pa.string()), ALPHANUMERIC).hashed()


def _scan_batch(shared: Broadcast, texts: pa.Array) -> Columns:
    words = _hash_words(texts)
    return {
        "n_words": words.sizes,
        "places": _find_phrase_positions(words, shared.value.phrases),
        "blocks": _find_candidate_blocks(words, shared.value),
    }


def _find_phrase_positions(
    words: Lists, phrases: list[tuple[str, np.ndarray]]
) -> list[list[tuple]]:
    """Return the starting word index and label of every phrase occurrence in each text."""
    positions = [[] for _ in words.sizes]
    for label, phrase in phrases:
        starts = np.flatnonzero(words.values == phrase[0])
        for offset, word in enumerate(phrase):
            starts = starts[words.values.take(starts + offset, mode="clip") == word]
        for start, text_idx in zip(
            starts, np.searchsorted(words.offsets, starts, "right") - 1
        ):
            if start + len(phrase) <= words.offsets[text_idx + 1]:
                positions[text_idx].append((start - words.offsets[text_idx], label))
    return positions


def _find_candidate_blocks(words: Lists, patterns: _LicensePatterns) -> pa.ListArray:
    """Return each text's blocks that contain template tokens, with the ids of those tokens."""
    bigrams = ngrams(words, 2)
    vocab_idx = np.searchsorted(patterns.tokens, bigrams.values)
    hits = np.flatnonzero(
        patterns.tokens.take(vocab_idx, mode="clip") == bigrams.values
    )
    text_idx = np.searchsorted(bigrams.offsets, hits, "right") - 1
    block_idx = (hits - bigrams.offsets[text_idx]) // patterns.stride
    triples = [
        np.stack([text_idx, idx, vocab_idx[hits]])
        for idx in (block_idx, np.maximum(block_idx - 1, 0))
    ]
    text_idx, block_idx, token_ids = np.unique(np.hstack(triples), axis=1)

    starts = np.flatnonzero(run_start_mask(text_idx) | run_start_mask(block_idx))
    tokens = Lists(
        token_ids.astype(np.int32), np.append(starts, len(token_ids))
    ).to_arrow()
    blocks = pa.record_batch(
        {"first_word": block_idx[starts] * patterns.stride, "tokens": tokens}
    )
    offsets = np.searchsorted(text_idx[starts], np.arange(len(words.offsets)))
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), blocks.to_struct_array()
    )


def _containment_join(
    blocks: DataFrame, templates: list[tuple[str, set[int]]], containment: float
) -> DataFrame:
    """Return ``row`` and ``match`` for block-template pairs that meet the containment threshold.

    The result may contain duplicates.
    """
    spark = blocks.sparkSession
    # Safe to collect: at most one count per template token, regardless of corpus size.
    token_freq = Counter(
        dict(blocks.select(explode("tokens")).groupBy("col").count().collect())
    )
    n_tokens = max(max(token_set) for _, token_set in templates) + 1
    rank = np.argsort(
        np.argsort([token_freq[token] for token in range(n_tokens)], kind="stable")
    )

    threshold = Fraction(containment).limit_denominator(1_000_000)
    template_lookup, prefixes = [], []
    for template_id, (label, token_set) in enumerate(templates):
        ranks, min_overlap = sorted(rank[list(token_set)].tolist()), math.ceil(
            threshold * len(token_set)
        )
        template_lookup.append(
            {"template": template_id, "label": label, "wanted": ranks}
        )
        prefixes += [
            {"rank": token_rank, "template": template_id, "needed": min_overlap}
            for token_rank in ranks[: len(ranks) - min_overlap + 1]
        ]
    template_lookup, prefixes = (
        broadcast(spark.createDataFrame(pa.Table.from_pylist(rows)))
        for rows in (template_lookup, prefixes)
    )

    rank_lookup = from_json(lit(str(rank.tolist())), "array<bigint>")
    ranked = blocks.withColumn(
        "tokens", sort_array(transform("tokens", lambda t: rank_lookup[t]))
    )
    size = F.size("tokens")
    overlap = F.size(array_intersect("tokens", "wanted"))
    length_filter = size >= col("needed")
    positional_filter = size - col("position") >= col("needed")
    match = make_struct(
        first_word=col("first_word"),
        label=col("label"),
        containment=overlap / F.size("wanted"),
    )
    return (
        ranked.select("*", posexplode("tokens").alias("position", "rank"))
        .join(prefixes, "rank")
        .filter(length_filter & positional_filter)
        .join(template_lookup, "template")
        .filter(overlap >= col("needed"))
        .select("row", match.alias("match"))
    )
