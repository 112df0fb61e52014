"""Lexicon-based toxicity scoring with fuzzy matching for misspellings.

Terms are matched by Levenshtein automata over the lexicon's trie (:mod:`tillroll.llm.levenshtein`),
and a context window distinguishes abuse from quotation (:mod:`tillroll.llm.abuse_cues`). The score
is a noisy-OR: the probability that at least one term occurrence makes the document toxic.
Training uses labels to add terms and stems to the lexicon, and fits the probabilities by
expectation-maximisation, which attributes a toxic label to the terms that explain it rather than
to co-occurring words.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    desc,
    inline,
    left,
    length,
    lit,
    log,
    when,
    xxhash64,
)

from tillroll.llm.abuse_cues import INSULTS, find_cues, tokenize_and_normalize
from tillroll.llm.arrays import Lists, run_start_mask
from tillroll.llm.columns import make_struct, sanitize_text
from tillroll.llm.levenshtein import LexiconAutomaton, Term
from tillroll.llm.tasks import (
    Columns,
    map_partitions,
    iter_text_batch_slices,
    map_text_batches,
)
from tillroll.scaling.joins import Lookup
from tillroll.scaling.reuse import materialize

# Common English words that are one or two edits from an insult.
FUZZY_MATCH_EXCLUSIONS = frozenset(
    "batch birch blown botch boron closer crash crown digesting discussing disguising ditch flown "
    "hitch laser loner looser lose loses lover lower moran mormon pitch poser prophetic thrash "
    "witch".split()
)
_STEM_LENGTHS = range(4, 10)
_MAX_CACHED_WORDS = 100_000
# Prior probabilities, and their weight as a pseudo-count of occurrences.
_SEED_CHANCE = 0.8
_MISSPELT_CHANCE = 0.55
_BASE_CHANCE = 0.02
_PRIOR_USES = 2.0
# Whether fuzzy matches of mined terms are abusive depends on the language, so they share a prior.
_USE_POOLED_PRIOR = np.nan
_MIN_CHANCE, _EM_STEPS = 0.1, 40


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon with toxicity probabilities for exact and fuzzy matches of each term."""

    terms: list[Term]
    chances: np.ndarray
    base_chance: float = _BASE_CHANCE
    innocent: frozenset[str] = FUZZY_MATCH_EXCLUSIONS

    @cached_property
    def automaton(self) -> LexiconAutomaton:
        """The automaton that matches the terms, built once per Python worker."""
        return LexiconAutomaton(self.terms)


def build_lexicon_model(words: Sequence[str] = INSULTS) -> ToxicityModel:
    """Build an untrained model, allowing one edit for terms of 5+ letters and two for 9+."""
    probs = np.tile([_SEED_CHANCE, _MISSPELT_CHANCE], (len(words), 1))
    return ToxicityModel([_with_edit_tolerance(Term(word)) for word in words], probs)


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    words: Sequence[str] = INSULTS,
    max_examples: int = 40_000,
    max_terms: int = 3000,
) -> ToxicityModel:
    """Extend a lexicon of ``words`` and fit its probabilities to ``labels`` (``doc_id``, ``toxic``).

    Training samples at most ``max_examples`` labelled ids by hash and adds at most ``max_terms``
    terms. Null ids and labels are ignored. An id with multiple labels is toxic if any label is,
    and an id with multiple texts uses the first in sort order. Without labels, the result is the
    same as :func:`build_lexicon_model`.
    """
    examples_df = _sample_labelled_examples(docs, labels, max_examples)
    word_counts_df = materialize(
        map_partitions(
            examples_df,
            _count_words_by_label,
            "word string, toxic bigint, clean bigint",
        )
        .groupBy("word")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    )
    seed_model = build_lexicon_model(words)
    mined_terms = [
        term
        for term in _select_predictive_terms(word_counts_df, max_terms)
        if term.text not in words
    ]
    priors = np.vstack(
        [seed_model.chances, np.tile([0, _USE_POOLED_PRIOR], (len(mined_terms), 1))]
    )

    # Most mined terms merely co-occur with a toxic term. Prune them before fuzzy matching.
    exact_model = _fit_model(
        ToxicityModel([*map(Term, words), *mined_terms], priors), examples_df
    )
    retained_idx = np.flatnonzero(
        (exact_model.chances[:, 0] >= _MIN_CHANCE) | (priors[:, 0] > 0)
    )
    model = ToxicityModel(
        [_with_edit_tolerance(exact_model.terms[i]) for i in retained_idx],
        priors[retained_idx],
    )
    clean_words_df = word_counts_df.filter("clean > 1 AND clean > toxic").orderBy(
        desc("clean"), "word"
    )
    clean_words = clean_words_df.limit(_MAX_CACHED_WORDS).toArrow()["word"].to_pylist()
    exclusions = FUZZY_MATCH_EXCLUSIONS.union(
        filter(model.automaton.match, clean_words)
    )
    return _fit_model(replace(model, innocent=exclusions), examples_df)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` from 0 to 1 and its supporting ``cues``, using only each row's full ``text``.

    Each cue holds the ``word`` index, the matched ``term``, their edit distance (``edits``) and a
    ``context`` score. Null, empty or harmless texts get the model's base probability. Rows are
    scored independently without a shuffle, so duplicate rows get the same score.
    """
    return map_text_batches(
        docs,
        sanitize_text(),
        partial(_scores, _broadcast_model(docs, model)),
        "score double, cues array<struct<word bigint, term string, edits int, context double>>",
    )


def _broadcast_model(df: DataFrame, model: ToxicityModel) -> Broadcast:
    """Broadcast a copy of the model without its cached automaton."""
    return df.sparkSession.sparkContext.broadcast(replace(model))


def _with_edit_tolerance(term: Term) -> Term:
    return (
        term
        if term.is_stem
        else Term(term.text, (len(term.text) >= 5) + (len(term.text) >= 9))
    )


def _scores(shared: Broadcast, texts: pa.Array) -> Columns:
    model: ToxicityModel = shared.value
    clean_probs = np.full(len(texts), 1 - model.base_chance)
    cues = [[] for _ in clean_probs]
    for cue in find_cues(texts, model.automaton, model.innocent)[0]:
        clean_probs[cue.text] *= (
            1 - model.chances[cue.term, min(cue.edits, 1)]
        ) ** cue.context
        cues[cue.text].append(
            (cue.word, model.terms[cue.term].text, cue.edits, cue.context)
        )
    return {"score": 1 - clean_probs, "cues": cues}


def _sample_labelled_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return ``text`` and ``toxic`` for at most ``max_examples`` labelled documents."""
    sampled_labels_df = (
        labels.filter(col("doc_id").isNotNull() & col("toxic").isNotNull())
        .groupBy("doc_id")
        .agg(F.max(col("toxic").cast("boolean")).alias("toxic"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    labelled_df = Lookup(sampled_labels_df, "doc_id").join(
        docs.select("doc_id", "text"), "inner"
    )
    deduplicated_df = labelled_df.groupBy("doc_id", "toxic").agg(
        F.min(sanitize_text()).alias("text")
    )
    return materialize(deduplicated_df)


def _count_words_by_label(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Yield each word's document frequency in the toxic and clean examples of each text batch."""
    for batch in batches:
        for batch_slice in iter_text_batch_slices(batch["text"]):
            _, word_ids, vocabulary = tokenize_and_normalize(batch["text"][batch_slice])
            pairs = np.sort(word_ids.owners << 32 | word_ids.values)
            text_idx, word_idx = np.divmod(pairs[run_start_mask(pairs)], 1 << 32)
            is_toxic = batch["toxic"][batch_slice].to_numpy(zero_copy_only=False)[
                text_idx
            ]
            yield {
                "word": vocabulary,
                "toxic": np.bincount(word_idx[is_toxic], minlength=len(vocabulary)),
                "clean": np.bincount(word_idx[~is_toxic], minlength=len(vocabulary)),
            }


def _select_predictive_terms(word_counts_df: DataFrame, max_terms: int) -> list[Term]:
    """Select the words and stems most associated with toxic examples, by log-likelihood ratio.

    A stem pools the counts of all words that start with it.
    """
    total_toxic, total_clean, n_words = word_counts_df.agg(
        F.sum("toxic"), F.sum("clean"), F.count("*")
    ).first()
    if not total_toxic or not total_clean:
        return []
    toxic_rate = total_toxic / (total_toxic + total_clean)
    toxic = col("toxic")
    clean = col("clean")
    word = col("word")

    def log_likelihood_term(count: Column, expected_rate: float) -> Column:
        return when(
            count > 0, count * log(count / (toxic + clean) / expected_rate)
        ).otherwise(0.0)

    candidates = [make_struct(text=word, is_stem=lit(False))] + [
        make_struct(text=when(length(word) >= n, left(word, lit(n))), is_stem=lit(True))
        for n in _STEM_LENGTHS
    ]
    rows = (
        word_counts_df.select("toxic", "clean", inline(array(*candidates)))
        .filter("text != ''")
        .groupBy("text", "is_stem")
        .agg(
            F.sum(toxic).alias("toxic"),
            F.sum(clean).alias("clean"),
            count_if(toxic > 0).alias("n_forms"),
        )
        .filter("toxic > 2 * clean AND (NOT is_stem OR n_forms >= 3)")
        .withColumn(
            "surprise",
            log_likelihood_term(toxic, toxic_rate)
            + log_likelihood_term(clean, 1 - toxic_rate),
        )
        .filter(col("surprise") >= np.log(n_words))
        .orderBy(desc("surprise"), "text", "is_stem")
        .limit(max_terms)
        .collect()
    )
    terms = [Term(row["text"], is_stem=row["is_stem"]) for row in rows]
    stems = tuple(term.text for term in terms if term.is_stem)
    return [term for term in terms if term.is_stem or not term.text.startswith(stems)]


def _extract_term_counts(shared: Broadcast, texts: pa.Array) -> Columns:
    """Return each text's matches as flat indices into ``chances``, with context-weighted counts."""
    model: ToxicityModel = shared.value
    counters = [Counter() for _ in range(len(texts))]
    for cue in find_cues(texts, model.automaton, model.innocent)[0]:
        counters[cue.text][2 * cue.term + min(cue.edits, 1)] += cue.context
    return {
        "chance": [list(counts) for counts in counters],
        "uses": [list(counts.values()) for counts in counters],
    }


def _fit_model(prior: ToxicityModel, examples_df: DataFrame) -> ToxicityModel:
    """Fit probabilities to the examples by expectation-maximisation, smoothed towards ``prior``."""
    features = map_text_batches(
        examples_df,
        col("text"),
        partial(_extract_term_counts, _broadcast_model(examples_df, prior)),
        "chance array<int>, uses array<double>",
    )
    features = features.drop("text").toArrow().sort_by("doc_id")
    if not len(features):
        return prior
    is_toxic = features["toxic"].to_numpy()
    feature_lists, counts = (
        Lists.of_lists(features[name].combine_chunks()) for name in ("chance", "uses")
    )
    example_idx = feature_lists.owners
    feature_idx = feature_lists.values
    counts = counts.values

    prior_probs = prior.chances.flatten()
    is_pooled = np.isnan(prior_probs)
    total_counts = np.bincount(feature_idx, counts, len(prior_probs))
    probs = np.full(len(prior_probs), 0.5)
    base_prob = prior.base_chance
    for _ in range(_EM_STEPS):
        no_trigger_probs = np.exp(
            np.bincount(
                example_idx, counts * np.log1p(-probs[feature_idx]), len(is_toxic)
            )
        )
        posterior_scale = is_toxic / (1 - (1 - base_prob) * no_trigger_probs)
        expected_counts = (
            np.minimum(probs[feature_idx] * posterior_scale[example_idx], 1) * counts
        )
        toxic_counts = np.bincount(feature_idx, expected_counts, len(prior_probs))
        prior_probs[is_pooled] = _smoothed_probability(
            toxic_counts @ is_pooled, total_counts @ is_pooled, _MISSPELT_CHANCE
        )
        probs = _smoothed_probability(toxic_counts, total_counts, prior_probs)
        base_prob = _smoothed_probability(
            base_prob * posterior_scale.sum(), len(is_toxic), prior.base_chance
        )
    return replace(prior, chances=probs.reshape(-1, 2), base_chance=float(base_prob))


def _smoothed_probability(
    toxic_counts: np.ndarray, total_counts: np.ndarray, prior_probs: np.ndarray
) -> np.ndarray:
    return (toxic_counts + _PRIOR_USES * prior_probs) / (total_counts + _PRIOR_USES)
