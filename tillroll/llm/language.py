"""Language identification with support for multilingual documents.

Based on Lui, Lau and Baldwin, "Automatic detection and language identification of multilingual
documents" (TACL 2014), using expectation-maximisation (EM) instead of sampling. Each word is
assumed to come from one language and is scored by the likelihood of its byte n-grams. EM estimates
a document's language proportions, and a language is selected only if its log-likelihood gain
exceeds a penalty.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, struct

from tillroll.llm.arrays import Lists
from tillroll.llm.columns import sanitize_text
from tillroll.llm.tasks import (
    Columns,
    map_partitions,
    iter_text_batch_slices,
    map_text_batches,
)
from tillroll.llm.words import (
    LETTERS,
    Words,
    eight_byte_windows,
    normalize_texts,
    to_padded_bytes,
)

UNDETERMINED = "und"
# Limit the number of float32 weights, because the model is collected to the driver and broadcast.
MAX_WEIGHTS = 1 << 24

_NGRAM_ORDERS = (1, 2, 3, 4, 5)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BACKGROUND_SHARE = 0.01
_MIN_LOG_LIKELIHOOD = -15.0
_MAX_STEPS, _TOLERANCE = 50, 2e-3


@dataclass(frozen=True)
class LanguageModel:
    """Log-likelihoods of hashed n-grams, with one row of weights per language."""

    languages: list[str]
    weights: np.ndarray


def train_language_model(docs: DataFrame, hash_bits: int = 17) -> LanguageModel:
    """Train a model by counting ``text`` n-grams per ``lang`` in ``2 ** hash_bits`` hash buckets.

    Rows with a null ``lang`` or no letters are ignored, and duplicate rows are counted each time.
    Raises ``ValueError`` if there are more languages than ``MAX_WEIGHTS`` allows (128 by default).
    """
    labelled = docs.filter(col("lang").isNotNull()).select(
        "lang", sanitize_text().alias("text")
    )
    max_languages = MAX_WEIGHTS >> hash_bits
    ngram_counts = (
        map_partitions(
            labelled,
            partial(_count_ngrams, hash_bits),
            "lang string, bucket int, n bigint",
        )
        .groupBy("lang", "bucket")
        .agg(F.sum("n").alias("n"))
        .groupBy("lang")
        .agg(collect_list(struct("bucket", "n")).alias("counts"))
        .select("lang", "counts.bucket", "counts.n")
        .orderBy("lang")
        .limit(max_languages + 1)
        .toArrow()
    )
    if len(ngram_counts) > max_languages:
        raise ValueError(
            f"more than {max_languages} languages; lower hash_bits or clean the lang column"
        )
    probs = np.zeros((len(ngram_counts), 1 << hash_bits))
    for lang_probs, buckets, counts in zip(
        probs, ngram_counts["bucket"], ngram_counts["n"]
    ):
        lang_probs[buckets.values.to_numpy()] = counts.values.to_numpy()
        lang_probs /= lang_probs.sum()
    # Smooth with a common floor so unseen n-grams don't favour languages with little training data.
    weights = np.log(
        (1 - _BACKGROUND_SHARE) * probs + _BACKGROUND_SHARE / (1 << hash_bits)
    )
    weights[:, 0] = 0
    return LanguageModel(ngram_counts["lang"].to_pylist(), weights.astype(np.float32))


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    penalty: float = 8.0,
    penalty_per_word: float = 0.02,
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``languages``, based only on each row's full ``text``.

    ``languages`` lists the selected languages with their word shares in descending order, and
    ``lang_pred`` is the top language. Each additional language must improve the log-likelihood by
    more than ``penalty`` plus ``penalty_per_word`` per word. ``score`` is the top share times the
    probability of the selected languages under a monolingual model. Ties are broken by language
    sort order. Null text, text without letters or an empty model produces ``und``, a score of 0
    and an empty list. Rows are processed independently, without a shuffle.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return map_text_batches(
        docs,
        sanitize_text(),
        partial(_predict_batch, broadcast_model, penalty, penalty_per_word),
        "lang_pred string, score double, languages array<struct<lang string, share double>>",
    )


def _ngram_buckets(words: Lists, hash_bits: int) -> Iterator[np.ndarray]:
    """For each order, yield the n-gram bucket at every byte offset (0 if it overruns the word)."""
    windows = eight_byte_windows(words.values).copy()
    remaining_bytes = np.repeat(words.offsets[1:], words.sizes) - np.arange(
        len(windows)
    )
    for order in _NGRAM_ORDERS:
        hashes = (windows & ((1 << 8 * order) - 1)) * _HASH_MULTIPLIER
        yield (hashes >> (64 - hash_bits)).view(np.int64) * (remaining_bytes >= order)


def _count_ngrams(
    hash_bits: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in batches:
        for language in pc.unique(batch["lang"]):
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            counts = np.zeros(1 << hash_bits)
            for batch_slice in iter_text_batch_slices(texts):
                word_ids, vocabulary = Words(
                    normalize_texts(texts[batch_slice]), LETTERS
                ).numbered()
                words = to_padded_bytes(vocabulary)
                frequencies = np.repeat(
                    np.bincount(word_ids.values).astype(float), words.sizes
                )
                for buckets in _ngram_buckets(words, hash_bits):
                    counts += np.bincount(buckets, frequencies, len(counts))
            nonzero_buckets = np.flatnonzero(counts[1:]) + 1
            yield {
                "lang": pa.repeat(language, len(nonzero_buckets)),
                "bucket": nonzero_buckets,
                "n": counts[nonzero_buckets],
            }


def _word_log_likelihoods(model: LanguageModel, vocabulary: pa.Array) -> np.ndarray:
    """Return a word-by-language log-likelihood matrix, relative to each word's top language."""
    words = to_padded_bytes(vocabulary)
    hash_bits = model.weights.shape[1].bit_length() - 1
    buckets_by_order = list(_ngram_buckets(words, hash_bits))
    log_likelihoods = np.empty((len(vocabulary), len(model.languages)), np.float32)
    for lang_index, weights in enumerate(model.weights):
        byte_scores = sum(weights.take(buckets) for buckets in buckets_by_order)
        log_likelihoods[:, lang_index] = np.add.reduceat(
            byte_scores, words.offsets[:-1]
        )
    # All n-gram orders cover the same bytes, so average their scores to avoid double counting.
    relative = (
        log_likelihoods - log_likelihoods.max(axis=1, keepdims=True, initial=-np.inf)
    ) / len(_NGRAM_ORDERS)
    return np.maximum(relative, _MIN_LOG_LIKELIHOOD)


def _predict_batch(
    shared: Broadcast, penalty: float, penalty_per_word: float, texts: pa.Array
) -> Columns:
    model: LanguageModel = shared.value
    word_ids, vocabulary = Words(normalize_texts(texts), LETTERS).numbered()
    log_likelihoods = _word_log_likelihoods(model, vocabulary)
    predictions = []
    for words, has_letter in zip(
        word_ids.each(), pc.match_substring_regex(texts, r"\pL").to_pylist()
    ):
        if not (has_letter and len(words) and model.languages):
            predictions.append((UNDETERMINED, 0.0, []))
            continue
        shares, confidence = infer_mixture(
            log_likelihoods[words], penalty + penalty_per_word * len(words)
        )
        ranking = np.argsort(-shares, kind="stable")[: np.count_nonzero(shares)]
        mixture = [
            (model.languages[lang_index], float(shares[lang_index]))
            for lang_index in ranking
        ]
        predictions.append(
            (mixture[0][0], min(mixture[0][1] * confidence, 1.0), mixture)
        )
    return dict(zip(("lang_pred", "score", "languages"), map(list, zip(*predictions))))


def infer_mixture(
    log_likelihoods: np.ndarray, penalty: float
) -> tuple[np.ndarray, float]:
    """Estimate a document's language shares from its word-by-language log-likelihoods.

    Uses greedy forward selection, starting from the most likely single language. Candidates are
    tried in descending order of their weight in the full mixture, until one fails to improve the
    log-likelihood by more than ``penalty``. Unselected languages get a share of 0. Also returns
    the probability that the selection includes the true language if the document is monolingual.
    """
    log_likelihoods = log_likelihoods.astype(np.float64)
    likelihoods = np.exp(log_likelihoods)
    monolingual_scores = np.ones(len(log_likelihoods)) @ log_likelihoods
    selected = [int(monolingual_scores.argmax())]
    shares = np.ones(1)
    best_score = monolingual_scores.max()
    for candidate in np.argsort(
        -_fit_mixture_weights(likelihoods)[0], kind="stable"
    ).tolist():
        if candidate not in selected:
            new_shares, new_score = _fit_mixture_weights(
                likelihoods[:, [*selected, candidate]]
            )
            if new_score - best_score <= penalty:
                break
            selected = [*selected, candidate]
            shares = new_shares
            best_score = new_score
    odds = np.exp(monolingual_scores - monolingual_scores.max())
    return np.bincount(selected, shares, len(monolingual_scores)), float(
        odds[selected].sum() / odds.sum()
    )


def _fit_mixture_weights(likelihoods: np.ndarray) -> tuple[np.ndarray, float]:
    """Fit maximum-likelihood mixture weights with EM and return them with the log-likelihood."""
    n_words, n_languages = likelihoods.shape
    shares = np.full(n_languages, 1 / n_languages)
    for _ in range(_MAX_STEPS):
        prev_shares = shares
        shares = shares * ((1 / (likelihoods @ shares)) @ likelihoods) / n_words
        if np.abs(shares - prev_shares).max() < _TOLERANCE:
            break
    return shares, float(np.log(likelihoods @ shares).sum())
