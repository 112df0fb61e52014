"""Quality filters that compare each document with a reference profile for its language.

Each document is summarized by two histograms: character classes and its language's most frequent
words. Both are compared with the language profile by Jensen-Shannon distance. Only built-in Spark
functions are used, and assessing a document requires no shuffle.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    array_max,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    explode,
    get,
    greatest,
    grouping,
    least,
    length,
    lit,
    log2,
    median,
    octet_length,
    regexp_replace,
    replace,
    row_number,
    shiftleft,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from tillroll.functions.evaluation import evaluate_once, let
from tillroll.llm.columns import (
    make_struct,
    sanitize_text,
    with_struct_fields,
    join_lookup,
)
from tillroll.scaling.reuse import materialize

_WHITE_SPACE = r"\x20\x09-\x0D"
# Disjoint character classes, most frequent first. All other characters form one extra class.
CHARACTER_CLASSES = {
    "lower": r"\p{Ll}\p{Lo}\p{Lm}\p{M}",
    "space": _WHITE_SPACE,
    "upper": r"\p{Lu}\p{Lt}",
    "punctuation": r""".,;:'"\p{Pd}\p{Pi}\p{Pf}、。，""",
    "digit": r"\p{N}",
    "symbol": r"#*$%&|<>",
}
_SHARE_STEPS = 1000


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds that a document must meet.

    A document fails the base checks if it has fewer than ``min_words`` words, or if more than
    ``max_repeat_percent`` of them are in repeated 8-grams. Otherwise it is kept unless a distance
    exceeds its threshold. The thresholds are relaxed for short texts to allow for sampling noise,
    and distances are not computed for texts with fewer than ``min_words`` words.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    max_char_distance: float = 0.18
    max_word_distance: float = 0.22


def build_language_profiles(
    docs: DataFrame,
    n_common_words: int = 16,
    max_word_length: int = 5,
    min_documents: int = 20,
) -> DataFrame:
    """Build a reference profile for each ``lang`` in ``docs``, for :func:`assess_quality`.

    ``char_shares`` is the median share of each character class, which is robust to outliers.
    ``common_words`` are the language's function words: its most frequent words of up to
    ``max_word_length`` characters. ``word_counts`` holds their counts, followed by the count of all
    other words. A language needs at least ``min_documents`` non-empty texts. The row with a null
    ``lang`` holds the corpus-wide character shares.
    """
    texts = docs.select("lang", sanitize_text().alias("text")).filter("text != ''")
    shares = let(_count_character_classes(col("text")), _normalize_counts)
    # Quantize the shares so that the exact median's state stays bounded regardless of row count.
    quantized = [
        F.round(col("shares")[i] * _SHARE_STEPS)
        for i in range(len(CHARACTER_CLASSES) + 1)
    ]
    char_profiles = (
        texts.select("lang", evaluate_once(shares).alias("shares"))
        .rollup("lang")
        .agg(
            array(*(median(share) / _SHARE_STEPS for share in quantized)).alias(
                "char_shares"
            ),
            F.count("*").alias("n_documents"),
            grouping("lang").alias("pooled"),
        )
        .filter(f"n_documents >= {min_documents} AND (lang IS NOT NULL OR pooled = 1)")
    )
    word_profiles = _count_common_words(
        texts.filter("lang IS NOT NULL"), n_common_words, max_word_length
    )
    return materialize(char_profiles.drop("pooled").join(word_profiles, "lang", "left"))


def _count_common_words(
    texts: DataFrame, limit: int, max_word_length: int
) -> DataFrame:
    """Return each language's top short words, their counts, and the count of all other words."""
    short_word = when(length("word") <= max_word_length, col("word")).alias("word")
    counts = materialize(
        texts.select("lang", explode(_split_on_whitespace(col("text"))).alias("word"))
        .filter("word != ''")
        .groupBy("lang", short_word)
        .count()
    )
    # Each task applies the limit locally first, so no single task sorts a language's vocabulary.
    rank = row_number().over(Window.partitionBy("lang").orderBy(desc("count"), "word"))
    top_words = (
        counts.filter("word IS NOT NULL")
        .withColumn("place", rank)
        .filter(col("place") <= limit)
        .groupBy("lang")
        .agg(sort_array(collect_list(struct("place", "word", "count"))).alias("top"))
    )
    totals = counts.groupBy("lang").agg(F.sum("count").alias("total"))
    top_counts = col("top")["count"]
    other_count = col("total") - _array_sum(top_counts, "bigint")
    return top_words.join(totals, "lang").select(
        "lang",
        col("top.word").alias("common_words"),
        array_append(top_counts, other_count).alias("word_counts"),
    )


def assess_quality(
    docs: DataFrame, profiles: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add quality metrics and pass/fail flags to each row.

    The metrics are ``n_words`` (split on ASCII whitespace), ``word_chars``, ``n_symbols``,
    ``n_dup_lines`` (non-blank lines that duplicate an earlier line), ``n_repeat_words``,
    ``char_distance`` and ``word_distance``. ``base_failed`` flags rows that fail the base checks,
    and ``kept`` is the overall result. Null text is treated as empty, so it fails. A row whose
    ``lang`` is null or has no profile is compared only with the corpus-wide character shares.
    Distances that are not computed are null. Rows are assessed independently, so duplicate rows get
    the same result.
    """
    joined, profile_col = _join_language_profile(docs, profiles)
    return with_struct_fields(joined, _build_assessment(col(profile_col), rules)).drop(
        profile_col
    )


def drop_low_quality_documents(
    docs: DataFrame, profiles: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass :func:`assess_quality`, unchanged."""
    joined, profile_col = _join_language_profile(docs, profiles)
    return joined.filter(_build_assessment(col(profile_col), rules)["kept"]).drop(
        profile_col
    )


def _join_language_profile(
    docs: DataFrame, profiles: DataFrame
) -> tuple[DataFrame, str]:
    corpus_profile = profiles.filter("lang IS NULL").first()
    joined, profile_col = join_lookup(docs, col("lang"), profiles)
    profile = col(profile_col)
    fallback = lit(corpus_profile and corpus_profile["char_shares"]).cast(
        "array<double>"
    )
    reference = make_struct(
        char_shares=coalesce(profile["char_shares"], fallback),
        common_words=profile["common_words"],
        word_counts=profile["word_counts"],
    )
    return joined.withColumn(profile_col, reference), profile_col


def _build_assessment(reference: Column, rules: QualityRules) -> Column:
    def build_metrics(text: Column, words: Column, char_counts: Column) -> Column:
        count_by_class = {
            name: char_counts[i] for i, name in enumerate(CHARACTER_CLASSES)
        }
        counts = {
            "n_words": size(words),
            "word_chars": _array_sum(char_counts, "bigint") - count_by_class["space"],
            "n_symbols": count_by_class["symbol"],
            "n_dup_lines": _count_duplicate_lines(text),
            "n_repeat_words": _count_repeated_words(words),
        }
        compare = partial(_compare_histogram, size(words), max(rules.min_words, 1))
        word_counts = word_histogram(words, reference["common_words"])
        return make_struct(
            **{name: count.cast("bigint") for name, count in counts.items()},
            chars=compare(
                char_counts, reference["char_shares"], rules.max_char_distance
            ),
            words=compare(
                word_counts, reference["word_counts"], rules.max_word_distance
            ),
        )

    def apply_rules(metrics: Column) -> Column:
        n_words = metrics["n_words"]
        n_repeated = metrics["n_repeat_words"]
        failed = (n_words < rules.min_words) | (
            100 * n_repeated > rules.max_repeat_percent * n_words
        )
        is_outlier = coalesce(
            metrics["chars"]["too_far"] | metrics["words"]["too_far"], lit(False)
        )
        return (
            metrics.withField("base_failed", failed)
            .withField("kept", ~failed & ~is_outlier)
            .withField("char_distance", metrics["chars"]["distance"])
            .withField("word_distance", metrics["words"]["distance"])
            .dropFields("chars", "words")
        )

    def analyze_text(text: Column) -> Column:
        features = make_struct(
            words=_split_words(text), classes=_count_character_classes(text)
        )
        return let(features, lambda x: build_metrics(text, x["words"], x["classes"]))

    return let(let(sanitize_text(), analyze_text), apply_rules)


def _compare_histogram(
    n_words: Column, min_words: int, histogram: Column, reference: Column, limit: float
) -> Column:
    """Return ``distance`` and ``too_far``, or null if there is no reference or too few words."""
    # Sampling noise gives a squared distance of about 0.18 * bins / words; allow twice that.
    threshold = sqrt(limit**2 + 0.36 * size(reference) / n_words)
    result = let(
        let(histogram, lambda counts: jensen_shannon_distance(counts, reference)),
        lambda distance: make_struct(distance=distance, too_far=distance > threshold),
    )
    return when(reference.isNotNull() & (n_words >= min_words), result)


def jensen_shannon_distance(left: Column, right: Column) -> Column:
    """Return the Jensen-Shannon distance between two histograms over the same bins.

    The distance is 0 for identical distributions and 1 for disjoint ones.
    """

    def kl_term(p: Column, q: Column) -> Column:
        return when(p > 0, p * log2(2 * p / (p + q))).otherwise(0.0)

    terms = zip_with(
        _normalize_counts(left),
        _normalize_counts(right),
        lambda p, q: (kl_term(p, q) + kl_term(q, p)) / 2,
    )
    return sqrt(greatest(_array_sum(terms), lit(0.0)))


def _array_sum(values: Column, data_type: str = "double") -> Column:
    return aggregate(values, lit(0).cast(data_type), lambda acc, x: acc + x)


def _normalize_counts(counts: Column) -> Column:
    return let(
        _array_sum(counts),
        lambda total: transform(counts, lambda n: try_divide(n, total)),
    )


def _split_on_whitespace(text: Column) -> Column:
    """Split on ASCII whitespace, keeping empty strings. One literal delimiter avoids a regex."""
    for char in "\t\n\v\f\r":
        text = replace(text, lit(char), lit(" "))
    return split(text, " ")


def _split_words(text: Column) -> Column:
    return array_remove(_split_on_whitespace(text), "")


def _count_character_classes(text: Column) -> Column:
    """Count characters per class by removing each class in turn and comparing lengths.

    Spaces and a-z are removed first with cheaper operations, leaving little text for the Unicode
    patterns to scan.
    """

    def count_by_class(remaining: Column, classes: list[str]) -> Column:
        if not classes:
            return array(length(remaining))
        return let(
            regexp_replace(remaining, f"[{classes[0]}]+", ""),
            lambda stripped: concat(
                array(_char_length_diff(remaining, stripped)),
                count_by_class(stripped, classes[1:]),
            ),
        )

    def count_all_classes(without_spaces: Column) -> Column:
        def combine_counts(remaining: Column) -> Column:
            ascii_counts = array(
                _byte_length_diff(without_spaces, remaining),
                _byte_length_diff(text, without_spaces),
            )
            other_counts = count_by_class(remaining, list(CHARACTER_CLASSES.values()))
            return zip_with(
                other_counts, ascii_counts, lambda a, b: a + coalesce(b, lit(0))
            )

        return let(regexp_replace(without_spaces, "[a-z]+", ""), combine_counts)

    return let(replace(text, lit(" ")), count_all_classes)


def _char_length_diff(before: Column, after: Column) -> Column:
    return length(before) - length(after)


def _byte_length_diff(before: Column, after: Column) -> Column:
    return octet_length(before) - octet_length(after)


def word_histogram(words: Column, common_words: Column) -> Column:
    """Return the count of each of ``common_words`` in ``words``, then the count of all other words.

    Words must not contain ASCII whitespace. Those short enough to match are joined into one string,
    since removing a word from a string is much cheaper than comparing it with every array element.
    """

    def delimit(word: Column) -> Column:
        return concat(lit("\t"), word, lit(" "))

    def count_occurrences(text: Column, word: Column) -> Column:
        removed_bytes = _byte_length_diff(text, replace(text, delimit(word)))
        return (removed_bytes / octet_length(delimit(word))).cast("int")

    max_bytes = array_max(transform(common_words, lambda word: octet_length(word)))
    short_words = let(
        max_bytes, lambda n: F.filter(words, lambda word: octet_length(word) <= n)
    )
    common_counts = let(
        delimit(array_join(short_words, " \t")),
        lambda text: transform(
            common_words, lambda word: count_occurrences(text, word)
        ),
    )
    return let(
        common_counts,
        lambda counts: array_append(counts, size(words) - _array_sum(counts, "int")),
    )


def _count_duplicate_lines(text: Column) -> Column:
    non_blank_lines = F.filter(
        split(text, "\n"), lambda line: line.rlike(f"[^{_WHITE_SPACE}]")
    )
    return let(non_blank_lines, lambda lines: size(lines) - size(array_distinct(lines)))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated 8-grams. N-grams are compared as 64-bit hashes."""

    def double_ngram_width(ngram_hashes: Column, width: int) -> Column:
        def combine_hashes(values: Column) -> Column:
            next_values = F.slice(values, width + 1, size(values))
            return zip_with(
                values, next_values, lambda a, b: shiftleft(a, width).bitwiseXOR(b)
            )

        return let(ngram_hashes, combine_hashes)

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, idx: Column) -> Column:
            return ngram["hash"].isin(
                *(get(sorted_ngrams, idx + step)["hash"] for step in (-1, 1))
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        next_starts = F.slice(starts, 2, size(starts))
        widths = zip_with(
            starts,
            next_starts,
            lambda start, next_start: least(next_start - start, lit(8)),
        )
        return _array_sum(widths, "bigint")

    def count_from_hashes(ngram_hashes: Column) -> Column:
        ngrams = transform(
            ngram_hashes, lambda h, start: make_struct(hash=h, start=start)
        )
        has_duplicates = size(array_distinct(ngram_hashes)) < size(ngram_hashes)
        return when(
            has_duplicates,
            let(let(sort_array(ngrams), find_duplicate_starts), count_covered_words),
        )

    hashes = double_ngram_width(
        double_ngram_width(
            double_ngram_width(transform(words, lambda word: xxhash64(word)), 1), 2
        ),
        4,
    )
    full_ngram_hashes = F.slice(hashes, 1, greatest(size(words) - 7, lit(0)))
    return coalesce(let(full_ngram_hashes, count_from_hashes), lit(0))
