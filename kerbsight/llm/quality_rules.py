"""Quality rules with cutoffs calibrated to bound the false rejection rate of clean documents.

Each rule is a ratio of simple counts that is high for low-quality text. `calibrate_rules` learns
cutoffs from labelled documents (see `risk_control`), and `apply_rules` applies them to a corpus.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbsight.llm.arrays import run_ids, run_sums
from kerbsight.llm.risk_control import Cutoffs, RiskLimit, select_cutoffs
from kerbsight.llm.tasks import annotate, sanitize_text
from kerbsight.llm.words import Words, split_words

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SYMBOLS = r"[#*$%&|<>]"

COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_upper_words",
    "n_letterless_words",
    "n_echo_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
)

# Rule name -> (numerator column, denominator column).
RULES = {
    "symbols": ("n_symbols", "word_chars"),
    "upper_case": ("n_upper_words", "n_words"),
    "letterless": ("n_letterless_words", "n_words"),
    "echoes": ("n_echo_words", "n_words"),
    "repeated_phrases": ("n_repeat_words", "n_words"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
    "long_words": ("word_chars", "n_words"),
    "short_words": ("n_words", "word_chars"),
}


def with_text_counts(docs: DataFrame) -> DataFrame:
    """Add the `COUNTS` columns, computed over the full text. All are 0 for null or blank text.

    Words are split on ASCII whitespace. Lines are split on line feeds, and blank lines are ignored.

    - `word_chars`: code points in words. `n_symbols`: those that match `SYMBOLS`.
    - `n_upper_words`, `n_letterless_words`: all-uppercase words, and words with no letters.
    - `n_echo_words`: words that repeat the previous word.
    - `n_repeat_words`: words in any word trigram that occurs more than once in the text.
    - `n_dup_lines`: lines that duplicate an earlier line of the text.
    """
    return annotate(
        docs,
        _compute_text_counts,
        ", ".join(f"{name} long" for name in COUNTS),
        sanitize_text(),
    )


def calibrate_rules(
    counts: DataFrame,
    labels: DataFrame,
    stratum_col: str = "lang",
    limit: RiskLimit = RiskLimit(),
) -> Cutoffs:
    """Select cutoffs from the `with_text_counts` rows labelled with `quality` 1 (clean) or 0.

    The guarantee applies to clean documents that pass the fixed base checks. Null ids and quality
    labels are ignored. Documents with identical counts, such as duplicates, form one observation,
    which is clean if any of its labels is clean.
    """
    valid_labels = labels.filter(F.col("quality").isin(0, 1)).select(
        "doc_id", "quality"
    )
    observations = (
        counts.filter(~_fails_base_checks())
        .select("doc_id", F.col(stratum_col).cast("string").alias("stratum"), *COUNTS)
        .join(valid_labels.distinct(), "doc_id")
        .groupBy("stratum", *COUNTS)
        .agg((F.max("quality") == 1).alias("clean"))
        .select(
            "stratum",
            "clean",
            _rule_ratios().alias("values"),
            F.xxhash64(*COUNTS).alias("draw"),
        )
    )
    return select_cutoffs(observations, len(RULES), limit)


def apply_rules(
    counts: DataFrame, cutoffs: Cutoffs, stratum_col: str = "lang"
) -> DataFrame:
    """Add `base_failed`, the first `broken_rule` (if any) and `kept` to `with_text_counts` rows.

    A text fails the base checks if it has fewer than `MIN_WORDS` words (including null or empty
    text) or more than `MAX_REPEAT_PERCENT` percent repeated words. A ratio equal to its cutoff
    passes. Null and rare strata share the pooled cutoffs.
    """
    exceeded = F.zip_with(
        _rule_ratios(),
        cutoffs.of(F.col(stratum_col)),
        lambda ratio, cutoff: ratio > cutoff,
    )
    broken_rule = F.get(
        F.lit(list(RULES)), F.array_position(exceeded, True).cast("int") - 1
    )
    results = counts.withColumns(
        {"base_failed": _fails_base_checks(), "broken_rule": broken_rule}
    )
    return results.withColumn("kept", ~F.col("base_failed") & F.isnull("broken_rule"))


def _fails_base_checks() -> Column:
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    return (F.col("n_words") < MIN_WORDS) | is_repetitive


def _rule_ratios() -> Column:
    return F.array(
        *(
            F.col(numerator) / F.greatest(denominator, F.lit(1))
            for numerator, denominator in RULES.values()
        )
    )


def _compute_text_counts(texts: pa.Array) -> list[np.ndarray]:
    words = split_words(texts)
    word_metrics = (
        pc.utf8_length(words.distinct),
        pc.count_substring_regex(words.distinct, SYMBOLS),
        pc.utf8_is_upper(words.distinct),
        pc.invert(pc.match_substring_regex(words.distinct, r"\pL")),
    )
    text_totals = [
        run_sums(values.to_numpy(False)[words.codes], words.lengths)
        for values in word_metrics
    ]
    repeats_previous = np.diff(_per_text_word_ids(words), prepend=-1) == 0

    lines = Words.among(pc.split_pattern(texts, "\n"), _has_word)
    distinct_line_text_ids = np.unique(_per_text_word_ids(lines)) // max(
        len(lines.distinct), 1
    )
    return [
        words.lengths,
        *text_totals,
        run_sums(repeats_previous, words.lengths),
        run_sums(_in_repeated_window(words), words.lengths),
        lines.lengths,
        lines.lengths - np.bincount(distinct_line_text_ids, minlength=len(texts)),
    ]


def _has_word(lines: pa.Array) -> pa.Array:
    return pc.not_equal(pc.ascii_trim_whitespace(lines), "")


def _per_text_word_ids(words: Words) -> np.ndarray:
    """Return an id for each word occurrence that identifies its (text, word) pair."""
    return run_ids(words.lengths) * len(words.distinct) + words.codes


def _in_repeated_window(words: Words) -> np.ndarray:
    text_ids = run_ids(words.lengths)
    starts = np.flatnonzero(text_ids[:-2] == text_ids[2:])
    ngram_ids = _per_text_word_ids(words)[starts]
    # Re-encode after each word to keep the n-gram ids collision-free and within 64 bits.
    for offset in (1, 2):
        extended_ids = ngram_ids * len(words.distinct) + words.codes[starts + offset]
        ngram_ids = (
            pc.dictionary_encode(extended_ids).indices.to_numpy().astype(np.int64)
        )
    repeated_starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    repeat_mask = np.zeros(len(text_ids), bool)
    repeat_mask[repeated_starts[:, None] + np.arange(3)] = True
    return repeat_mask
