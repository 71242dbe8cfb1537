"""Quality filters with adaptive thresholds per language and source.

Typical word length and symbol frequency vary by language and source, so no fixed threshold suits every group. Each
signal gets a quantile sketch per language and source, and a document fails if it is an outlier within its group.
Unlike a fixed percentile cutoff, these outlier thresholds (fences) reject almost nothing from a clean group.

Spread is estimated from the median and the nearer quartile of the group's deduplicated texts. If a third of them
are low quality, they can skew one quartile, but not both or the median. Duplicates carry no extra weight.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from starloom.llm import sketches
from starloom.llm.batches import with_kernel_columns, repartition_if_small
from starloom.llm.words import HASH_MULTIPLIER, TokenizedBatch
from starloom.plans.joins import broadcast_if_small
from starloom.plans.lineage import checkpoint, stash
from starloom.plans.steps import Sql, add_columns, first_row_per_group, aggregate_by

SYMBOLS = b"#*$%&|<>"
REPEAT_NGRAM_SIZE = 5
METRIC_FIELDS = """n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint,
              n_stutters bigint, n_letterless bigint"""

# Rejected regardless of group: fewer than 10 words, or more than 20% of words in repeated n-grams.
BASE_RULE = "n_words < 10 OR 100 * n_repeat_words > 20 * n_words"

QUARTILES = {"low": 0.25, "median": 0.5, "high": 0.75}

# Estimated width of a group's central 80%: 3.8 times the median-to-quartile distance for a normal distribution.
ROBUST_SPREAD_EXPR = "3.8d * least(median - low, high - median)"

# Distance from the edge of the central range to the threshold, in multiples of the spread.
FENCE_MULTIPLIER = 3.0
MIN_GROUP_DOCS = 50


@dataclass(frozen=True)
class QualitySignal:
    """A ratio that flags low-quality text when it is too high or, if `two_sided`, too low.

    `fallback_width` is used when the group's spread is zero.
    """

    name: str
    value: Sql
    fallback_width: float
    two_sided: bool = False


QUALITY_SIGNALS = (
    QualitySignal(
        "word_length", "try_divide(word_chars, n_words)", 0.75, two_sided=True
    ),
    QualitySignal("symbols", "try_divide(n_symbols, n_words)", 0.02),
    QualitySignal("duplicate_lines", "try_divide(n_dup_lines, n_words)", 0.01),
    QualitySignal("repeated_words", "try_divide(n_repeat_words, n_words)", 0.05),
    QualitySignal("stutter", "try_divide(n_stutters, n_words)", 0.12),
    QualitySignal("letterless_words", "try_divide(n_letterless, n_words)", 0.2),
)


def compute_text_metrics(docs_df: DataFrame) -> DataFrame:
    """Replace `text` with `text_hash`, the text metrics, and a `base_failed` flag from the base rule.

    Metrics:
        n_words: total words.
        word_chars: total code points in those words.
        n_symbols: occurrences of the characters in SYMBOLS.
        n_dup_lines: non-blank lines that duplicate an earlier line.
        n_repeat_words: words in any 5-gram that occurs more than once in the text.
        n_stutters: words identical to the previous word.
        n_letterless: ASCII-only words that contain no letter.
    """
    hashed_df = add_columns(
        repartition_if_small(docs_df).drop("text_hash"), text_hash="xxhash64(text)"
    )
    metrics_df = with_kernel_columns(
        hashed_df, _compute_batch_metrics, METRIC_FIELDS, drop=("text", "base_failed")
    )
    return add_columns(metrics_df, base_failed=BASE_RULE)


def build_signal_sketches(
    metrics_df: DataFrame, signals: Sequence[QualitySignal] = QUALITY_SIGNALS
) -> DataFrame:
    """Build a quantile sketch per lang, source and signal from the deduplicated texts that pass the base rule."""
    deduplicated_df = metrics_df.filter("NOT base_failed").dropDuplicates(
        ["lang", "source", "text_hash"]
    )
    signal_values_df = deduplicated_df.selectExpr(
        "lang", "source", f"explode({_signal_map_expr(signals)}) AS (signal, value)"
    )
    return sketches.build_sketches(
        signal_values_df, ["lang", "source", "signal"], "value"
    )


def compute_thresholds(
    sketches_df: DataFrame,
    signals: Sequence[QualitySignal] = QUALITY_SIGNALS,
    fence_multiplier: float = FENCE_MULTIPLIER,
    min_docs: int = MIN_GROUP_DOCS,
) -> DataFrame:
    """Return one row per lang and source with `fences`, a map from each signal to its inclusive bounds.

    A group with fewer than `min_docs` distinct texts falls back to the merged sketch for its language, or to the
    global sketch if that is also too small.
    """
    scopes_expr = "array(to_json(struct(lang, source, 0 AS level)), to_json(struct(lang, 1 AS level)), 'all')"
    scoped_df = sketches_df.selectExpr(
        "*", f"posexplode({scopes_expr}) AS (level, scope)"
    )
    candidate_scopes_df = scoped_df.select(
        "lang", "source", "signal", "level", "scope"
    ).distinct()
    quartiles_df = candidate_scopes_df.join(
        sketches.estimate_quantiles(scoped_df, ["scope", "signal"], **QUARTILES),
        ["scope", "signal"],
    )
    selected_df = first_row_per_group(
        quartiles_df.filter(f"n_values >= {min_docs} OR scope = 'all'"),
        ["lang", "source", "signal"],
        "level",
    )

    def build_bounds_expr(signal: QualitySignal) -> Sql:
        margin = f"({ROBUST_SPREAD_EXPR} / 2 + {fence_multiplier}d * coalesce(nullif({ROBUST_SPREAD_EXPR}, 0d), {signal.fallback_width}d))"
        return f"struct({f'median - {margin}' if signal.two_sided else '0d'} AS lowest, median + {margin} AS highest)"

    when_clauses = " ".join(
        f"WHEN '{signal.name}' THEN {build_bounds_expr(signal)}" for signal in signals
    )
    fences_expr = f"map_from_entries(collect_list(struct(signal, CASE signal {when_clauses} END)))"
    return aggregate_by(selected_df, ["lang", "source"], fences=fences_expr)


def evaluate_quality(
    docs_df: DataFrame,
    signals: Sequence[QualitySignal] = QUALITY_SIGNALS,
    fence_multiplier: float = FENCE_MULTIPLIER,
    min_docs: int = MIN_GROUP_DOCS,
) -> DataFrame:
    """Evaluate documents (text, lang, source) against the base rule and their language and source's thresholds.

    Returns every input row without `text`, adding the columns from `compute_text_metrics`, `failed_signals` and
    `kept`; these overwrite columns of the same name. Null or blank text has no words and fails the base rule. A null
    lang or source is treated as a regular group. Duplicate texts count once towards their group's thresholds, bounds
    are inclusive, texts are never truncated, and empty input returns an empty result.
    """
    metrics_df = stash(
        compute_text_metrics(docs_df.drop("failed_signals", "kept")).selectExpr(
            "struct(*) AS row"
        )
    )
    sketches_df = checkpoint(build_signal_sketches(metrics_df.select("row.*"), signals))
    join_key_expr = "struct(lang, source) AS key"
    thresholds_df = checkpoint(
        compute_thresholds(sketches_df, signals, fence_multiplier, min_docs).selectExpr(
            join_key_expr, "fences"
        )
    )
    signal_values_df = metrics_df.select("row.*").selectExpr(
        "struct(*) AS row", join_key_expr, f"{_signal_map_expr(signals)} AS seen"
    )
    outlier_predicate = "(name, value) -> NOT row.base_failed AND value NOT BETWEEN fences[name].lowest AND fences[name].highest"
    evaluated_df = add_columns(
        signal_values_df.join(broadcast_if_small(thresholds_df), "key", "left"),
        failed_signals=f"map_keys(map_filter(seen, {outlier_predicate}))",
        kept="NOT row.base_failed AND size(failed_signals) = 0",
    )
    return evaluated_df.select("row.*", "failed_signals", "kept")


def _signal_map_expr(signals: Sequence[QualitySignal]) -> Sql:
    return (
        "map("
        + ", ".join(f"'{signal.name}', double({signal.value})" for signal in signals)
        + ")"
    )


def _compute_batch_metrics(texts: pa.Array) -> list[np.ndarray]:
    words = TokenizedBatch(texts)

    def count_bytes(byte_mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(byte_mask), words.text_offsets))

    is_symbol = np.isin(np.arange(256), list(SYMBOLS))
    # Count code points by subtracting UTF-8 continuation bytes (10xxxxxx).
    word_chars = words.per_text(words.ends - words.starts) - count_bytes(
        words.data >> 6 == 2
    )
    repetition_counts = [
        _count_duplicate_lines(texts),
        _count_repeated_ngram_words(words),
        _count_consecutive_duplicates(words),
    ]
    return [
        words.counts,
        word_chars,
        count_bytes(is_symbol[words.data]),
        *repetition_counts,
        _count_non_alpha_words(words),
    ]


def _count_consecutive_duplicates(words: TokenizedBatch) -> np.ndarray:
    return words.per_text(
        (np.diff(words.ids, prepend=-1) == 0)
        & (np.diff(words.text_of, prepend=-1) == 0)
    )


def _count_non_alpha_words(words: TokenizedBatch) -> np.ndarray:
    is_alpha_or_non_ascii = np.array(
        [byte > 127 or chr(byte).isalpha() for byte in range(256)]
    )
    return words.per_text(
        ~np.logical_or.reduceat(is_alpha_or_non_ascii[words.data], words.starts)
    )


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines_by_text = pc.split_pattern(texts, b"\n")
    lines = pa.table(
        {"text": pc.list_parent_indices(lines_by_text), "line": lines_by_text.flatten()}
    )
    lines = lines.filter(pc.match_substring_regex(lines["line"], r"[^ \t-\r]"))
    distinct_lines = lines.group_by(["text", "line"], use_threads=False).aggregate([])
    n_lines, n_distinct = (
        np.bincount(table["text"].to_numpy(), minlength=len(texts))
        for table in (lines, distinct_lines)
    )
    return n_lines - n_distinct


def _count_repeated_ngram_words(words: TokenizedBatch) -> np.ndarray:
    """Count each text's words in repeated n-grams. Candidates are found by hash, then verified by word ids."""
    ngram_starts = words.windows(REPEAT_NGRAM_SIZE)
    hashes = (
        words.window_hashes(REPEAT_NGRAM_SIZE)
        + words.text_of.astype(np.uint64) * HASH_MULTIPLIER
    )[ngram_starts]
    sorted_hashes = np.sort(hashes)
    duplicate_hashes = pa.array(
        np.unique(sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]])
    )
    ngram_starts = ngram_starts[
        pc.is_in(pa.array(hashes), duplicate_hashes).to_numpy(zero_copy_only=False)
    ]
    ngram_keys = np.stack(
        [
            words.text_of[ngram_starts],
            *(words.ids[ngram_starts + offset] for offset in range(REPEAT_NGRAM_SIZE)),
        ]
    )
    sort_order = np.lexsort(ngram_keys)
    match_indices = np.flatnonzero(
        (np.diff(ngram_keys[:, sort_order]) == 0).all(axis=0)
    )
    repeated_starts = ngram_starts[
        sort_order[np.concatenate([match_indices, match_indices + 1])]
    ]
    return words.per_text(
        words.covered(repeated_starts, repeated_starts + REPEAT_NGRAM_SIZE)
    )
