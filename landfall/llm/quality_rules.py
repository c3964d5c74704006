"""Rule-based quality filtering whose thresholds adapt to each language and source.

Metric distributions vary: German words are longer than English ones, and forums use more symbols
than newspapers. Each metric is therefore sketched per group, and a document fails only if it lies
far outside its own group's quartiles. Unlike a percentile cutoff, this drops nothing from a clean
source. The implementation uses only built-in Spark expressions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions.evaluation import bind_value
from landfall.functions.names import quoted
from landfall.llm.frames import join_results, temp_column_name
from landfall.llm.quantile_sketches import merge, estimate_quantiles, build_sketches
from landfall.llm.texts import sanitize_text
from landfall.storage import materialize

WHITE_SPACE = r"\x20\x09-\x0D"
SYMBOLS = "[#*$%&|<>]"
REPEAT_WORDS = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

GROUP_COLUMNS = ("lang", "source")
# Smaller groups fall back to their parent group's thresholds: the language, then the whole corpus.
MIN_GROUP_DOCUMENTS = 50
# Tukey's fences for extreme outliers lie this many interquartile ranges beyond the quartiles.
IQR_MULTIPLIER = 3.0


@dataclass(frozen=True)
class QualityRule:
    """A SQL metric over the counts from :func:`count_words`, with bounds on its thresholds.

    A threshold is at least ``min_margin`` from its quartile, since most documents in a group may
    have an identical value. It is at most ``max_margin`` from the median, so a source in which a
    third of the documents are low quality doesn't loosen its own thresholds.
    """

    name: str
    metric: str
    min_margin: float
    max_margin: float
    two_sided: bool = False


QUALITY_RULES = (
    QualityRule("word_length", "word_chars / n_words", 2.0, 4.0, two_sided=True),
    QualityRule("symbols_per_word", "n_symbols / n_words", 0.1, 0.3),
    QualityRule("duplicate_lines", "n_dup_lines / n_lines", 0.35, 0.5),
    QualityRule("repeated_words", "n_repeat_words / n_words", 0.25, 0.3),
    QualityRule("capitals", "n_capitals / word_chars", 0.2, 0.4),
)


def count_words(docs_df: DataFrame, text_column: str = "text") -> DataFrame:
    """Add the count columns used by the rules, and ``base_failed``. Null text yields zero counts.

    * ``n_words``, split on ASCII whitespace, and ``word_chars``, their total code points;
    * ``n_symbols`` and ``n_capitals``, the symbol and uppercase character counts;
    * ``n_lines``, the non-blank lines, and ``n_dup_lines``, those that duplicate an earlier line;
    * ``n_repeat_words``, the words covered by an 8-gram that occurs more than once in the text.

    Regardless of group, a text fails if it has under 20 words or repeated 8-grams cover over 30%
    of them. Existing columns with these names are overwritten.
    """
    sanitized_col = temp_column_name()
    words_col = temp_column_name()
    lines_col = temp_column_name()
    tokenized_df = docs_df.withColumn(
        sanitized_col, sanitize_text(text_column)
    ).withColumns(
        {
            words_col: F.regexp_extract_all(
                sanitized_col, F.lit(f"[^{WHITE_SPACE}]+"), 0
            ),
            lines_col: F.filter(
                F.split(sanitized_col, "\n"),
                lambda line: line.rlike(f"[^{WHITE_SPACE}]"),
            ),
        }
    )
    counts = {
        "n_words": F.size(words_col),
        "word_chars": F.length(F.array_join(words_col, "")),
        "n_symbols": F.regexp_count(sanitized_col, F.lit(SYMBOLS)),
        "n_capitals": F.regexp_count(sanitized_col, F.lit(r"\p{Lu}")),
        "n_lines": F.size(lines_col),
        "n_dup_lines": F.size(lines_col) - F.size(F.array_distinct(lines_col)),
        "n_repeat_words": _count_words_in_repeated_windows(F.col(words_col)),
    }
    counts_df = tokenized_df.withColumns(
        {name: count.cast("bigint") for name, count in counts.items()}
    )
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    base_failed = (F.col("n_words") < MIN_WORDS) | is_repetitive
    return counts_df.withColumn("base_failed", base_failed).drop(
        sanitized_col, words_col, lines_col
    )


def _count_words_in_repeated_windows(words: Column) -> Column:
    def build_window(_: Column, start: Column) -> Column:
        return F.array_join(F.slice(words, start + 1, REPEAT_WORDS), " ")

    def count_repeated_words(windows: Column) -> Column:
        indexed_windows = F.transform(
            windows, lambda w, i: F.struct(w.alias("window"), i.alias("start"))
        )
        starts = bind_value(
            F.sort_array(indexed_windows), _find_duplicate_window_starts
        )
        has_duplicates = F.size(F.array_distinct(windows)) < F.size(windows)
        return F.when(
            has_duplicates, bind_value(starts, _count_covered_words)
        ).otherwise(0)

    first_words = F.slice(
        words, 1, F.greatest(F.size(words) - REPEAT_WORDS + 1, F.lit(0))
    )
    return bind_value(F.transform(first_words, build_window), count_repeated_words)


def _find_duplicate_window_starts(ordered: Column) -> Column:
    def is_duplicate(entry: Column, index: Column) -> Column:
        prev_entry = F.get(ordered, index - 1)
        next_entry = F.get(ordered, index + 1)
        return (entry["window"] == prev_entry["window"]) | (
            entry["window"] == next_entry["window"]
        )

    return F.sort_array(F.filter(ordered, is_duplicate)["start"])


def _count_covered_words(starts: Column) -> Column:
    increments = F.transform(
        starts, lambda s, i: F.least(s - F.get(starts, i - 1), F.lit(REPEAT_WORDS))
    )
    return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)


def sketch_metrics(
    counts_df: DataFrame,
    groups: Sequence[str] = GROUP_COLUMNS,
    rules: Sequence[QualityRule] = QUALITY_RULES,
) -> DataFrame:
    """Build a quantile sketch per ``group`` and ``rule`` from documents that pass the base checks."""
    values = F.explode(_build_rule_map(rules, lambda rule: F.expr(rule.metric))).alias(
        "rule", "value"
    )
    metrics_df = counts_df.filter(~F.col("base_failed")).select(
        _group_key(groups).alias("group"), values
    )
    return build_sketches(metrics_df, ["group", "rule"], "value")


def compute_adaptive_thresholds(
    sketches_df: DataFrame,
    rules: Sequence[QualityRule] = QUALITY_RULES,
    min_group_documents: int = MIN_GROUP_DOCUMENTS,
) -> DataFrame:
    """Return the allowed range of each metric per group, as ``group, rule, low, high``."""
    group, rule = F.col("group"), F.col("rule")
    prefixes = F.transform(
        F.sequence(F.lit(0), F.size(group)), lambda n: F.slice(group, 1, n)
    )
    scoped_df = sketches_df.withColumn("scope", F.explode(prefixes))
    keys = ["scope", "rule"]
    quartiles_df = estimate_quantiles(
        merge(scoped_df, keys), keys, {"q1": 0.25, "median": 0.5, "q3": 0.75}
    )
    eligible_df = quartiles_df.filter(
        (F.col("count") >= min_group_documents) | (F.size("scope") == 0)
    )
    most_specific_df = (
        scoped_df.select("group", *keys)
        .distinct()
        .join(eligible_df, keys)
        .groupBy(group, rule)
        .agg(F.max_by(F.struct("q1", "median", "q3"), F.size("scope")).alias("chosen"))
    )
    q1, median, q3 = (F.col("chosen")[name] for name in ("q1", "median", "q3"))
    margin = F.greatest(
        IQR_MULTIPLIER * (q3 - q1), _build_rule_map(rules, lambda r: r.min_margin)[rule]
    )
    max_margin = _build_rule_map(rules, lambda r: r.max_margin)[rule]
    two_sided = _build_rule_map(rules, lambda r: r.two_sided)[rule]
    low = F.when(two_sided, F.greatest(q1 - margin, median - max_margin)).otherwise(0.0)
    high = F.least(q3 + margin, median + max_margin)
    return most_specific_df.select(group, rule, low.alias("low"), high.alias("high"))


def apply_quality_rules(
    counts_df: DataFrame,
    *,
    groups: Sequence[str] = GROUP_COLUMNS,
    rules: Sequence[QualityRule] = QUALITY_RULES,
    min_group_documents: int = MIN_GROUP_DOCUMENTS,
) -> DataFrame:
    """Add ``failed_rules`` and ``kept`` to the result of :func:`count_words`.

    The input is materialized once and read twice, so drop unneeded columns first. Documents that
    failed the base checks have ``kept`` set to false and empty ``failed_rules``. A null language
    or source forms its own group, duplicate rows are each counted, and thresholds are inclusive.
    Existing columns with the output names are overwritten.
    """
    counts_df = materialize(counts_df)
    thresholds_col = temp_column_name()
    sketches_df = materialize(sketch_metrics(counts_df, groups, rules))
    thresholds_df = compute_adaptive_thresholds(sketches_df, rules, min_group_documents)
    bounds_by_rule = F.map_from_entries(
        F.collect_list(F.struct("rule", F.struct("low", "high")))
    )
    lookup_df = materialize(
        thresholds_df.groupBy("group").agg(bounds_by_rule).toDF("key", thresholds_col)
    )

    def get_name_if_failed(rule: QualityRule) -> Column:
        bounds = F.col(thresholds_col)[rule.name]
        return F.when(
            ~F.expr(rule.metric).between(bounds["low"], bounds["high"]), rule.name
        )

    failed_rules = F.array_compact(F.array(*map(get_name_if_failed, rules)))
    return (
        join_results(counts_df, _group_key(groups), lookup_df)
        .withColumn(
            "failed_rules",
            F.when(F.col("base_failed"), F.array()).otherwise(failed_rules),
        )
        .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
        .drop(thresholds_col)
    )


def _group_key(groups: Sequence[str]) -> Column:
    return F.array(*(F.col(quoted(name)).cast("string") for name in groups)).cast(
        "array<string>"
    )


def _build_rule_map(rules: Sequence[QualityRule], value) -> Column:
    return F.create_map(
        *(F.lit(item) for rule in rules for item in (rule.name, value(rule)))
    )
