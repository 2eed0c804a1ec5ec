"""Quality filtering rules learned from labelled text statistics, using only built-in DataFrame operations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbheat.llm.columns import restore_input_columns, stash_input_columns, text_column
from kerbheat.llm.decision_list import DecisionList, learn_decision_list
from kerbheat.llm.words import NOT_SPACE
from kerbheat.plans.joins import lookup_join

STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_upper",
    "n_other",
)

_SYMBOL_PATTERN = r"[#*$%&|<>]"
_UPPER_CASE_PATTERN = r"\p{Lu}"
_NON_LETTER_OR_SPACE_PATTERN = r"[^a-z\x20\x09-\x0D\p{L}\p{M}]"
_WINDOW_WORDS = 3

# Ratio features available to rules in addition to the word count, as (numerator, denominator) statistics.
_RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "symbol_share": ("n_symbols", "word_chars"),
    "upper_case_share": ("n_upper", "word_chars"),
    "non_letter_share": ("n_other", "word_chars"),
    "repeated_line_share": ("n_dup_lines", "n_lines"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
}


def add_text_statistics(docs: DataFrame) -> DataFrame:
    """Add statistics computed over the full ``text``, without a shuffle. Words are split on ASCII whitespace.

    - ``n_words`` and ``word_chars``: the number of words and of code points in them. Of those code points,
      ``n_symbols`` are one of ``#*$%&|<>``, ``n_upper`` are uppercase letters and ``n_other`` are non-letters.
    - ``n_lines`` and ``n_dup_lines``: the number of non-blank lines and how many of them duplicate an earlier line.
    - ``n_repeat_words``: the number of words covered by a repeated word trigram, including its first occurrence.

    All counts are 0 for null or empty text. Rows are processed independently. Output columns overwrite input
    columns with the same name.
    """
    text = F.col("text")
    words = F.col("words")
    lines = F.col("lines")
    df = stash_input_columns(
        docs, text=F.coalesce(text_column(), F.lit(""))
    ).withColumns(
        {
            "words": F.regexp_extract_all(text, F.lit(f"{NOT_SPACE}+"), 0),
            "lines": F.filter(F.split(text, "\n"), lambda line: line.rlike(NOT_SPACE)),
        }
    )
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": _count_characters(text, _SYMBOL_PATTERN),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(F.col("windows")),
        "n_lines": F.size(lines),
        "n_upper": _count_characters(text, _UPPER_CASE_PATTERN),
        "n_other": _count_characters(text, _NON_LETTER_OR_SPACE_PATTERN),
    }
    # Unpack with a generator so that predicate pushdown can't duplicate these expressions in a downstream filter.
    packed_counts = F.array(
        F.struct(*(count.cast("long").alias(name) for name, count in counts.items()))
    )
    df = df.withColumn("windows", _sorted_windows(words)).select(
        "*", F.inline(packed_counts)
    )
    return restore_input_columns(df, docs, *STATISTICS)


def learn_quality_rules(
    statistics: DataFrame,
    labels: DataFrame,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DecisionList:
    """Learn rules that detect low-quality documents among those that pass the base rules.

    ``statistics`` is the output of :func:`add_text_statistics` and must include ``doc_id``. In ``labels``
    (doc_id, quality), 0 marks low quality. All labelled rows are used. Labels containing a null are dropped, and
    conflicting labels resolve to the lowest quality. No rules are learned if there are no low-quality examples.
    """
    resolved_labels = (
        labels.groupBy("doc_id")
        .agg(F.min(F.col("quality").cast("int")).alias("quality"))
        .dropna()
    )
    features = _feature_columns()
    passed_df = statistics.filter(~_fails_base_rules(min_words, max_repeat_percent))
    passed_df = passed_df.select(
        "doc_id", *(column.alias(name) for name, column in features.items())
    )
    return learn_decision_list(
        lookup_join(passed_df, resolved_labels, ["doc_id"]),
        list(features),
        F.col("quality") == 0,
    )


def apply_quality_rules(
    statistics: DataFrame,
    rules: DecisionList,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Add ``base_failed``, ``kept`` and ``rejected_by`` to the output of :func:`add_text_statistics`.

    A text fails the base rules if it has fewer than ``min_words`` words (including null or empty text) or more than
    ``max_repeat_percent`` of its words are in repeated trigrams. Any other text is kept unless it matches one of
    ``rules``; ``rejected_by`` describes the first match. Output columns overwrite input columns with the same name.
    """
    df = stash_input_columns(
        statistics,
        base_failed=_fails_base_rules(min_words, max_repeat_percent),
        **_feature_columns(),
    )
    df = df.withColumn(
        "rejected_by",
        F.when(F.col("base_failed"), "base rules").otherwise(rules.first_match()),
    )
    df = df.withColumn("kept", F.col("rejected_by").isNull())
    return restore_input_columns(df, statistics, "base_failed", "kept", "rejected_by")


def _fails_base_rules(min_words: int, max_repeat_percent: int) -> Column:
    n_words = F.col("n_words")
    return (n_words < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * n_words
    )


def _feature_columns() -> dict[str, Column]:
    return {
        "n_words": F.col("n_words"),
        **{name: F.try_divide(*operands) for name, operands in _RATIOS.items()},
    }


def _count_characters(text: Column, character_class: str) -> Column:
    return F.length(
        F.concat_ws("", F.regexp_extract_all(text, F.lit(f"{character_class}+"), 0))
    )


def _sorted_windows(words: Column) -> Column:
    """Return each word window with its start position, sorted so that identical windows are adjacent."""
    num_windows = F.greatest(F.size(words) - (_WINDOW_WORDS - 1), F.lit(0))
    windows = F.arrays_zip(
        *(F.slice(words, offset + 1, num_windows) for offset in range(_WINDOW_WORDS))
    )
    positions = F.slice(F.sequence(F.lit(0), num_windows), 1, num_windows)
    return F.sort_array(F.arrays_zip(windows.alias("words"), positions.alias("at")))


def _count_repeated_words(windows: Column) -> Column:
    def positions_if_equal(left: Column, right: Column) -> Column:
        return F.when(left["words"] == right["words"], F.array(left["at"], right["at"]))

    duplicate_pairs = F.zip_with(
        windows, F.slice(windows, 2, F.size(windows)), positions_if_equal
    )
    starts = F.array_distinct(
        F.flatten(F.filter(duplicate_pairs, lambda pair: pair.isNotNull()))
    )
    return F.size(
        F.array_distinct(
            F.flatten(
                F.transform(
                    starts, lambda start: F.sequence(start, start + _WINDOW_WORDS - 1)
                )
            )
        )
    )
