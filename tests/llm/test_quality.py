import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from kerbheat.llm.decision_list import DecisionList, learn_decision_list
from kerbheat.llm.quality import (
    apply_quality_rules,
    learn_quality_rules,
    add_text_statistics,
)
from kerbheat.llm.queries import quality_verdicts
from kerbheat.llm.tables import read_corpus_table
from tests.llm.corpus import (
    assert_columns_passed_through,
    make_edge_case_documents,
    read_rows,
    table,
    with_conflicting_columns,
    split_words,
    write_corpus,
)
from tests.support import assert_same_rows, executed_plan, make_df, collect_rows


def compute_reference_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeated_words = len(
        {
            start + n
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for n in range(3)
        }
    )
    n_symbols, base_failed = len(re.findall(r"[#*$%&|<>]", text or "")), len(
        words
    ) < 50 or 2 * n_repeated_words > len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated_words,
        base_failed,
    )


def test_statistics_match_reference_implementation(spark, small_dir, tmp_path):
    extra_texts = [
        "a a a",
        "a a a a",
        "a b c x a b c",
        "x\nx\r\nx\n \n \nx",
        "a\u2028\na\u2028",
        "<#>*|&$%!",
    ]
    docs = (
        make_edge_case_documents()
        + read_rows(small_dir)
        + [(0, text, None, None, None) for text in extra_texts]
    )
    labels = [(1, 1, 0), (1, 0, 0), (None, 0, 0), (14, None, None), (999_999, 0, 0)]
    verdicts_df = quality_verdicts(
        spark, write_corpus(tmp_path, documents=docs, labels=labels)
    )
    expected = [(doc_id, *compute_reference_metrics(text)) for doc_id, text, *_ in docs]
    assert_same_rows(verdicts_df.drop("kept", "rejected_by"), expected)
    assert verdicts_df.filter("kept IS NULL OR kept AND base_failed").isEmpty()


def test_learned_rules_generalize_to_held_out_labels(spark, medium_dir):
    stats_df = add_text_statistics(read_corpus_table(spark, medium_dir, "documents"))
    labels_df = read_corpus_table(spark, medium_dir, "labels")
    verdicts_df = apply_quality_rules(
        stats_df, learn_quality_rules(stats_df, labels_df.filter("doc_id % 3 > 0"))
    )
    held_out_df = verdicts_df.join(labels_df.filter("doc_id % 3 = 0"), "doc_id").filter(
        "NOT base_failed"
    )
    confusion_matrix = Counter(collect_rows(held_out_df.select("quality", "kept")))
    assert (
        confusion_matrix[1, False] <= 0.02 * confusion_matrix[1, True]
        and confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False] > 0
    )
    assert not re.search("Python|Arrow|Exchange", executed_plan(verdicts_df))


def test_recovers_ground_truth_conjunctions_despite_label_noise(spark):
    rng = random.Random(0)
    points = [
        (rng.uniform(-1, 1), rng.random() * 1000, rng.choice([None, np.nan, 0.5, 2.0]))
        for _ in range(3000)
    ]
    true_labels = [(x > 0.3 and y < 400) or x < -0.8 for x, y, _ in points]
    rows = [
        (*point, int(is_bad), int(is_bad != (rng.random() < 0.03)))
        for point, is_bad in zip(points, true_labels)
    ]
    examples_df = make_df(
        spark, rows, "x double, y double, z double, truth int, label int"
    )
    decision_list = learn_decision_list(
        examples_df, ["x", "y", "z"], F.col("label") == 1
    )
    assert len(decision_list.rules) <= 4 and {"x", "y"} in [
        {condition.feature for condition in rule} for rule in decision_list.rules
    ]
    assert examples_df.filter(
        decision_list.first_match().isNotNull() != (F.col("truth") == 1)
    ).count() <= 0.03 * len(rows)


def test_other_columns_pass_through(spark):
    stats_df = add_text_statistics(
        with_conflicting_columns(table(spark, make_edge_case_documents()[:9]))
    )
    assert_columns_passed_through(
        apply_quality_rules(stats_df, DecisionList()), "n_words"
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert quality_verdicts(spark, write_corpus(tmp_path)).isEmpty()
