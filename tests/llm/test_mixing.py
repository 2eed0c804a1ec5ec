import random
from collections import Counter

import numpy as np
import pytest

from kerbheat.llm.mixing import allocate_copies, mix_sources
from kerbheat.llm.queries import source_mix
from tests.llm.corpus import (
    assert_columns_passed_through,
    make_edge_case_documents,
    read_rows,
    table,
    with_conflicting_columns,
    split_words,
    write_corpus,
)
from tests.support import assert_same_rows, make_df, collect_rows


def compute_reference_targets(source_sizes: dict) -> dict:
    sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sources)}
    targets = {}
    while weights:
        remaining_budget = 1.5 * sum(source_sizes.values()) - sum(targets.values())
        shares = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped_sources = [
            source for source in weights if shares[source] > 2 * source_sizes[source]
        ]
        if not capped_sources:
            return targets | shares
        for source in capped_sources:
            targets[source] = 2.0 * source_sizes[source]
            del weights[source]
    return targets


def assert_sizes_and_targets(mix_rows: list[tuple], docs: list[tuple]) -> dict:
    source_sizes = Counter()
    for _, text, _, source, _ in docs:
        source_sizes[source] += len(split_words(text))
    targets = compute_reference_targets(source_sizes)
    expected = [
        (doc_id, len(split_words(text)), source_sizes[source], targets[source])
        for doc_id, text, _, source, _ in docs
    ]
    assert_same_rows([row[:4] for row in mix_rows], expected)
    assert all(
        sampled_size in (0, size, 2 * size)
        for _, size, _, _, sampled_size, *_ in mix_rows
    )
    return targets


def make_weights_df(spark, **weights):
    return make_df(spark, weights.items(), "source string, weight double")


def test_each_source_is_within_tolerance_of_its_target(spark, medium_dir):
    mix_rows = collect_rows(source_mix(spark, medium_dir))
    for source, target in assert_sizes_and_targets(
        mix_rows, read_rows(medium_dir)
    ).items():
        assert sum(row[4] for row in mix_rows if row[5] == source) == pytest.approx(
            target, rel=0.02
        )


def test_preserves_edge_case_rows(spark, tmp_path):
    docs = make_edge_case_documents()
    assert_sizes_and_targets(
        collect_rows(source_mix(spark, write_corpus(tmp_path, documents=docs))), docs
    )


def test_sample_has_fixed_size_and_matches_inclusion_probabilities(spark):
    sizes = [32] * 4000 + [37] * 4000 + [400] * 10
    docs = table(
        spark,
        [
            {"doc_id": n, "text": "w " * size, "source": "a"}
            for n, size in enumerate(sizes)
        ],
    )
    scale = (0.5 * sum(sizes) - 4000) / (4000 * (32**4 + 37**4))
    samples = []
    for seed, input_df in ((0, docs), (0, docs.repartition(5)), (1, docs)):
        allocation_df = allocate_copies(
            input_df,
            make_weights_df(spark, a=1.0),
            volume=1.5,
            length_power=3,
            seed=seed,
        )
        samples.append(
            np.array(sorted(collect_rows(allocation_df.select("doc_id", "copies"))))[
                :, 1
            ]
            - 1
        )
        assert samples[-1][8000:].all()
        assert samples[-1][:8000].reshape(2, -1).mean(axis=1) == pytest.approx(
            [scale * 32**3, scale * 37**3], abs=0.02
        )
    assert (samples[0] == samples[1]).all()
    assert samples[0].sum() == samples[2].sum() and (samples[0] != samples[2]).any()


def test_breaks_ties_between_identical_rows_and_excludes_zero_weight_source(
    spark, as_if_huge
):
    rows = [{"doc_id": 1, "text": "one row", "source": "a"}] * 100 + [
        {"doc_id": 2, "text": "b b", "source": "b"}
    ] * 100
    random.Random(0).shuffle(rows)
    mixed_df = mix_sources(
        with_conflicting_columns(table(spark, rows)),
        make_weights_df(spark, a=2.0, b=0.0),
        volume=0.65,
    )
    assert Counter(collect_rows(mixed_df.select("source"))) == {("a",): 130}
    assert_columns_passed_through(mixed_df)


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert source_mix(spark, write_corpus(tmp_path)).isEmpty()
