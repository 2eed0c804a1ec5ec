import random
import re

import pytest

from kerbheat.llm.decontamination import find_contamination, drop_contaminated
from kerbheat.llm.positional_index import build_index, find_matches, open_index
from kerbheat.llm.queries import BENCHMARK_OVERLAP_SQL, benchmark_overlap
from tests.llm.corpus import (
    assert_columns_passed_through,
    run_corpus_sql,
    lower_ascii,
    make_documents_with_ids,
    make_edge_case_documents,
    generate_text,
    table,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_same_rows, make_df, collect_rows

EDGE_CASE_BENCHMARK_ITEMS = [
    (10, generate_text(1, 300)[200:400]),
    (9, generate_text(1, 300)[300:500]),
    (9, "two, WORDS!"),
    (2, generate_text(5, 40_000)[-150:]),
    (3, "again " * 12),
    (None, generate_text(3, 200, "de")[:200]),
    (4, None),
    (5, " ... "),
]


def extract_terms(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def find_matched_word_positions(
    text: str | None, item: str | None, window: int, slop: int = 0
) -> set[int]:
    doc_terms = extract_terms(text)
    item_terms = extract_terms(item)
    positions = set()
    for phrase in (
        item_terms[i : i + window]
        for i in range(max(len(item_terms) - window + 1, bool(item_terms)))
    ):
        for start in (
            start for start, term in enumerate(doc_terms) if term == phrase[0]
        ):
            n_matched = 0
            for position in range(
                start, min(start + len(phrase) + slop, len(doc_terms))
            ):
                n_matched += doc_terms[position] == phrase[n_matched]
                if n_matched == len(phrase):
                    positions.update(range(start, position + 1))
                    break
    return positions


def find_contiguous_spans(positions: set[int]) -> list[tuple[int, int]]:
    next_positions = {position + 1 for position in positions}
    return list(
        zip(sorted(positions - next_positions), sorted(next_positions - positions))
    )


def test_benchmark_overlap_matches_reference_sql(spark, medium_dir):
    expected = run_corpus_sql(BENCHMARK_OVERLAP_SQL, medium_dir)
    assert any(row[-1] for row in expected)
    assert_same_rows(benchmark_overlap(spark, medium_dir), expected)


@pytest.mark.parametrize(("window", "slop"), [(4, 0), (4, 2), (1, 1)])
def test_phrase_and_proximity_search_matches_brute_force(spark, tmp_path, window, slop):
    rng = random.Random(slop)
    texts, items = (
        [
            " ".join(rng.choices("aabcde", k=rng.randrange(word_limit)))
            for _ in range(25)
        ]
        for word_limit in (30, 8)
    )
    build_index(table(spark, make_documents_with_ids(texts)), str(tmp_path / "index"))
    items_df = make_df(
        spark,
        [(f"q{n}", item) for n, item in enumerate(items)],
        "item_id string, text string",
    )
    matches = find_matches(
        open_index(spark, str(tmp_path / "index")),
        items_df,
        window,
        slop,
        block_bytes=64,
    )
    expected = [
        (doc_id, f"q{n}", *span)
        for doc_id, text in enumerate(texts)
        for n, item in enumerate(items)
        for span in find_contiguous_spans(
            find_matched_word_positions(text, item, window, slop)
        )
    ]
    assert_same_rows(matches.drop("text_key"), expected)


def test_edge_case_documents_and_items(spark, tmp_path, as_if_huge):
    rows, expected = make_edge_case_documents(), []
    for doc_id, text, *_ in rows:
        hits = [
            (item_id, find_matched_word_positions(text, item, 10))
            for item_id, item in EDGE_CASE_BENCHMARK_ITEMS
        ]
        spans = find_contiguous_spans(
            set().union(*(positions for _, positions in hits))
        )
        expected.append(
            (
                doc_id,
                len(extract_terms(text)),
                spans,
                sorted(
                    {item_id for item_id, positions in hits if item_id and positions}
                ),
            )
        )
    docs_df = with_conflicting_columns(table(spark, rows))
    items_df = table(spark, EDGE_CASE_BENCHMARK_ITEMS, "benchmark")
    actual = collect_rows(
        find_contamination(build_index(docs_df, str(tmp_path / "index")), items_df)
    )
    assert_same_rows(
        [
            (*row[:2], [tuple(span.values()) for span in row[2]], row[3])
            for row in actual
        ],
        expected,
    )

    clean_df = drop_contaminated(docs_df, items_df)
    assert_same_rows(
        clean_df.select("doc_id", "text"),
        [row[:2] for row, expected_row in zip(rows, expected) if not expected_row[2]],
    )
    assert_columns_passed_through(clean_df)


@pytest.mark.parametrize(
    ("texts", "items"),
    [
        ([], EDGE_CASE_BENCHMARK_ITEMS),
        ([None, ""], EDGE_CASE_BENCHMARK_ITEMS),
        (["a b", None], []),
    ],
)
def test_empty_tables(spark, tmp_path, texts, items):
    data_dir = write_corpus(
        tmp_path, documents=make_documents_with_ids(texts), benchmark=items
    )
    assert_same_rows(
        benchmark_overlap(spark, data_dir),
        run_corpus_sql(BENCHMARK_OVERLAP_SQL, data_dir),
    )
