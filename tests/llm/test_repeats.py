import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kerbheat.llm import collection_bwt
from kerbheat.llm.queries import repeated_passages
from kerbheat.llm.repeats import remove_repeats
from tests.llm.corpus import (
    assert_columns_passed_through,
    apply_random_edits,
    lower_ascii,
    make_documents_with_ids,
    make_edge_case_documents,
    generate_text,
    read_rows,
    table,
    with_conflicting_columns,
    split_words,
    write_corpus,
)
from tests.support import assert_same_rows, collect_rows


def brute_force_repeated_windows(
    texts: list[str | None], length: int
) -> list[tuple[list[dict], bytes]]:
    contents = [(text or "").encode() for text in texts]
    windows = [
        [hash(content[i : i + length]) for i in range(len(content) - length + 1)]
        for content in contents
    ]
    window_counts = Counter(window for doc_windows in windows for window in doc_windows)
    results = []
    for content, doc_windows in zip(contents, windows):
        mask = bytearray(len(content))
        for start in (
            i for i, window in enumerate(doc_windows) if window_counts[window] > 1
        ):
            mask[start : start + length] = b"x" * length
        spans = [
            {"start": run.start(), "end": run.end()} for run in re.finditer(b"x+", mask)
        ]
        results.append(
            (
                spans,
                bytes(
                    byte for byte, is_repeated in zip(content, mask) if not is_repeated
                ),
            )
        )
    return results


def brute_force_repeated_passages(
    texts: list[str | None], n_words: int
) -> list[list[dict]]:
    tokenized_texts = [split_words(lower_ascii(text)) for text in texts]
    passages = [
        [" ".join(words[i : i + n_words]) for i in range(len(words) - n_words + 1)]
        for words in tokenized_texts
    ]
    doc_frequency = Counter(
        passage for doc_passages in passages for passage in set(doc_passages)
    )
    results = []
    for words, doc_passages in zip(tokenized_texts, passages):
        mask = bytearray(len(words))
        for start in (
            i for i, passage in enumerate(doc_passages) if doc_frequency[passage] > 1
        ):
            mask[start : start + n_words] = b"x" * n_words
        results.append(
            [
                {"start": run.start(), "end": run.end()}
                for run in re.finditer(b"x+", mask)
            ]
        )
    return results


SYMBOLS = st.sampled_from(
    [b"aaaaaaaa", b"aaaaaaab", b"aaabaaaa", bytes(8), b"\xff" * 8]
)


@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.lists(SYMBOLS, min_size=1, max_size=7).map(b"".join), min_size=1, max_size=6
    )
)
def test_incremental_bwt_and_lcp_match_naive_suffix_sort(strings):
    transform = collection_bwt.extend_bwt(
        collection_bwt.init_bwt(strings, np.zeros(len(strings), int)), 7
    )
    indexed_strings = [strings[index] for index in transform.numbers]
    suffixes = [
        (text[offset:], n, text[:offset][-8:])
        for n, text in enumerate(indexed_strings)
        for offset in range(0, len(text) + 1, 8)
    ]
    suffixes.sort()
    assert list(zip(*collection_bwt.build_suffix_array(transform))) == [
        (n, len(suffix) // 8) for suffix, n, _ in suffixes
    ]
    preceding_symbols = [
        int(transform.alphabet[symbol]).to_bytes(8) if symbol else b""
        for symbol in transform.bwt
    ]
    assert preceding_symbols == [symbol for *_, symbol in suffixes]
    expected_lcp = [
        len(os.path.commonprefix([prev[0], curr[0]]))
        for prev, curr in zip(suffixes, suffixes[1:])
    ]
    assert transform.lcp.tolist() == [0, *expected_lcp]


def test_query_matches_brute_force(spark, small_dir, tmp_path):
    passage = generate_text(77, 200)
    boundary_texts = [
        f"1{passage[:400]}1",
        f"22{passage[:400]}",
        f"3{passage[500:899]}3",
        f"4{passage[500:899]}4",
    ]
    boundary_texts += ["z" * 400, "y" * 401]
    docs = (
        make_edge_case_documents()
        + read_rows(small_dir)
        + [(0, text, None, None, None) for text in boundary_texts]
    )
    expected = [
        (
            doc_id,
            size := len((text or "").encode()),
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for (doc_id, text, *_), (spans, kept_bytes) in zip(
            docs, brute_force_repeated_windows([row[1] for row in docs], 400)
        )
    ]
    shared_spans = brute_force_repeated_passages([row[1] for row in docs], 51)
    expected = [
        (*row, sum(span["end"] - span["start"] for span in spans))
        for row, spans in zip(expected, shared_spans)
    ]
    assert_same_rows(
        repeated_passages(spark, write_corpus(tmp_path, documents=docs)), expected
    )


def test_reports_shared_passages_over_fifty_words_even_if_too_short_to_remove(
    spark, tmp_path
):
    def make_passage(prefix: str, n_words: int) -> str:
        return " ".join(f"{prefix}{n}" for n in range(n_words))

    shared = make_passage("a", 51)
    too_short = make_passage("b", 50)
    intra_doc = make_passage("c", 60)
    duplicate = make_passage("d", 55)
    texts = [
        f"{generate_text(1, 90)} {shared} one",
        f"two {shared}",
        shared.upper().replace(" ", "\t\n"),
        duplicate,
        duplicate,
    ]
    texts += [
        f"three {too_short} four",
        f"five {too_short} six",
        f"{intra_doc} seven {intra_doc}",
        too_short,
        too_short,
        generate_text(2, 200),
        None,
    ]
    result_df = repeated_passages(
        spark, write_corpus(tmp_path, documents=make_documents_with_ids(texts))
    ).orderBy("doc_id")
    assert (
        collect_rows(result_df.select("n_removed", "n_shared_words"))
        == [(0, 51)] * 3 + [(0, 55)] * 2 + [(0, 0)] * 7
    )


@pytest.mark.parametrize(("n_words", "crowd"), [(1, 3), (12, 3), (51, 512)])
def test_shared_passages_match_brute_force(spark, as_if_huge, n_words, crowd):
    rng = random.Random(n_words)
    passage = generate_text(1, 120)
    texts = [
        generate_text(n, 20)
        + passage[rng.randrange(300) : -rng.randrange(1, 300)]
        + generate_text(-n, 9)
        for n in range(60)
    ]
    texts += (
        [apply_random_edits(passage, n, 2) for n in range(30)]
        + [passage] * 20
        + [None, None, "", "é " * 3000, "é " * 51]
    )
    texts += [
        " ".join(rng.choices("ab", weights=(19, 1), k=200)) for _ in range(10)
    ] + ["x y z " * 900]
    texts += [
        apply_random_edits(generate_text(100 + n // 2, 300), n, 3) for n in range(10)
    ]
    docs = table(spark, make_documents_with_ids(texts)).withColumn(
        "Shared", F.lit("mine")
    )
    result_df = remove_repeats(
        with_conflicting_columns(docs),
        max_excerpts_per_anchor=crowd,
        min_shared_words=n_words,
    )
    assert result_df.orderBy("doc_id").toArrow()[
        "shared"
    ].to_pylist() == brute_force_repeated_passages(texts, n_words)
    assert_columns_passed_through(result_df, "removed")


@pytest.mark.parametrize(("length", "columns_per_pass"), [(19, 1), (150, 16)])
def test_splitting_skewed_anchors_finds_all_repeats(
    spark, as_if_huge, length, columns_per_pass
):
    rng = random.Random(length)
    passage = generate_text(1, 60)
    texts = [
        generate_text(n, 20)
        + passage[rng.randrange(150) : -rng.randrange(1, 150)]
        + generate_text(-n, 9)
        for n in range(60)
    ]
    texts += (
        [apply_random_edits(passage, n, 1) for n in range(30)]
        + [passage] * 20
        + ["é" * 300 + "ê", "è" + "é" * 10 + "ë"]
    )
    texts += ["".join(rng.choices("a\0", weights=(9, 1), k=400)) for _ in range(10)]
    docs = with_conflicting_columns(table(spark, make_documents_with_ids(texts)))
    cleaned_df = remove_repeats(
        docs, length, columns_per_pass, max_excerpts_per_anchor=3
    )
    assert collect_rows(
        cleaned_df.orderBy("doc_id").select("removed", "kept_bytes")
    ) == brute_force_repeated_windows(texts, length)
    assert_columns_passed_through(cleaned_df, "removed")


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert repeated_passages(spark, write_corpus(tmp_path)).isEmpty()
