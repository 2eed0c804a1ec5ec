import random

import numpy as np
import pyarrow as pa
import pytest

from kerbheat.llm import jaccard_join
from kerbheat.llm.jaccard_join import drop_near_duplicates, cluster_near_duplicates
from kerbheat.llm.queries import NEAR_DUPLICATE_CLASSES_SQL, near_duplicate_classes
from tests.llm.corpus import (
    assert_columns_passed_through,
    run_corpus_sql,
    apply_random_edits,
    lower_ascii,
    make_documents_with_ids,
    make_edge_case_documents,
    generate_text,
    table,
    with_conflicting_columns,
    split_words,
    write_corpus,
)
from tests.support import assert_same_rows, rows_moved

RESULT_COLUMNS = ["doc_id", "n_shingles", "component_id", "n_links"]


def brute_force_jaccard_components(
    docs: list[tuple], width: int = 5, percent: int = 80
) -> list[tuple]:
    shingle_sets = []
    for _, text, *_ in docs:
        words = split_words(lower_ascii(text))
        shingle_sets.append(
            {
                tuple(words[i : i + width])
                for i in range(max(len(words) - width + 1, bool(words)))
            }
        )
    neighbors = [
        [
            j
            for j, b in enumerate(shingle_sets)
            if j != i and a and 100 * len(a & b) >= percent * len(a | b)
        ]
        for i, a in enumerate(shingle_sets)
    ]
    rows = []
    for i, (doc_id, *_) in enumerate(docs):
        visited, frontier = set(), {i}
        while frontier:
            visited |= frontier
            frontier = {
                neighbor for node in frontier for neighbor in neighbors[node]
            } - visited
        ids = [docs[node][0] for node in visited if docs[node][0] is not None]
        rows.append(
            (doc_id, len(shingle_sets[i]), min(ids, default=None), len(neighbors[i]))
        )
    return rows


def make_document_rows(texts: list[str]) -> list[tuple]:
    return [
        (doc_id, text, None, None, None)
        for doc_id, text in zip(random.Random(0).sample(range(9999), 999), texts)
    ]


def test_query_matches_reference_sql(spark, medium_dir):
    assert_same_rows(
        near_duplicate_classes(spark, medium_dir),
        run_corpus_sql(NEAR_DUPLICATE_CLASSES_SQL, medium_dir),
    )


def test_clusters_edge_cases_chains_and_threshold_pairs_despite_row_id_collisions(
    spark, monkeypatch
):
    original_row_number = jaccard_join._short_row_number
    monkeypatch.setattr(
        jaccard_join, "_short_row_number", lambda width: original_row_number(width) % 40
    )
    words = [f"w{n}" for n in range(500)]
    chain = [" ".join(words[start : start + 104]) for start in range(0, 200, 10)]
    boundary_texts = [
        " ".join(words[start:end])
        for start, end in ((400, 414), (400, 412), (450, 464), (450, 461))
    ]
    docs = make_edge_case_documents() + make_document_rows(
        chain + boundary_texts + ["a b c d", "a b c d e", "b a c d"]
    )
    clusters_df = cluster_near_duplicates(with_conflicting_columns(table(spark, docs)))
    assert_same_rows(
        clusters_df.select(RESULT_COLUMNS), brute_force_jaccard_components(docs)
    )
    assert_columns_passed_through(clusters_df, "component_id")


@pytest.mark.parametrize(
    ("texts", "width"),
    [(0, 4), (3 * 10**7, 4), (10**8, 5), (10**9, 6), (10**11, 7), (10**13, 7)],
)
def test_row_id_width_scales_with_corpus_and_packing_round_trips(texts, width):
    assert jaccard_join._choose_row_id_width(texts) == width
    row_ids = [0, 256**width - 1, 256**width, 2**63 - 1, 5, 6]
    batch = pa.record_batch(
        {"row": row_ids, "text": [generate_text(n, 30) for n in range(4)] + ["", None]}
    )
    packed_batches = jaccard_join._partition_by_column(
        iter([batch[:4], batch]), 5, 7, np.array([], np.uint64), width
    )
    shingle_hashes, shingle_counts = jaccard_join.hash_shingles(batch["text"], 5)
    unpacked = (
        values.tolist()
        for values in jaccard_join._unpack_entries(
            pa.Table.from_batches(list(packed_batches))
        )
    )
    assert_same_rows(
        zip(*unpacked),
        zip(shingle_hashes.tolist(), np.repeat(row_ids, shingle_counts).tolist()),
    )


@pytest.mark.parametrize(
    ("width", "percent", "block_entries", "block_rows"),
    [(5, 80, 100, 16), (1, 60, 5000, 50)],
)
def test_finds_all_pairs_with_small_blocks_and_frequent_shingles(
    spark, as_if_huge, width, percent, block_entries, block_rows
):
    base = generate_text(1, 70)
    boilerplate = generate_text(2, 40)
    texts = [apply_random_edits(base, n, n % 3) for n in range(90)] + [
        f"{boilerplate} {generate_text(n, 1 + n % 12)}" for n in range(70)
    ]
    docs = make_document_rows(
        texts + [generate_text(n, 1 + n % 5, "ru") for n in range(100)]
    )
    clusters_df = cluster_near_duplicates(
        table(spark, docs), width, percent / 100, block_entries, block_rows
    )
    assert_same_rows(
        clusters_df.select(RESULT_COLUMNS),
        brute_force_jaccard_components(docs, width, percent),
    )


def test_texts_differing_only_by_serial_number_avoid_quadratic_shuffle(spark):
    long_text = generate_text(1, 60)
    short_text = generate_text(2, 8)
    texts = [
        f"{text} serial{n}" for text in (long_text, short_text) for n in range(3000)
    ]
    with rows_moved(spark) as metrics:
        clusters_df = cluster_near_duplicates(
            table(spark, make_documents_with_ids(texts)), block_rows=8
        ).select("component_id", "n_links")
        assert_same_rows(
            clusters_df, [(0, 2999)] * 3000 + [(n, 0) for n in range(3000, 6000)]
        )
    assert metrics["shuffled"] < 30 * len(texts)


def test_keeps_one_row_per_cluster(spark):
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(table(spark, make_edge_case_documents()))
    )
    assert_same_rows(
        deduplicated_df.select("doc_id"),
        [(n,) for n in (1, 5, 6, 7, 8, 9, 10, 11, 13, 14, 14, None, -5, 2**62)],
    )
    assert_columns_passed_through(deduplicated_df)


def test_deduplicates_large_clusters_differing_in_shared_shingles_without_all_pairs_comparison(
    spark,
):
    boilerplate = generate_text(3, 10)
    pages = [f"{generate_text(seed, 40)} {boilerplate}" for seed in (1, 2)]
    texts = [
        f"day{n % 30} {page} edition{n // 30}" for page in pages for n in range(900)
    ]
    with rows_moved(spark) as metrics:
        deduplicated_df = drop_near_duplicates(
            table(spark, make_documents_with_ids(texts)), block_rows=5
        )
        assert_same_rows(deduplicated_df.select("doc_id"), [(0,), (900,)])
    # Comparing each text with all 180 blocks of its cluster would shuffle it 180 times.
    assert metrics["shuffled"] < 90 * len(texts)


def test_matches_between_distant_blocks_of_a_skewed_bucket_merge_clusters(spark):
    def make_variants(
        hub: list[str], prefix: str, count: int, n_extra: int
    ) -> list[list[str]]:
        """Return ``count`` word lists that each extend ``hub`` by ``n_extra`` words.

        Consecutive variants share one extra word, but are connected only through the hub.
        """
        return [
            hub + [f"{prefix}{(n_extra - 1) * i + n}" for n in range(n_extra)]
            for i in range(count)
        ]

    short_hub, long_hub = ([f"w{n}" for n in range(size)] for size in (40, 60))
    at_threshold = make_variants(short_hub, "a", 110, 10) + make_variants(
        long_hub, "b", 100, 15
    )
    below_threshold = make_variants(short_hub, "c", 6, 11) + make_variants(
        long_hub, "d", 6, 16
    )
    transitive_matches = make_variants(at_threshold[0], "e", 1, 5)
    docs = make_document_rows(
        [
            " ".join(words)
            for words in [
                short_hub,
                long_hub,
                *at_threshold,
                *below_threshold,
                *transitive_matches,
            ]
        ]
    )
    representative_ids = {
        (row[2],) for row in brute_force_jaccard_components(docs, width=1)
    }
    assert len(representative_ids) == 2 + len(below_threshold)
    deduplicated_df = drop_near_duplicates(
        table(spark, docs), shingle_words=1, block_rows=3
    )
    assert_same_rows(deduplicated_df.select("doc_id"), list(representative_ids))


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert near_duplicate_classes(spark, write_corpus(tmp_path)).isEmpty()
