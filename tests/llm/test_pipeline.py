from collections import Counter

import pytest

import corpus_pipeline
from kerbheat.llm.tables import read_corpus_table
from kerbheat.plans.lineage import written
from tests.llm.corpus import (
    assert_columns_passed_through,
    apply_random_edits,
    make_documents_with_ids,
    make_edge_case_documents,
    generate_text,
    table,
    with_conflicting_columns,
    split_words,
    write_corpus,
)
from tests.support import collect_rows

STAGES = dict(corpus_pipeline.STAGES)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean_rows = [
        (n, generate_text(n, 3 + 5 * n, lang), lang, f"s{n % 3}", 0)
        for n, lang in enumerate(["en", "de"] * 30)
    ]
    benchmark_text = generate_text(500, 30)
    bad_texts = [
        None,
        "12 34",
        clean_rows[40][1],
        apply_random_edits(clean_rows[50][1], 0, 2),
        f"{generate_text(501, 90)} {benchmark_text}",
    ]
    rows = clean_rows + [
        (100 + n, text, "en", "s0", 0) for n, text in enumerate(bad_texts)
    ]
    data_dir = write_corpus(tmp_path, documents=rows, benchmark=[(1, benchmark_text)])
    docs, ids_by_stage = read_corpus_table(spark, data_dir, "documents"), {}
    for name, stage in STAGES.items():
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        docs = written(stage(spark, docs, data_dir), str(tmp_path / name))
        ids_by_stage[name] = Counter(
            doc_id for (doc_id,) in collect_rows(docs.select("doc_id"))
        )

    assert ids_by_stage["language_id"] == Counter([*range(60), 102, 103, 104])
    assert ids_by_stage["near_duplicates"] == Counter([*range(60), 104])
    assert ids_by_stage["decontamination"] == Counter(range(60))
    word_counts = [len(split_words(row[1])) for row in clean_rows]
    assert sum(
        word_counts[n] for n in ids_by_stage["source_mixing"].elements()
    ) == pytest.approx(1.5 * sum(word_counts), rel=0.02)
    assert ids_by_stage["sharding"] == ids_by_stage["source_mixing"]
    assert (
        len(set(collect_rows(docs.select("shard", "slot"))))
        == ids_by_stage["sharding"].total()
    )


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_edge_case_rows_and_conflicting_columns(spark, tmp_path, name):
    result_df = STAGES[name](
        spark,
        with_conflicting_columns(table(spark, make_edge_case_documents())),
        write_corpus(tmp_path),
    )
    assert set(
        collect_rows(result_df.select("doc_id", "text", "lang", "source", "n_chars"))
    ) <= set(make_edge_case_documents())
    assert_columns_passed_through(
        result_df, *(("size", "shard", "slot") if name == "sharding" else ())
    )


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_pipeline_handles_corpus_without_text(spark, tmp_path, texts):
    sharded_df = corpus_pipeline.run(
        spark, write_corpus(tmp_path, documents=make_documents_with_ids(texts))
    )
    assert sharded_df.isEmpty() and {"text", "shard", "slot"} <= set(sharded_df.columns)
