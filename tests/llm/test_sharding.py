import zlib

import numpy as np
import pandas as pd
import pyarrow.parquet as pq

from kerbheat.llm import sharding
from kerbheat.llm.queries import balanced_shards
from kerbheat.llm.sharding import pack_bins, plan_shards, shard_documents, write_shards
from tests.llm.corpus import (
    assert_columns_passed_through,
    make_documents_with_ids,
    make_edge_case_documents,
    generate_text,
    read_rows,
    table,
    with_conflicting_columns,
    split_words,
    write_corpus,
)
from tests.support import assert_same_rows


def assert_contiguous_slots(plan: pd.DataFrame) -> None:
    for _, slots in plan.groupby("shard")["slot"]:
        assert sorted(slots) == list(range(len(slots)))


def relative_range(values: pd.Series) -> float:
    return (values.max() - values.min()) / values.mean()


def test_pack_bins_maximizes_dot_product_with_residual_capacity():
    residual = np.array([[1.0, 0.2, 1.0], [1.0, 1.0, 0.2], [0.05, 9.0, 9.0]])
    loads = np.array(
        [[0.1, 0.5, 0.0], [0.2, 0.0, 0.5], [0.01, 0.1, 0.1], [5.0, 0.0, 0.0]]
    )
    assert pack_bins(loads, residual).tolist() == [1, 0, 2, 1]


def test_shards_balance_bytes_and_colocate_identical_texts(spark, medium_dir):
    plan = balanced_shards(spark, medium_dir).toPandas()
    texts = plan.doc_id.map(
        {doc_id: text for doc_id, text, *_ in read_rows(medium_dir)}
    )
    assert sorted(plan.doc_id) == list(range(1000)) and set(plan.shard) == set(
        range(40)
    )
    assert plan.groupby(texts)["shard"].nunique().max() == 1
    assert relative_range(plan.groupby("shard")["size"].sum()) < 0.02
    assert_contiguous_slots(plan)


def test_parallel_packing_balances_bytes_tokens_and_rows_despite_skewed_group(
    spark, as_if_huge, monkeypatch
):
    monkeypatch.setattr(sharding, "_LANE_GROUPS", 500)
    texts = [
        generate_text(n, 5 + n % 90).replace(" ", "_" if n % 4 == 0 else " ")
        for n in range(3000)
    ] + [generate_text(0, 30)] * 1500
    docs = table(spark, make_documents_with_ids(texts))
    plan = plan_shards(docs, 8).toPandas()
    loads = plan.groupby("shard").agg(
        {"size": "sum", "n_tokens": "sum", "slot": "count"}
    )
    assert len(plan) == len(texts) and relative_range(loads["size"]) < 0.01
    assert (
        relative_range(loads["n_tokens"]) < 0.05
        and relative_range(loads["slot"]) < 0.05
    )
    assert_contiguous_slots(plan)
    repartitioned_plan_df = plan_shards(docs.repartition(7), 8).select(
        "doc_id", "shard", "slot"
    )
    assert_same_rows(
        repartitioned_plan_df, plan[["doc_id", "shard", "slot"]].itertuples(index=False)
    )


def test_edge_case_rows_are_preserved_and_written_in_slot_order(spark, tmp_path):
    docs = make_edge_case_documents()
    sharded_df = shard_documents(with_conflicting_columns(table(spark, docs)), 3)
    assert_columns_passed_through(sharded_df, "size", "shard", "slot")
    columns = [
        "doc_id",
        "text",
        "lang",
        "source",
        "n_chars",
        "size",
        "n_tokens",
        "text_crc32",
    ]
    write_shards(sharded_df.select(*columns, "shard", "slot"), str(tmp_path / "shards"))
    encoded_rows = [(row, (row[1] or "").encode()) for row in docs]
    expected = [
        (*row, len(content) + 16, len(split_words(row[1])), zlib.crc32(content))
        for row, content in encoded_rows
    ]
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "shards")).select(columns), expected
    )
    for shard_dir in (tmp_path / "shards").glob("shard=*"):
        slots = [
            slot
            for file in sorted(shard_dir.glob("part-*"))
            for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert slots == list(range(len(slots)))


def test_heavily_duplicated_row_is_spread_evenly_across_shards(spark, as_if_huge):
    sharded_pdf = shard_documents(table(spark, [{"text": "same"}] * 400), 4).toPandas()
    assert sharded_pdf.groupby("shard").size().tolist() == [100] * 4 and set(
        sharded_pdf.text
    ) == {"same"}
    assert_contiguous_slots(sharded_pdf)


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert balanced_shards(spark, write_corpus(tmp_path)).isEmpty()
