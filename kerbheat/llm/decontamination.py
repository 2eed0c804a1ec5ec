"""Detect and drop training documents that contain benchmark passages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbheat.llm.columns import (
    fingerprint,
    restore_input_columns,
    stash_input_columns,
    text_column,
)
from kerbheat.llm.positional_index import (
    build_index,
    find_matches,
    get_indexed_documents,
)
from kerbheat.llm.spans import SPANS_TYPE, merge_spans
from kerbheat.plans.joins import lookup_join
from kerbheat.plans.lineage import Workspace, materialise


def find_contamination(
    index: DataFrame, benchmark: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``hits`` and ``item_ids`` for every document in a positional index.

    ``hits`` holds the merged word spans that match ``window`` consecutive words of a ``benchmark`` item
    (item_id, text), and ``item_ids`` the distinct ids of the matched items in ascending order. Both are empty for a
    clean document, a null text or an empty benchmark. Items with a null id produce hits but are not listed.
    Duplicate documents and documents with a null id each keep their row.
    """
    matches_by_text = find_matches(index, benchmark, window, slop).groupBy("text_key")
    hits_df = matches_by_text.agg(
        merge_spans(F.collect_set(F.struct("start", "end"))).alias("hits"),
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
    )
    return lookup_join(
        get_indexed_documents(index), hits_df, ["text_key"], "left"
    ).select(
        "doc_id",
        "n_words",
        F.coalesce("hits", F.array().cast(SPANS_TYPE)).alias("hits"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Return the rows of ``docs`` (doc_id, text), unchanged, for which :func:`find_contamination` finds no hits.

    Rows are matched by text, so a clean row is kept even if it shares its id with a contaminated one. Null and empty
    texts count as clean. A temporary index is built for the search and deleted afterwards.
    """
    with Workspace(docs.sparkSession, "decontamination") as workspace:
        matches = find_matches(
            build_index(docs, workspace.new_path()), benchmark, window, slop
        )
        contaminated_keys = materialise(matches.select("text_key").distinct())
    keyed_docs = stash_input_columns(docs, text_key=fingerprint(text_column()))
    return restore_input_columns(
        lookup_join(keyed_docs, contaminated_keys, ["text_key"], "left_anti"), docs
    )
