"""Build a sharded training mix from raw documents.

    spark-submit --conf spark.checkpoint.dir=SHARED --py-files kerbheat.zip corpus_pipeline.py DATA_DIR OUTPUT

Each stage reads the full output of the previous one and is materialized as Parquet before the next begins, so
losing an executor recomputes at most one stage. Every stage accepts empty input, nulls, duplicate rows and extra
columns; all but the last return input rows unmodified.
"""

import argparse
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from kerbheat.llm.batches import BATCH_BYTES, ARROW_BATCH_BYTES_KEY
from kerbheat.llm.decontamination import drop_contaminated
from kerbheat.llm.jaccard_join import drop_near_duplicates
from kerbheat.llm.language import fit_language_model, filter_identified_languages
from kerbheat.llm.mixing import mix_sources, assign_cyclic_weights
from kerbheat.llm.queries import MAX_COPIES, MIX_VOLUME, SHARDS, SOURCE_WEIGHTS
from kerbheat.llm.sharding import shard_documents, write_shards
from kerbheat.llm.tables import read_corpus_table
from kerbheat.plans.lineage import Workspace, new_scratch_path, written
from kerbheat.session import get_session

MIN_LANGUAGE_SCORE = 0.05

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def in_small_batches(stage: Stage) -> Stage:
    """Limit Arrow batches to a few megabytes. The setting is session-wide, so it also covers the stage's write."""

    @wraps(stage)
    def wrapper(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        spark.conf.set(ARROW_BATCH_BYTES_KEY, BATCH_BYTES)
        return stage(spark, docs, sf_dir)

    return wrapper


@in_small_batches
def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language model on the documents' own labels and drop texts that match no known language.

    Null texts and texts with no letters are dropped. A null or incorrect label does not count against a document.
    If no row is labelled, every text containing a letter is kept.
    """
    return filter_identified_languages(
        docs, fit_language_model(docs), MIN_LANGUAGE_SCORE
    )


@in_small_batches
def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, with the smallest id, per cluster of exact and near duplicates. Texts with no words are all kept."""
    return drop_near_duplicates(docs)


@in_small_batches
def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full.

    Null and empty texts are kept. An empty benchmark drops nothing.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


@in_small_batches
def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight. Upsampled documents appear as duplicate rows.

    A null source is treated as a separate source and sorts last.
    """
    return mix_sources(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), MIX_VOLUME, MAX_COPIES
    )


@in_small_batches
def deal_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign a ``shard`` and ``slot`` to every row, including duplicates, and add its size, tokens and checksum."""
    return shard_documents(docs, SHARDS)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_to_weights),
    ("sharding", deal_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. Only the final output remains in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *intermediate_stages, (final_name, final_stage) = STAGES
    with Workspace(spark, "stages") as workspace:
        for _, stage in intermediate_stages:
            docs = workspace.table(stage(spark, docs, sf_dir))
        return written(
            final_stage(spark, docs, sf_dir), new_scratch_path(spark, final_name)
        )


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a sharded training mix."
    )
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the shards")
    args = parser.parse_args()
    write_shards(run(get_session("corpus-pipeline"), args.data_dir), args.output)


if __name__ == "__main__":
    main()
