"""Queries that run each corpus operator with production settings on a full table from a data directory."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbheat.llm.columns import text_column
from kerbheat.llm.decontamination import find_contamination
from kerbheat.llm.jaccard_join import cluster_near_duplicates
from kerbheat.llm.language import fit_language_model, identify_languages
from kerbheat.llm.main_text import extract_main_text
from kerbheat.llm.mixing import allocate_copies, assign_cyclic_weights
from kerbheat.llm.positional_index import build_index
from kerbheat.llm.quality import (
    apply_quality_rules,
    learn_quality_rules,
    add_text_statistics,
)
from kerbheat.llm.repeats import remove_repeats
from kerbheat.llm.sharding import plan_shards
from kerbheat.llm.spans import covered_length
from kerbheat.llm.tables import read_corpus_table
from kerbheat.llm.token_files import read_token_files, write_token_files
from kerbheat.llm.url_filter import ALLOW, BLOCK, classify_urls, create_rule_table
from kerbheat.plans.lineage import Workspace, materialise

URL_RULES = (
    (ALLOW, "org", "/"),
    (BLOCK, "example.org", "/es/"),
    (BLOCK, "example.org", "/en/1"),
    (ALLOW, "com", "/fr/"),
    (BLOCK, "com", "/de/"),
)
SOURCE_WEIGHTS = (3, 1, 2)
MIX_VOLUME = 1.5
MAX_COPIES = 2
SHARDS = 40
MIN_SHARED_WORDS = 51
TOKENIZER_FILE = "byte_bpe_50k.json"


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the longest rule matching its URL, falling back to the rules for its aliases."""
    classified = classify_urls(
        read_corpus_table(spark, data_dir, "pages"), create_rule_table(spark, URL_RULES)
    )
    return classified.select("page_id", "host", "path", "rule", "verdict", "blocked_by")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a data mix 1.5 times the size of the corpus."""
    docs = read_corpus_table(spark, data_dir, "documents")
    allocations = allocate_copies(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), MIX_VOLUME, MAX_COPIES
    )
    allocated_words = (F.col("size") * F.col("copies")).alias("taken")
    return allocations.select(
        "doc_id", "size", "source_size", "target", allocated_words, "source", "copies"
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predictions = identify_languages(
        docs.select("doc_id", "text"), fit_language_model(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the base and learned quality rules."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    statistics = materialise(add_text_statistics(docs).drop("text"))
    rules = learn_quality_rules(
        statistics, read_corpus_table(spark, data_dir, "labels")
    )
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return apply_quality_rules(statistics, rules).select(
        "doc_id", *count_columns, "base_failed", "kept", "rejected_by"
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot across 40 shards balanced by byte size."""
    shard_plan = plan_shards(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text"), SHARDS
    )
    balance_metric = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return shard_plan.select(
        "doc_id",
        "size",
        "text_crc32",
        balance_metric,
        "shard",
        "slot",
        grown_shard,
        "n_tokens",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte count covered by duplicate 400-byte substrings, and a hash of the remaining bytes.

    ``n_shared_words`` counts the words, removed or not, in passages of over 50 words shared with another document.
    """
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeats(docs, min_shared_words=MIN_SHARED_WORDS).select(
        "doc_id",
        F.coalesce(F.octet_length(text_column()), F.lit(0))
        .cast("long")
        .alias("n_bytes"),
        covered_length(F.col("removed")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
        covered_length(F.col("shared")).alias("n_shared_words"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    extracted = extract_main_text(
        read_corpus_table(spark, data_dir, "pages").select("page_id", "url", "html")
    )
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def packed_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents to token files, then read back each document's offset, token count and checksum."""
    docs = read_corpus_table(spark, data_dir, "documents")
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    with Workspace(spark, "tokens") as workspace:
        output_dir = workspace.new_path()
        write_token_files(docs, output_dir, tokenizer_file, end_id=0)
        checksum = F.crc32("ids").alias("ids_crc32")
        return materialise(
            read_token_files(spark, output_dir).select(
                "doc_id", "start", "n_tokens", checksum
            )
        )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and edge count, at Jaccard >= 0.8 on five-word shingles."""
    clusters = cluster_near_duplicates(read_corpus_table(spark, data_dir, "documents"))
    return clusters.select("doc_id", "n_shingles", "component_id", "n_links")


NEAR_DUPLICATE_CLASSES_SQL = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id,
        unnest([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM split WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(*) AS n FROM shingles GROUP BY doc_id
), common AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id GROUP BY ALL
), links AS MATERIALIZED (
    SELECT one, other FROM common JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common.n >= 80 * (a.n + b.n - common.n)
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, links.other FROM reached JOIN links ON links.one = reached.other
)
SELECT doc_id, coalesce(n, 0) AS n_shingles,
    (SELECT min(other) FROM reached WHERE reached.doc_id = documents.doc_id) AS component_id,
    (SELECT count(*) FROM links WHERE one = documents.doc_id) AS n_links
FROM documents LEFT JOIN sizes USING (doc_id)
"""


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by a benchmark item's word 10-gram, and summarise the matching items."""
    item_ids_csv = F.concat_ws(
        ",", F.sort_array(F.col("item_ids").cast("array<string>"))
    )
    with Workspace(spark, "index") as workspace:
        index = build_index(
            read_corpus_table(spark, data_dir, "documents"), workspace.new_path()
        )
        overlap = find_contamination(
            index, read_corpus_table(spark, data_dir, "benchmark")
        ).select(
            "doc_id",
            "n_words",
            covered_length(F.col("hits")).alias("n_hit"),
            F.size("item_ids").cast("long").alias("n_items"),
            F.sha2(item_ids_csv, 256).alias("items_sha256"),
            (F.size("hits") > 0).alias("contaminated"),
        )
        return materialise(overlap)


BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS (
    SELECT doc_id, NULL AS item_id, text FROM documents UNION ALL SELECT NULL, item_id, text FROM benchmark
), split AS MATERIALIZED (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), windows AS MATERIALIZED (
    SELECT item_id, least(len(words), 10) AS width,
        unnest([array_to_string(words[i:i + 9], ' ') FOR i IN range(1, greatest(len(words) - 8, 2))]) AS phrase
    FROM split WHERE doc_id IS NULL AND len(words) > 0
), passages AS (
    SELECT doc_id, width, unnest(range(1, len(words) - width + 2)) AS place,
        unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS phrase
    FROM split, (SELECT DISTINCT width FROM windows) WHERE doc_id IS NOT NULL
), hit_words AS (
    SELECT doc_id, CAST(item_id AS VARCHAR) AS item, unnest(range(place, place + width)) AS word
    FROM passages JOIN windows USING (width, phrase)
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM hit_words GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN hits USING (doc_id) WHERE doc_id IS NOT NULL
"""
