"""Small test corpora. All text is synthetic."""

import random
import re
import string
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_arrow_table, make_df

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, quality int, toxic int",
}
SYLLABLES = {
    "en": "the ing sh wh ly ed and tion ow".split(),
    "de": "sch ung keit ü ß ein ver pf".split(),
    "ru": "ст ов ни ка ра ть ло".split(),
}

# Output and intermediate column names used by the operators, plus some names that need quoting.
CONFLICTING_COLUMN_NAMES = [
    *"""size Count text_key page_key source_key row host rule verdict words lines windows ratio draw target shard slot
    place first piece score lang_pred prediction removed n_words component_id leads site origin _salt _part _input_0
    _input_1""".split(),
    "a.b",
    "a `b`",
]


def generate_text(seed: int, n_words: int, lang: str = "en") -> str:
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3)))
        for _ in range(n_words)
    )
    return "".join(
        word + rng.choice("      ,.\n").replace(",", ", ").replace(".", ". ")
        for word in words
    ).strip()


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"x{rng.randrange(1000)}"
    return " ".join(words)


def make_edge_case_documents() -> list[tuple]:
    """Return rows covering nulls, empty, blank and very long texts, repeated ids, and exact and near duplicates."""
    base_text = generate_text(1, 300)
    rows = [
        (1, base_text, "en", "a"),
        (1, base_text, "en", "a"),
        (2, base_text, "en", "b"),
        (3, apply_random_edits(base_text, 1, 2), "en", None),
        (4, base_text.upper(), None, "a"),
        (5, None, "en", "a"),
        (6, None, None, None),
        (7, "", "de", "b"),
        (8, "", "de", "é"),
        (9, " \t\r\n\x0b\x0c", "de", "Z"),
        (10, "12 345 #$%", "en", "a"),
        (11, "two Words", "en", "b"),
        (12, "TWO\nwords", "en", "b"),
        (13, "É\u00a0é \u2003 😀\x00 \x1c İ\x85x", "de", ""),
        (14, generate_text(2, 200, "de"), "de", "a"),
        (14, generate_text(3, 200, "de"), "de", "a"),
        (None, generate_text(4, 150, "ru"), "ru", "b"),
        (None, generate_text(4, 150, "ru"), "ru", "b"),
        (None, base_text, "en", "b"),
        (-5, "again " * 400, "en", "a"),
        (2**62, generate_text(5, 40_000) + base_text[:900], "en", "b"),
    ]
    return [(*row, len(row[1]) if row[1] else None) for row in rows]


def make_documents_with_ids(texts: Iterable[str | None]) -> list[dict]:
    return [{"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts)]


def table(
    spark: SparkSession, rows: Iterable[tuple | dict], name: str = "documents"
) -> DataFrame:
    return make_df(spark, rows, SCHEMAS[name]).repartition(2)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    tags = F.create_map(F.lit("key"), F.lit(1)).alias("tags")
    return df.select(
        "*", *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMN_NAMES), tags
    )


def assert_columns_passed_through(result: DataFrame, *added_columns: str) -> None:
    """Assert that each conflicting column appears once and keeps its input value unless in ``added_columns``."""
    actual = result.toArrow()
    assert len({name.lower() for name in actual.column_names}) == actual.num_columns
    for name in CONFLICTING_COLUMN_NAMES:
        assert {value == "mine" for value in actual[name].to_pylist()} == {
            name not in added_columns
        }, name


def write_corpus(folder: Path, **tables: Iterable[tuple | dict]) -> str:
    """Write the corpus tables to ``folder`` as Parquet and return its path. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, ()), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def read_rows(data_dir: str, name: str = "documents") -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
    ]


def run_corpus_sql(sql: str, data_dir: str) -> list[tuple]:
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
        )
    return connection.sql(sql).fetchall()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
