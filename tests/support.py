"""Helpers for building small test inputs and comparing results."""

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from kerbheat.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}


def make_arrow_table(rows: Iterable[tuple | dict], schema: str) -> pa.Table:
    """Build an Arrow table from complete tuples or from dicts, whose missing fields become null."""
    fields = {
        name: _ARROW_TYPES[type_name]
        for name, type_name in map(str.split, schema.split(","))
    }
    records = [row if isinstance(row, dict) else dict(zip(fields, row)) for row in rows]
    return pa.Table.from_pylist(records, pa.schema(fields))


def make_df(
    spark: SparkSession, rows: Iterable[tuple | dict], schema: str
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def make_points_df(spark: SparkSession, points: Iterable[Iterable[float]]) -> DataFrame:
    return make_df(
        spark, [tuple(map(float, point)) for point in points], "lon double, lat double"
    )


def write_tables(folder: Path, **tables: Iterable[tuple | dict]) -> str:
    """Write the tables to ``folder`` as Parquet and return its path. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, ()), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def collect_rows(df: DataFrame) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB against the tables in ``data_dir`` and return the column names and rows."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
        )
    relation = connection.sql(sql)
    return list(relation.columns), relation.fetchall()


def run_sql_to_pandas(sql: str, data_dir: str) -> pd.DataFrame:
    columns, rows = run_sql(sql, data_dir)
    return pd.DataFrame(rows, columns=columns)


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that the rows match in any order, including duplicates. Doubles must agree to nine significant digits."""
    actual = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual,
        key=_nulls_last_key,
    )
    expected = sorted(expected, key=_nulls_last_key)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    columns, rows = run_sql(sql, data_dir)
    assert actual.columns == columns, f"{actual.columns} instead of {columns}"
    assert_same_rows(actual, rows)


def executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan, after adaptive re-planning and exchange reuse."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    final_plan_lines, initial_plan_indent = [], None
    for line in plan.splitlines():
        indent = len(re.match(r"[ :]*", line)[0])
        if initial_plan_indent is None or indent <= initial_plan_indent:
            initial_plan_indent = indent if "== Initial Plan ==" in line else None
            final_plan_lines.append(line)
    return "\n".join(final_plan_lines)


@contextmanager
def rows_moved(spark: SparkSession) -> Iterator[Counter]:
    """Yield a counter that, on exit, holds the number of rows ``shuffled`` and ``written`` to tables by the block's jobs."""
    scala_context = spark.sparkContext._jsc.sc()
    metrics = Counter()

    def get_next_stage_id() -> int:
        return (
            spark.sparkContext.parallelize([0], 1)
            .map(lambda _: TaskContext.get().stageId())
            .first()
        )

    first_stage_id = get_next_stage_id()
    yield metrics
    stage_ids = range(first_stage_id, get_next_stage_id())
    scala_context.listenerBus().waitUntilEmpty()
    for stage_id in stage_ids:
        if spark.sparkContext.statusTracker().getStageInfo(stage_id):
            stage = scala_context.statusStore().lastStageAttempt(stage_id)
            metrics.update(
                shuffled=stage.shuffleWriteRecords(), written=stage.outputRecords()
            )


@contextmanager
def settings(spark: SparkSession, overrides: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _nulls_last_key(row: tuple) -> tuple:
    return tuple((value is None, 0 if value is None else value) for value in row)


def _values_match(actual: object, wanted: object) -> bool:
    if isinstance(actual, float) and isinstance(wanted, float):
        return math.isclose(actual, wanted, rel_tol=1e-9, abs_tol=1e-13)
    return actual == wanted
