"""Tests for the query plan properties that jobs rely on to scale."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from kerbheat.grid import CITY_GRID, KERB_GRID
from kerbheat.operators.cells import count_by_cell
from kerbheat.operators.geofences import count_by_fence
from kerbheat.operators.neighbourhoods import neighbourhood_sums
from kerbheat.operators.zones import points_in_rectangle
from kerbheat.plans.joins import (
    BROADCAST_SETTING,
    lookup_join,
    measure_bytes,
    filter_possible_matches,
    salted_join,
)
from kerbheat.plans.lineage import CHECKPOINT_SETTING, materialise, new_scratch_path
from kerbheat.plans.parallel import run_concurrently
from kerbheat.plans.ranking import rank_top_k, with_row_number
from kerbheat.queries.catalog import REPORTS
from kerbheat.sources.tables import read_table
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    executed_plan,
    make_df,
    make_points_df,
    rows_moved,
    collect_rows,
    settings,
)

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture
def checkpointed(spark, monkeypatch):
    """Capture DataFrames checkpointed during a test, since checkpointing truncates the result's lineage."""
    df_class, captured_dfs = type(spark.range(0)), []
    original_checkpoint = df_class.checkpoint
    monkeypatch.setattr(
        df_class,
        "checkpoint",
        lambda df: captured_dfs.append(df) or original_checkpoint(df),
    )
    return captured_dfs


@pytest.fixture
def rows_read(spark, monkeypatch):
    """Return per-table accumulators that count the rows read by reports across all their Spark jobs."""
    accumulators = {
        name: spark.sparkContext.accumulator(0) for name in ("trips", "geofences")
    }

    def read_table_with_row_count(session, data_dir, table):
        def count_rows(batches):
            for batch in batches:
                accumulators[table].add(batch.num_rows)
                yield batch

        df = read_table(session, data_dir, table)
        return df.mapInArrow(count_rows, df.schema) if table in accumulators else df

    monkeypatch.setattr("kerbheat.queries.inputs.read_table", read_table_with_row_count)
    return accumulators


@pytest.mark.parametrize(
    "name",
    [
        "adaptive_zones",
        "best_zone_placement",
        "count_by_zone",
        "heat_map_pyramid",
        "hot_cells_dropoff_passengers",
        "hot_geofences",
        "hot_square_streaks",
        "local_moran_clusters",
        "separated_hot_cells",
        "sql_spatial_join",
        "top_cells",
        "zone_flows",
    ],
)
def test_trips_are_scanned_once_without_python_udfs_or_nested_loop_joins(
    spark, small_dir, checkpointed, name
):
    plan = "\n".join(
        map(executed_plan, [REPORTS[name].run(spark, small_dir), *checkpointed])
    )
    assert (
        sum("FileScan" in line and "_point#" in line for line in plan.splitlines()) == 1
    )
    assert not any(
        operator in plan
        for operator in ("Python", "InPandas", "CartesianProduct", "NestedLoop")
    )


@pytest.mark.parametrize(
    "name",
    [
        "greedy_zone_cover",
        "hot_cells_fine_grid",
        "hot_regions",
        "top_cells",
        "zone_density",
        "zone_hot_cell_share",
    ],
)
def test_trips_are_read_once_across_all_report_jobs(spark, small_dir, rows_read, name):
    REPORTS[name].run(spark, small_dir).collect()
    assert rows_read["trips"].value == read_table(spark, small_dir, "trips").count()


@pytest.mark.parametrize(
    "name",
    [
        "active_geofence_counts",
        "dissolve_geofences",
        "geofence_zone_overlaps",
        "hot_geofences",
    ],
)
def test_inputs_are_read_once_when_geofences_exceed_broadcast_threshold(
    spark, small_dir, rows_read, name
):
    with settings(spark, {BROADCAST_SETTING: "20000"}):
        assert_matches_sql(
            REPORTS[name].run(spark, small_dir), REPORTS[name].sql, small_dir
        )
    assert (
        rows_read["geofences"].value
        == read_table(spark, small_dir, "geofences").count()
    )
    trip_count = (
        0
        if name == "geofence_zone_overlaps"
        else read_table(spark, small_dir, "trips").count()
    )
    assert rows_read["trips"].value == trip_count


def test_pickups_far_from_small_geofences_are_not_replicated_or_shuffled(
    spark, checkpointed
):
    small_fences = [(n, n / 100, 0.0, n / 100 + 1e-4, 1e-4) for n in range(100)]
    schema = "fence_id bigint, min_lon double, min_lat double, max_lon double, max_lat double"
    fences_df = make_df(spark, [*small_fences, (100, 0.0, 0.0, 1.0, 1.0)], schema)
    points_df = spark.range(50_000).selectExpr(
        "if(id % 2 = 0, 0, id / 50000) AS lon", "if(id % 2 = 0, 0, 0.5D) AS lat"
    )
    with settings(spark, {BROADCAST_SETTING: "20000"}), rows_moved(spark) as metrics:
        assert_same_rows(
            count_by_fence(points_df, fences_df), [(0, 25_000), (100, 50_000)]
        )
    assert metrics["shuffled"] < 5000 and max(df.count() for df in checkpointed) < 500


def test_filter_possible_matches_has_no_false_negatives_and_few_false_positives(
    spark, as_if_huge
):
    candidates_df = filter_possible_matches(
        spark.range(100_000), spark.range(0, 100_000, 50), ["id"]
    )
    assert (
        candidates_df.where("id % 50 = 0").count() == 2000
        and candidates_df.count() < 2500
    )


def test_rank_top_k_without_limit_ranks_all_rows_per_group(spark):
    df = spark.range(9).withColumn("group", F.nullif(F.col("id") % 3, F.lit(0)))
    ranked_df = rank_top_k(df, [F.desc("id")], None, by=["group"])
    assert_same_rows(ranked_df, [(i, i % 3 or None, 3 - i // 3) for i in range(9)])


@pytest.mark.parametrize(
    "name", ["join_points_to_zones", "assign_smallest_zone", "nearest_stand"]
)
def test_small_table_join_does_not_shuffle_trips(spark, small_dir, name):
    plan = executed_plan(REPORTS[name].run(spark, small_dir))
    assert "Exchange" not in plan[: plan.index("FileScan parquet [trip_id")]


def test_scan_prunes_columns_and_validates_each_once(spark, small_dir):
    plan = executed_plan(REPORTS["count_by_cell"].run(spark, small_dir))
    assert "ReadSchema: struct<pickup_time:string,pickup_point:string>" in plan
    assert plan.count("RLIKE") == 2


def test_bounds_predicates_are_pushed_down_to_typed_table_scan(spark, tmp_path):
    make_points_df(spark, [(-74.0, 40.7)]).write.parquet(str(tmp_path / "points"))
    points_df = spark.read.parquet(str(tmp_path / "points"))
    for query in (
        points_in_rectangle(points_df, "-75,40,-73,41"),
        count_by_cell(points_df, CITY_GRID),
    ):
        assert (
            "GreaterThanOrEqual(lon" in executed_plan(query).split("PushedFilters")[1]
        )


def test_neighbourhood_sums_on_large_grid_do_not_shuffle_after_join(spark):
    squares_df = make_df(
        spark, [(-740_000, 407_000, 1)], "x bigint, y bigint, point_count bigint"
    )
    plan = executed_plan(neighbourhood_sums(squares_df, KERB_GRID))
    assert "Exchange" not in plan[: plan.index("SortMergeJoin")]


def test_lookup_join_broadcasts_only_within_size_threshold(spark):
    df = spark.range(100)
    lookup_df = spark.range(10).withColumn(
        "notes", F.array(F.struct(F.repeat(F.lit("x"), 1000)))
    )
    assert 10_000 < measure_bytes(lookup_df) < 11_000
    for threshold, strategy in [
        ("11000", "BroadcastHashJoin [id"),
        ("10000", "SortMergeJoin"),
    ]:
        with settings(spark, {BROADCAST_SETTING: threshold}):
            assert strategy in executed_plan(lookup_join(df, lookup_df, ["id"]))


def test_salted_join_distributes_duplicate_hot_key_rows_across_partitions(spark):
    skewed_df = spark.range(90_000, numPartitions=64).selectExpr(
        "if(id % 3 > 0, 0, id) AS id"
    )
    with settings(spark, NO_COALESCE_CONF):
        joined_df = salted_join(skewed_df, spark.range(90_000), ["id"]).select(
            F.spark_partition_id()
        )
        partition_sizes = Counter(collect_rows(joined_df))
    assert partition_sizes.total() == 90_000
    assert max(partition_sizes.values()) < 30_000


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    df = spark.range(3000).withColumn(
        "key", F.when(F.col("id") < 2000, 4).when(F.col("id") < 2990, F.col("id") % 9)
    )
    lookup_df = make_df(
        spark, [(4, "a"), (4, "b"), (5, "c"), (None, "d")], "key bigint, label string"
    )
    assert_same_rows(
        salted_join(df, lookup_df, ["key"], how),
        collect_rows(df.join(lookup_df, ["key"], how)),
    )


def test_row_numbers_are_consecutive_across_partitions(spark):
    with settings(spark, NO_COALESCE_CONF):
        numbered_df = with_row_number(spark.range(1000), [F.desc("id")], "position")
    assert_same_rows(numbered_df, [(i, 1000 - i) for i in range(1000)])


def test_rank_top_k_applies_group_limit_before_shuffle(spark):
    top_df = rank_top_k(
        spark.range(1000).withColumn("odd", F.col("id") % 2),
        [F.desc("id")],
        2,
        by=["odd"],
    )
    assert_same_rows(top_df, [(999, 1, 1), (997, 1, 2), (998, 0, 1), (996, 0, 2)])
    assert "row_number(), 2, Partial" in executed_plan(top_df)


def test_intermediate_results_use_checkpoint_dir(spark):
    checkpoint_file = (
        materialise(spark.range(3))
        ._jdf.queryExecution()
        .analyzed()
        .rdd()
        .getCheckpointFile()
        .get()
    )
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert checkpoint_dir in checkpoint_file
    assert new_scratch_path(spark, "sample").startswith(checkpoint_dir)


def test_run_concurrently_propagates_exceptions(spark):
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda n: spark.range(n).count() / n, [2, 0, 1])
