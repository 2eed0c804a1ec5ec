"""Incremental and streaming jobs match the batch result, regardless of input batching or failure point."""

import random
from contextlib import contextmanager
from datetime import datetime, timedelta
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from kerbheat.cli import main
from kerbheat.jobs.deliveries import (
    build_delivery,
    merge_deliveries,
    split_monthly_deliveries,
    read_cell_counts,
    read_current_trips,
    refresh_cell_counts,
)
from kerbheat.queries import inputs
from kerbheat.queries.cells import CUBE_AXES, scored_sql
from kerbheat.queries.deliveries import (
    MERGE_TRIP_DELIVERIES_SQL,
    REFRESH_CELL_COUNTS_SQL,
)
from kerbheat.queries.inputs import PERIOD_EVENTS_SQL, with_square_sql
from kerbheat.queries.zone_history import ZONE_EVENTS_SQL
from kerbheat.queries.zones import COUNT_BY_ZONE_SQL
from kerbheat.sources import storage
from kerbheat.sources.store import (
    RETAINED_VERSIONS_CONF_KEY,
    BatchId,
    TableChange,
    VersionedStore,
    TableSpec,
)
from kerbheat.sources.tables import SCHEMAS, read_table, stream_table
from kerbheat.sources.trip_files import stream_trips
from kerbheat.streaming.bursts import StreamingSquareBursts
from kerbheat.streaming.cells import StreamingCellCounts, StreamingHotCells
from kerbheat.streaming.live_job import STATE_PARTITIONS_CONF_KEY
from kerbheat.streaming.zones import StreamingHotZones, StreamingZoneWindows
from tests.made_up import HOTSPOT_POINT, make_edge_case_trips, make_trip_line
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    assert_same_rows,
    make_df,
    rows_moved,
    collect_rows,
    run_sql,
    settings,
    run_sql_to_pandas,
)

GRIDDED_EVENTS_SQL = f"""
    WITH {PERIOD_EVENTS_SQL} SELECT x, y, ts, trip_id, received_at FROM {with_square_sql("events")} WHERE in_city
"""


@contextmanager
def stop_at_commit(commit_number, when="before", expected_error=OSError):
    """Inject a failure just before or after the given commit (1-based). Its data files are already written."""
    create_text = storage.create_text
    commit_counter = count(1)

    def failing_create_text(*args):
        should_fail = next(commit_counter) == commit_number
        if when == "after" or not should_fail:
            create_text(*args)
        if should_fail:
            raise OSError("stopped for the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        expected_error, match="stopped for the test"
    ):
        patch.setattr(storage, "create_text", failing_create_text)
        yield


def write_landing_file(folder, name, trips):
    folder.mkdir(exist_ok=True)
    pq.write_table(
        make_arrow_table(trips, SCHEMAS["trips"]), folder / f"{name}.parquet"
    )


def run_with_restart(job_factory, stream, when="before"):
    with stop_at_commit(2, when, StreamingQueryException):
        job_factory().catch_up(stream)
    return job_factory().catch_up(stream)


@pytest.fixture
def state(tmp_path):
    return str(tmp_path / "state")


@pytest.fixture
def arriving(spark, tmp_path):
    """Stream the edge-case trips in three micro-batches, out of event-time order."""
    for batch_number in range(3):
        write_landing_file(
            tmp_path / "landing", batch_number, make_edge_case_trips()[batch_number::3]
        )
    return stream_table(spark, str(tmp_path / "landing"), "trips", files_per_batch=1)


def test_store_commits_are_idempotent_and_rewrite_only_affected_partitions(
    spark, state
):
    labels = TableSpec("labels", "id bigint, label string", "id div 10")
    log = TableSpec("log", "id bigint")

    def commit_batch(batch_number, *rows):
        store = VersionedStore(spark, state)
        df = make_df(spark, rows, labels.schema)
        store.commit(
            BatchId("feed", batch_number),
            store.upserted(labels, df, ["id"]),
            TableChange(log, df),
        )

    commit_batch(0, (1, "a"), (2, "b"), (11, "c"))
    before = VersionedStore(spark, state)
    with stop_at_commit(1):
        commit_batch(1, (1, "lost"))
    commit_batch(1, (2, "B"), (3, "d"))
    commit_batch(0, (4, "replayed"))
    after = VersionedStore(spark, state)
    assert_same_rows(after.read(labels), [(1, "a"), (2, "B"), (3, "d"), (11, "c")])
    assert_same_rows(after.read(log), [(1,), (2,), (2,), (3,), (11,)])
    assert_same_rows(before.read(labels), [(1, "a"), (2, "b"), (11, "c")])
    assert after.current_folders(labels, [1]) == before.current_folders(labels, [1])


def test_repeated_appends_are_compacted(spark, state, monkeypatch):
    monkeypatch.setattr("kerbheat.sources.store._MOST_PIECES", 3)
    store = VersionedStore(spark, state)
    table = TableSpec("numbers", "id bigint")
    for number in range(5):
        store.commit(
            BatchId("feed", number),
            store.appended(table, spark.range(number, number + 1)),
        )
    assert len(store.current_folders(table)) == 2
    assert_same_rows(store.read(table), [(number,) for number in range(5)])


def make_out_of_order_trips(size):
    """Build trips with IDs uncorrelated with arrival time. The first and last hold the min and max of both."""
    ids = [0, *random.Random(0).sample(range(1, 10**9), size - 2), 10**9]
    trip = {"pickup_point": HOTSPOT_POINT, "pickup_time": "2012-01-01 08:00:00"}
    times = (datetime(2012, 1, 2) + timedelta(minutes=minute) for minute in range(size))
    return [
        {**trip, "trip_id": trip_id, "received_at": time}
        for trip_id, time in zip(ids, times)
    ]


@pytest.mark.parametrize("job", [merge_deliveries, refresh_cell_counts])
def test_small_delivery_does_not_shuffle_or_rewrite_store(spark, state, job):
    history = make_out_of_order_trips(5000)
    updated_fields = {
        "pickup_point": "(-74.105,40.705)",
        "received_at": datetime(2012, 2, 1),
    }
    corrections = [{**history[0], **updated_fields}, {**history[-1], **updated_fields}]
    first, empty, second = (
        build_delivery(str(len(rows)), make_df(spark, rows, SCHEMAS["trips"]))
        for rows in (history, [], corrections)
    )
    files = job(spark, [first], state).inputFiles()
    assert job(spark, [empty], state).inputFiles() == files
    with rows_moved(spark) as metrics:
        result = job(spark, [second], state)
    assert 0 < metrics["shuffled"] < 50 and 0 < metrics["written"] < 10
    if job is merge_deliveries:
        assert result.count() == 5000 and result.where("lon = -74.105").count() == 2
    else:
        assert_same_rows(result.select("point_count"), [(2,), (4998,)])


def test_small_batch_does_not_shuffle_or_rewrite_deduplication_state(
    spark, tmp_path, state
):
    def ingest_and_count(name, trips):
        write_landing_file(tmp_path / "landing", name, trips)
        return StreamingCellCounts(spark, state).catch_up(
            stream_table(spark, str(tmp_path / "landing"), "trips")
        )

    history = make_out_of_order_trips(5000)
    ingest_and_count("history", history)
    with rows_moved(spark) as metrics:
        counts = ingest_and_count(
            "copy and new", [history[0], {**history[-1], "trip_id": 7}]
        )
    assert 0 < metrics["shuffled"] < 50 and 0 < metrics["written"] < 10
    assert counts.first().point_count == 5001


def test_compaction_skips_large_folders(spark, state, monkeypatch):
    monkeypatch.setattr("kerbheat.sources.store._MOST_PIECES", 3)
    store = VersionedStore(spark, state)
    table = TableSpec("numbers", "id bigint")
    store.commit(BatchId("feed", 0), store.appended(table, spark.range(10, 50_000)))
    (large_folder,) = store.current_folders(table)
    for number in range(1, 7):
        store.commit(
            BatchId("feed", number),
            store.appended(table, spark.range(number, number + 1, numPartitions=1)),
        )
    assert (
        large_folder in store.current_folders(table)
        and len(store.current_folders(table)) <= 4
    )
    assert store.read(table).distinct().count() == store.read(table).count() == 49_996


def test_writer_retains_configured_version_count_and_preexisting_files(spark, tmp_path):
    table = TableSpec("numbers", "id bigint", "id % 2")
    folder = tmp_path / "store"
    VersionedStore(spark, str(folder)).commit(
        BatchId("feed", 0), TableChange(table, spark.range(2))
    )
    existing_paths = set(folder.rglob("*"))
    stale_store = VersionedStore(spark, str(folder))
    with settings(spark, {RETAINED_VERSIONS_CONF_KEY: "3"}):
        store = VersionedStore(spark, str(folder))
    store.commit(
        BatchId("feed", 1), TableChange(table, spark.range(2, 4), replaced=[0, 1])
    )
    for number in range(2, 14):
        store.commit(
            BatchId("feed", number),
            TableChange(table, spark.range(2 * number, 2 * number + 1), replaced=[0]),
        )
    assert existing_paths <= set(folder.rglob("*"))
    assert len(set(folder.glob("numbers/*/part=*")) - existing_paths) == 3 + 1
    assert len(set(folder.glob("commits/*.json")) - existing_paths) == 3
    assert_same_rows(VersionedStore(spark, str(folder)).read(table), [(3,), (26,)])
    with pytest.raises(FileExistsError):
        stale_store.commit(BatchId("other", 0), TableChange(table, spark.range(1)))


def test_state_partition_count_is_configurable(spark, arriving, tmp_path, state):
    with settings(spark, {STATE_PARTITIONS_CONF_KEY: "3"}):
        StreamingHotCells(spark, state).catch_up(arriving)
    assert (
        len(list((tmp_path / "state" / "checkpoint" / "state" / "0").glob("[0-9]*")))
        == 3
    )


def test_concurrent_writer_cannot_overwrite_commit(spark, state):
    first = VersionedStore(spark, state)
    second = VersionedStore(spark, state)
    change = TableChange(TableSpec("numbers", "id bigint"), spark.range(1))
    first.commit(BatchId("a", 0), change)
    with pytest.raises(FileExistsError):
        second.commit(BatchId("b", 0), change)


def test_merge_deliveries_is_order_independent_and_idempotent(spark, odd_dir, state):
    trips = read_table(spark, odd_dir, "trips")
    newest_first = split_monthly_deliveries(trips)[::-1]
    with stop_at_commit(2):
        merge_deliveries(spark, newest_first, state)
    merged = merge_deliveries(
        spark, [*newest_first, build_delivery("resent", trips.limit(500))], state
    )
    assert_matches_sql(merged, MERGE_TRIP_DELIVERIES_SQL, odd_dir)


@pytest.mark.parametrize("when", ["before", "after"])
def test_cell_count_refresh_resumes_after_failure(spark, odd_dir, state, when):
    deliveries = split_monthly_deliveries(read_table(spark, odd_dir, "trips"))
    with stop_at_commit(2, when):
        refresh_cell_counts(spark, deliveries, state)
    assert_matches_sql(
        refresh_cell_counts(spark, deliveries * 2, state),
        REFRESH_CELL_COUNTS_SQL,
        odd_dir,
    )


def test_month_with_new_rows_is_reprocessed_and_corrections_remove_empty_cells(
    spark, state
):
    def make_deliveries(*points):
        trip = {"trip_id": 1, "pickup_time": "2012-01-01 08:00:00"}
        rows = [
            {**trip, "pickup_point": point, "received_at": datetime(2012, 1, day)}
            for day, point in enumerate(points, 1)
        ]
        return split_monthly_deliveries(make_df(spark, rows, SCHEMAS["trips"]))

    assert (
        refresh_cell_counts(spark, make_deliveries(HOTSPOT_POINT), state).first().x
        == -7383
    )
    with stop_at_commit(1):
        refresh_cell_counts(
            spark, make_deliveries(HOTSPOT_POINT, "(-74.105,40.705)"), state
        )
    counts = refresh_cell_counts(
        spark,
        make_deliveries(HOTSPOT_POINT, "(-74.105,40.705)", "(-74.205,40.705)"),
        state,
    )
    assert collect_rows(counts.select("x", "point_count")) == [(-7421, 1)]
    assert (
        refresh_cell_counts(
            spark,
            make_deliveries(HOTSPOT_POINT, HOTSPOT_POINT, HOTSPOT_POINT, "no fix"),
            state,
        ).collect()
        == []
    )


@pytest.mark.parametrize("limits", [None, "as_if_huge"])
def test_streaming_zone_counts(spark, request, odd_dir, tmp_path, state, limits):
    if limits:
        request.getfixturevalue(limits)
    (tmp_path / "landing").mkdir()
    for number in range(3):
        lines = [
            make_trip_line(trip["pickup_point"]).replace("\n", "?")
            for trip in make_edge_case_trips()[number::3]
        ]
        (tmp_path / "landing" / f"{number}.csv").write_text(
            "\n".join([*lines, "", "header"]), encoding="utf-8"
        )
    stream = stream_trips(spark, str(tmp_path / "landing"), files_per_batch=1)
    counts = run_with_restart(
        lambda: StreamingHotZones(spark, state, inputs.zones(spark, odd_dir)), stream
    )
    assert_matches_sql(counts, COUNT_BY_ZONE_SQL, odd_dir)


def test_streaming_zone_windows(spark, odd_dir, arriving, state):
    windows = run_with_restart(
        lambda: StreamingZoneWindows(spark, state, inputs.zones(spark, odd_dir)),
        arriving,
    )
    expected = {}
    for rectangle, time, _ in run_sql(
        f"WITH {ZONE_EVENTS_SQL} SELECT * FROM zone_events", odd_dir
    )[1]:
        latest_start = time.replace(minute=time.minute // 30 * 30, second=0)
        for start in (latest_start, latest_start - timedelta(minutes=30)):
            window = rectangle, start, start + timedelta(hours=1)
            expected[window] = expected.get(window, 0) + 1
    assert_same_rows(windows, [(*window, total) for window, total in expected.items()])


def test_streaming_hot_cells(spark, odd_dir, arriving, state):
    sql = f"""
        WITH cells AS (
            SELECT date_trunc('month', ts)::DATE AS pickup_month, x, y, day(ts) AS z, count(*) AS point_count
            FROM ({GRIDDED_EVENTS_SQL}) GROUP BY ALL
        )
        SELECT pickup_month, rank, x, y, z, gi_score FROM {scored_sql(CUBE_AXES, "pickup_month")} WHERE rank <= 50
    """
    assert_matches_sql(
        run_with_restart(lambda: StreamingHotCells(spark, state), arriving, "after"),
        sql,
        odd_dir,
    )


@pytest.mark.parametrize("when", ["before", "after"])
def test_streaming_cell_counts_deduplicate_across_batches(
    spark, odd_dir, arriving, state, when
):
    records = run_sql_to_pandas(GRIDDED_EVENTS_SQL, odd_dir).drop_duplicates()
    is_late = records.received_at - records.ts > timedelta(hours=24)
    expected = (
        is_late.groupby([records.x, records.y, records.ts.dt.date])
        .agg(["size", "sum"])
        .reset_index()
    )
    counts = run_with_restart(lambda: StreamingCellCounts(spark, state), arriving, when)
    assert_same_rows(counts, expected.itertuples(index=False))


def test_streaming_bursts(spark, odd_dir, arriving, state):
    bursts = []
    for x, y, time, *_ in sorted(run_sql(GRIDDED_EVENTS_SQL, odd_dir)[1]):
        if (
            bursts
            and bursts[-1][:2] == (x, y)
            and time - bursts[-1][3] <= timedelta(minutes=30)
        ):
            bursts[-1] = (x, y, bursts[-1][2], time, bursts[-1][4] + 1)
        else:
            bursts.append((x, y, time, time, 1))
    result = run_with_restart(lambda: StreamingSquareBursts(spark, state), arriving)
    assert_same_rows(result, [burst for burst in bursts if burst[4] >= 3])


def test_late_pickup_merges_bursts_across_month_boundary(spark, tmp_path, state):
    def ingest_and_get_burst_sizes(name, *times):
        write_landing_file(
            tmp_path / "landing",
            name,
            [{"pickup_point": HOTSPOT_POINT, "pickup_time": time} for time in times],
        )
        stream = stream_table(spark, str(tmp_path / "landing"), "trips")
        return sorted(
            row.point_count
            for row in StreamingSquareBursts(spark, state).catch_up(stream).collect()
        )

    initial_times = [
        "2012-01-31 23:20:00",
        "2012-02-01 00:20:00",
        "2012-02-01 00:50:01",
    ] * 3
    assert ingest_and_get_burst_sizes("early", *initial_times) == [3, 3, 3]
    assert ingest_and_get_burst_sizes("unusable", "no clock") == [3, 3, 3]
    assert ingest_and_get_burst_sizes("late", "2012-01-31 23:50:00") == [3, 7]


def test_cli_persists_results(spark, tmp_path, state):
    trip = {
        "trip_id": 1,
        "pickup_point": HOTSPOT_POINT,
        "pickup_time": "2012-1-1 8:00:00",
        "received_at": datetime(2012, 1, 3),
    }
    write_landing_file(tmp_path / "landing", "only", [trip, trip])
    for command in (
        ["merge", "trips"],
        ["merge", "cell-counts"],
        ["live", "cell-counts"],
    ):
        main([*command, str(tmp_path / "landing"), state])
    assert read_current_trips(spark, state).count() == 1
    assert collect_rows(read_cell_counts(spark, state).select("point_count")) == [(1,)]
    assert collect_rows(
        StreamingCellCounts(spark, state).result().select("point_count", "late_count")
    ) == [(1, 1)]
