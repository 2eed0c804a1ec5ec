"""Tests for readers, writers and file-based jobs. All input lines, including malformed ones, are synthetic."""

from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from kerbheat.cli import main
from kerbheat.jobs import batches
from kerbheat.jobs.analyses import (
    analyse_cells,
    analyse_zones,
    run_hot_cells,
    run_hot_zones,
)
from kerbheat.jobs.archive import (
    backfill_hot_cells,
    ingest_trip_files,
    read_backfill,
    read_pickups,
    read_quarantine,
)
from kerbheat.jobs.batches import BatchRejectedError, BatchRunner, Task
from kerbheat.sources.results import read_csv_with_line_numbers, write_csv
from kerbheat.sources.tables import SCHEMAS
from kerbheat.sources.trip_files import (
    list_archive,
    read_archive,
    read_trips,
    write_archive,
)
from kerbheat.sources.zone_files import read_zones
from tests.made_up import make_trip_line
from tests.support import (
    assert_same_rows,
    executed_plan,
    make_df,
    collect_rows,
    settings,
)

MIDTOWN = "(-73.985,40.755)"
HARBOUR = "(-74.205,40.605)"
SPECIAL_FILE_NAMES = ["plain.csv", "resent for analysis.csv", "50% [draft]+{a}=b.csv"]


def write_lines(path: Path, *lines: str) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines))
    return str(path)


def read_output_lines(folder: Path | str) -> list[str]:
    return [
        line
        for part_file in sorted(Path(folder).glob("part-*"))
        for line in part_file.read_text().splitlines()
    ]


@pytest.fixture
def trips(tmp_path):
    lines = [
        make_trip_line(MIDTOWN),
        make_trip_line(MIDTOWN),
        "",
        make_trip_line(HARBOUR),
    ]
    return write_lines(tmp_path / "archive" / "trips for analysis.csv", *lines)


@pytest.fixture
def zones(tmp_path):
    return write_lines(
        tmp_path / "zones.tsv",
        "-75,40,-73,41\twhole city",
        "-74,40.7,-73.9,40.8",
        "1,1,2,2",
    )


def test_read_trips_parses_by_position_regardless_of_field_count(spark, tmp_path):
    wide_line = make_trip_line("(1,2)") + ";" * 30_000
    quoted_line = '"' + make_trip_line("(3,4)") + "\r"
    path = write_lines(
        tmp_path / "trips.csv",
        wide_line,
        quoted_line,
        "a;b;c;d;e;(5,6)",
        "a;short",
        "",
        " ",
    )
    pickup_time = "2012-01-15 18:00:00"
    expected = [
        (pickup_time, "(1,2)"),
        (pickup_time, "(3,4)"),
        ("b", "(5,6)"),
        ("short", None),
        (None, None),
    ]
    assert_same_rows(
        read_trips(spark, path).select("pickup_time", "pickup_point"), expected
    )


def test_read_zones_preserves_raw_text(spark, tmp_path):
    path = write_lines(tmp_path / "zones.tsv", " 1, 2,3,4 \tname", '"1,2,3,4"', "")
    assert_same_rows(read_zones(spark, path), [(" 1, 2,3,4 ",), ('"1,2,3,4"',)])


def test_archive_supports_mixed_files_and_part_file_directories(spark, tmp_path):
    archive_dir = tmp_path / "odd [archive] 1%"
    lines_df = make_df(
        spark,
        [(name, "part") for name in SPECIAL_FILE_NAMES],
        "file_name string, line_text string",
    )
    write_archive(lines_df, str(archive_dir))
    for name in SPECIAL_FILE_NAMES:
        write_lines(archive_dir / f"whole {name}", "whole")
    expected = [(name, "part") for name in SPECIAL_FILE_NAMES] + [
        (f"whole {name}", "whole") for name in SPECIAL_FILE_NAMES
    ]
    assert_same_rows(read_archive(spark, str(archive_dir)), expected)
    paths_by_name = list_archive(spark, str(archive_dir))
    assert_same_rows(
        [
            (name, read_trips(spark, path).first().line_text)
            for name, path in paths_by_name.items()
        ],
        expected,
    )


def test_sort_order_is_preserved_across_files_and_splits(spark, tmp_path):
    rows = [(f' {n:04},"x" ', n) for n in range(500)]
    small_partitions_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.files.maxPartitionBytes": "700",
    }
    with settings(spark, small_partitions_conf):
        write_csv(
            make_df(spark, rows[::-1], "text string, n bigint").orderBy("text"),
            str(tmp_path / "out"),
        )
        numbered_df = read_csv_with_line_numbers(
            spark, str(tmp_path / "out"), "text string, n bigint"
        )
        assert len(list((tmp_path / "out").glob("part-*"))) > 1
        assert_same_rows(numbered_df, [(n + 1, text, n) for text, n in rows])


def test_write_csv_refuses_to_overwrite_unrelated_data(spark, trips):
    for target in (Path(trips), Path(trips).parent):
        with pytest.raises(FileExistsError):
            write_csv(spark.range(1), str(target))
    assert Path(trips).is_file()


def test_hot_zones_output_is_quoted_sorted_and_overwrites_previous_output(
    spark, tmp_path, trips, zones
):
    write_csv(spark.range(5), str(tmp_path / "out"))
    run_hot_zones(spark, trips, zones, str(tmp_path / "out"), strict=True)
    assert read_output_lines(tmp_path / "out") == [
        '"-74,40.7,-73.9,40.8",2',
        '"-75,40,-73,41",3',
    ]


def test_hot_cells_output_is_sorted_by_descending_score_and_omits_score(
    spark, tmp_path, trips
):
    run_hot_cells(spark, trips, str(tmp_path / "out"), strict=True)
    assert read_output_lines(tmp_path / "out") == ["-7399,4075,15", "-7421,4060,15"]
    run_hot_cells(
        spark,
        write_lines(tmp_path / "far.csv", make_trip_line("(0,0)"), "junk"),
        str(tmp_path / "out"),
    )
    assert (
        read_output_lines(tmp_path / "out") == []
        and (tmp_path / "out" / "_SUCCESS").exists()
    )


def test_strict_mode_reports_malformed_value_and_preserves_previous_output(
    spark, tmp_path, trips, zones
):
    output_dir = str(tmp_path / "out")
    write_csv(spark.range(1), output_dir)
    malformed_path = write_lines(
        tmp_path / "bad.csv", make_trip_line(MIDTOWN), make_trip_line("(no fix)")
    )
    with pytest.raises(PySparkException, match=r"malformed pickup_point: '\(no fix\)'"):
        run_hot_zones(spark, malformed_path, zones, output_dir, strict=True)
    with pytest.raises(PySparkException, match="malformed rectangle: '1,2,3'"):
        run_hot_zones(
            spark,
            trips,
            write_lines(tmp_path / "bad.tsv", "1,2,3"),
            output_dir,
            strict=True,
        )
    with pytest.raises(PySparkException, match="malformed pickup_time: 'noon'"):
        run_hot_cells(
            spark,
            write_lines(tmp_path / "late.csv", make_trip_line(MIDTOWN, "noon")),
            output_dir,
            strict=True,
        )
    assert read_output_lines(output_dir) == ["0"]


def test_batch_numbers_output_directories_and_is_idempotent(
    spark, tmp_path, trips, zones
):
    cell_task = Task("HotCellAnalysis", [trips])
    tasks = [cell_task, Task("hotzoneanalysis", [trips, zones]), cell_task]
    for _ in range(2):
        steps = BatchRunner(spark, str(tmp_path)).run("out/run", tasks)
        assert [step.folder for step in steps] == ["out/run0", "out/run1", "out/run2"]
        first_lines = [read_output_lines(step.path)[0] for step in steps]
        assert first_lines == [
            "-7399,4075,15",
            '"-74,40.7,-73.9,40.8",2',
            "-7399,4075,15",
        ]


@pytest.mark.parametrize(
    ("task", "reason"),
    [
        (Task("hotlineanalysis", ["x"]), "unknown task name"),
        (Task(" hotcellanalysis", ["x"]), "unknown task name"),
        (Task(None, []), "unknown task name"),
        (Task("hotcellanalysis", None), "takes a trip file"),
        (Task("hotzoneanalysis", ["x"]), "takes a trip file and a zone file"),
        (Task("hotcellanalysis", [None]), "no trip file"),
        (Task("hotcellanalysis", ["missing.csv"]), "no trip file"),
    ],
)
def test_invalid_task_rejects_batch_before_any_write(
    spark, tmp_path, trips, task, reason
):
    with pytest.raises(BatchRejectedError, match=f"task 1: .*{reason}"):
        BatchRunner(spark, str(tmp_path / "root")).run(
            "out", [Task("hotcellanalysis", [trips]), task]
        )
    assert not (tmp_path / "root").exists()


def test_rejected_batches_are_reported_while_valid_batches_run(spark, tmp_path, trips):
    requests = [
        (4, "a", "hotcellanalysis", ["january"]),
        (3, "../b", "hotcellanalysis", ["january"]),
        (2, "a0/inner", "hotcellanalysis", ["january"]),
        (1, "c", "hotcellanalysis", [trips]),
    ]
    runner = BatchRunner(
        spark, str(tmp_path / "root"), {"trip": {"january": trips}, "zone": {}}
    )
    written, rejected = runner.run_requests(
        make_df(spark, requests, SCHEMAS["analysis_tasks"])
    )
    assert (
        list(written) == [4] and len(read_output_lines(tmp_path / "root" / "a0")) == 2
    )
    assert "out of the root" in rejected["../b"]
    assert "overlaps" in rejected["a0/inner"]
    assert "no trip file" in rejected["c"]


def test_reingesting_file_overwrites_only_its_rows(spark, tmp_path):
    archive_dir = str(tmp_path / "archive")
    table_dir = str(tmp_path / "table")
    first_file, second_file = SPECIAL_FILE_NAMES[1:]
    write_lines(
        Path(archive_dir, first_file),
        make_trip_line("(1,2)"),
        "cut short",
        make_trip_line("?"),
        make_trip_line("(1,2)", "noon"),
        "",
    )
    write_lines(Path(archive_dir, second_file), make_trip_line("(3,4)"), "header")
    ingest_trip_files(spark, archive_dir, table_dir)
    expected_statuses = [
        (first_file, "short"),
        (first_file, "bad_point"),
        (first_file, "bad_time"),
        (second_file, "short"),
    ]
    assert_same_rows(
        read_quarantine(spark, table_dir).select("file_name", "status"),
        expected_statuses,
    )

    write_lines(
        Path(archive_dir, first_file), make_trip_line("(5,6)", "2012-03-11 02:30:00")
    )
    ingest_trip_files(spark, archive_dir, table_dir, only=[first_file])
    assert_same_rows(
        read_quarantine(spark, table_dir), [("short", "header", second_file)]
    )
    march_row = (datetime(2012, 3, 11, 2, 30), 5, 6, first_file, date(2012, 3, 1))
    assert_same_rows(
        read_pickups(spark, table_dir),
        [march_row, (datetime(2012, 1, 15, 18), 3, 4, second_file, date(2012, 1, 1))],
    )
    march_df = read_pickups(spark, table_dir).filter("pickup_month = DATE '2012-03-01'")
    assert (
        "isnotnull(pickup_month"
        in executed_plan(march_df).split("PartitionFilters: [")[1].split("]")[0]
    )


def test_backfill_computes_missing_partitions_and_skips_completed_ones(spark, tmp_path):
    archive_dir = tmp_path / "archive"
    results_dir = tmp_path / "results"
    for name, point in [("a.csv", MIDTOWN), ("b.csv", HARBOUR), ("far.csv", "(0,0)")]:
        write_lines(archive_dir / name, make_trip_line(point))
    assert backfill_hot_cells(spark, str(archive_dir), str(results_dir)) == [
        "a.csv",
        "b.csv",
        "far.csv",
    ]
    completed_files = sorted((results_dir / "file_name=a.csv").iterdir())

    (results_dir / "file_name=b.csv" / "_SUCCESS").unlink()
    write_lines(archive_dir / "c.csv", make_trip_line(MIDTOWN))
    assert backfill_hot_cells(spark, str(archive_dir), str(results_dir)) == [
        "b.csv",
        "c.csv",
    ]
    write_lines(archive_dir / "c.csv", "nothing usable")
    assert backfill_hot_cells(
        spark, str(archive_dir), str(results_dir), redo=["c.csv"]
    ) == ["c.csv"]
    assert sorted((results_dir / "file_name=a.csv").iterdir()) == completed_files
    assert_same_rows(
        read_backfill(spark, str(results_dir)).select("file_name", "x"),
        [("a.csv", -7399), ("b.csv", -7421)],
    )
    with pytest.raises(FileNotFoundError, match="d.csv"):
        backfill_hot_cells(spark, str(archive_dir), str(results_dir), redo=["d.csv"])


def test_cli_runs_tasks_in_any_order(spark, tmp_path, trips, zones):
    main(
        [
            "analyse",
            str(tmp_path / "output"),
            "hotzoneanalysis",
            trips,
            zones,
            "HotCellAnalysis",
            trips,
        ]
    )
    assert read_output_lines(tmp_path / "output0")[-1] == '"-75,40,-73,41",3'
    assert read_output_lines(tmp_path / "output1")[0] == "-7399,4075,15"


def test_cli_reports_batch_rejection_reason(spark, tmp_path, trips, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main(["analyse", str(tmp_path / "output"), "hotzoneanalysis", trips])
    assert exc_info.value.code == 2 and "a zone file" in capsys.readouterr().err


def test_cli_reports_malformed_value(spark, tmp_path, capsys):
    malformed_path = write_lines(tmp_path / "bad.csv", make_trip_line("(no fix)"))
    with pytest.raises(SystemExit) as exc_info:
        main(
            [
                "analyse",
                "--strict",
                str(tmp_path / "output"),
                "hotcellanalysis",
                malformed_path,
            ]
        )
    assert exc_info.value.code == 2 and "(no fix)" in capsys.readouterr().err


def test_cli_runs_audit_and_report_commands(spark, tmp_path, trips, small_dir, capsys):
    main(["audit", str(Path(trips).parent)])
    assert (
        capsys.readouterr()
        .out.splitlines()[1]
        .startswith("trips for analysis.csv\t4\t1\t")
    )
    main(
        [
            "report",
            "grid_moments",
            small_dir,
            str(tmp_path / "moments"),
            "--format",
            "csv",
        ]
    )
    assert [line.split(",")[0] for line in read_output_lines(tmp_path / "moments")] == [
        "n_cells",
        "102951",
    ]


def test_analyses_return_sorted_dataframes_without_output_directory(
    spark, tmp_path, zones
):
    lines = [
        make_trip_line(f"({-74.405 + cell / 100},40.755)")
        for cell in range(60)
        for _ in range(cell + 1)
    ]
    trips_path = write_lines(tmp_path / "ramp.csv", *lines)
    counts_df = analyse_zones(spark, trips_path, zones, include_empty=True)
    assert collect_rows(counts_df)[1:] == [("-75,40,-73,41", 1830), ("1,1,2,2", 0)]
    ranking = collect_rows(analyse_cells(spark, trips_path, k=None).select("rank", "x"))
    assert [rank for rank, _ in ranking] == list(range(1, 61))
    assert ranking[:50] == collect_rows(
        analyse_cells(spark, trips_path).select("rank", "x")
    )


def test_duplicate_tasks_are_computed_once(spark, tmp_path, trips, zones, monkeypatch):
    calls = []
    monkeypatch.setattr(
        batches,
        "analyse_zones",
        lambda *args: calls.append(args) or analyse_zones(*args),
    )
    steps = BatchRunner(spark, str(tmp_path)).run(
        "out", [Task("hotzoneanalysis", [trips, zones])] * 3
    )
    assert len(calls) == 1
    assert [read_output_lines(step.path) for step in steps] == [
        ['"-74,40.7,-73.9,40.8",2', '"-75,40,-73,41",3']
    ] * 3


def test_cli_supports_include_empty_and_top_options(spark, tmp_path, trips, zones):
    task_args = ["hotzoneanalysis", trips, zones, "hotcellanalysis", trips]
    for top, expected_count in (("1", 1), ("all", 2)):
        main(
            [
                "analyse",
                "--include-empty",
                "--top",
                top,
                str(tmp_path / "output"),
                *task_args,
            ]
        )
        assert (
            read_output_lines(tmp_path / "output0")[-1] == '"1,1,2,2",0'
            and len(read_output_lines(tmp_path / "output1")) == expected_count
        )


@pytest.mark.parametrize("name", ["sample_trip_files", "hot_region_outlines"])
def test_cli_report_requires_and_writes_to_export_path(
    spark, tmp_path, small_dir, capsys, name
):
    with pytest.raises(SystemExit):
        main(["report", name, small_dir, str(tmp_path / "rows")])
    assert "--export" in capsys.readouterr().err
    main(
        [
            "report",
            name,
            small_dir,
            str(tmp_path / "rows"),
            "--export",
            str(tmp_path / "files"),
        ]
    )
    assert any(
        part_file.stat().st_size for part_file in (tmp_path / "files").rglob("part-*")
    )
