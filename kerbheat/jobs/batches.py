"""Validate and run batches of zone and cell analysis tasks, writing each task to its own numbered folder."""

import logging
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby
from pathlib import PurePosixPath
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from kerbheat.grid import MONTH_CUBE
from kerbheat.jobs.analyses import analyse_cells, analyse_zones
from kerbheat.operators.getis_ord import TOP_CELLS, Profile
from kerbheat.plans.lineage import materialise
from kerbheat.plans.parallel import run_concurrently
from kerbheat.sources import storage
from kerbheat.sources.results import CSV_PART_GLOB, write_csv

ZONE_TASK = "hotzoneanalysis"
CELL_TASK = "hotcellanalysis"

# Input file kinds that each task expects, in parameter order.
TASK_INPUTS = {ZONE_TASK: ("trip", "zone"), CELL_TASK: ("trip",)}

_log = logging.getLogger(__name__)


class BatchRejectedError(ValueError):
    """Raised when a batch fails validation, before any of its output is written."""


class Task(NamedTuple):
    """An analysis request. ``name`` is case-insensitive."""

    name: str | None
    params: Sequence[str | None] | None


class ValidatedTask(NamedTuple):
    """A validated task with its output ``folder`` relative to the root, full output ``path`` and input paths."""

    analysis: str
    folder: str
    path: str
    inputs: tuple[str, ...]


class BatchResult(NamedTuple):
    """Completed tasks keyed by ``task_id``, and rejection reasons keyed by output prefix."""

    written: dict[int, ValidatedTask]
    rejected: dict[str, str]


@dataclass(frozen=True)
class BatchRunner:
    """Validate and run batches, writing their output folders under ``root``.

    Task parameters are paths unless ``catalog`` is set, in which case it maps ``"trip"`` and ``"zone"`` to the
    allowed file names and their paths. Rerunning a batch overwrites its folders, so an interrupted run is safe to
    retry. Zone tasks include empty zones if ``include_empty`` is set. Cell tasks output the ``top`` cells, or all
    cells if it is ``None``.
    """

    spark: SparkSession
    root: str | None = None
    catalog: Mapping[str, Mapping[str, str]] | None = None
    strict: bool = False
    profile: Profile = "standard"
    include_empty: bool = False
    top: int | None = TOP_CELLS

    def run(self, output_prefix: str, tasks: Sequence[Task]) -> list[ValidatedTask]:
        """Run one batch. Task ``i`` (zero-based) writes to ``{output_prefix}{i}``."""
        validated_tasks = self.check(output_prefix, tasks)
        self._run_steps(validated_tasks)
        return validated_tasks

    def run_requests(self, requests: DataFrame) -> BatchResult:
        """Run requests with ``task_id``, ``output_prefix``, ``task_name`` and ``params``, one batch per prefix.

        Rejected batches are logged and reported in the result; the other batches still run.
        """
        result = BatchResult({}, {})
        rows = requests.orderBy("output_prefix", "task_id").toLocalIterator()
        for prefix, group in groupby(rows, key=lambda row: row.output_prefix):
            tasks = {row.task_id: Task(row.task_name, row.params) for row in group}
            try:
                validated_tasks = self.check(prefix, list(tasks.values()))
                _check_output_conflicts(validated_tasks, list(result.written.values()))
            except BatchRejectedError as error:
                _log.warning("batch %r is rejected: %s", prefix, error)
                result.rejected[prefix] = str(error)
            else:
                result.written.update(zip(tasks, validated_tasks))
        self._run_steps(result.written.values())
        return result

    def check(self, output_prefix: str, tasks: Sequence[Task]) -> list[ValidatedTask]:
        """Validate task names, parameters, input files and output folders without writing anything.

        Raises :class:`BatchRejectedError` if the batch is invalid.
        """
        if self.root and ".." in PurePosixPath(f"{output_prefix}0").parts:
            raise BatchRejectedError("the output prefix leads out of the root folder")
        validated_tasks = []
        for index, task in enumerate(tasks):
            try:
                validated_tasks.append(self._step(task, f"{output_prefix}{index}"))
            except (BatchRejectedError, FileExistsError) as error:
                raise BatchRejectedError(f"task {index}: {error}") from error
        return validated_tasks

    def _step(self, task: Task, folder: str) -> ValidatedTask:
        analysis = (task.name or "").lower()
        if analysis not in TASK_INPUTS:
            raise BatchRejectedError(f"unknown task name {task.name!r}")
        kinds = TASK_INPUTS[analysis]
        if len(task.params or ()) != len(kinds):
            expected = " and ".join(f"a {kind} file" for kind in kinds)
            raise BatchRejectedError(f"{analysis} takes {expected}, not {task.params}")
        inputs = tuple(
            self._locate(kind, name) for kind, name in zip(kinds, task.params)
        )
        path = f"{self.root}/{folder}" if self.root else folder
        storage.check_safe_to_overwrite(self.spark, path, CSV_PART_GLOB)
        return ValidatedTask(analysis, folder, path, inputs)

    def _run_steps(self, tasks: Iterable[ValidatedTask]) -> None:
        task_groups = defaultdict(list)
        for task in tasks:
            task_groups[task.analysis, task.inputs].append(task)
        run_concurrently(self.spark, self._run_once, task_groups.values())

    def _run_once(self, tasks: Sequence[ValidatedTask]) -> None:
        """Compute the analysis shared by ``tasks`` once and write the result to each task's folder."""
        if tasks[0].analysis == ZONE_TASK:
            result_df = analyse_zones(
                self.spark, *tasks[0].inputs, self.strict, self.include_empty
            )
        else:
            cells = analyse_cells(
                self.spark, *tasks[0].inputs, self.strict, self.profile, self.top
            )
            result_df = cells.select(MONTH_CUBE.keys)
        if len(tasks) > 1:
            result_df = materialise(result_df)
        for task in tasks:
            write_csv(result_df, task.path)

    def _locate(self, kind: str, name: str | None) -> str:
        path = name if self.catalog is None else self.catalog[kind].get(name)
        if not (path and storage.glob_exists(self.spark, path)):
            raise BatchRejectedError(f"there is no {kind} file {name!r}")
        return path


def run_analyses(
    spark: SparkSession, output_prefix: str, tasks: Sequence[Task], **options
) -> list[ValidatedTask]:
    """Run one batch whose task parameters are paths. ``options`` are passed to :class:`BatchRunner`.

    Raises :class:`BatchRejectedError` before writing if any task is invalid.
    """
    return BatchRunner(spark, **options).run(output_prefix, tasks)


def _check_output_conflicts(
    tasks: Sequence[ValidatedTask], accepted_tasks: Sequence[ValidatedTask]
) -> None:
    """Reject output paths that overlap another batch's, such as task 10 of ``a`` and task 0 of ``a1``."""
    reserved_paths = {PurePosixPath(task.path) for task in accepted_tasks}
    ancestor_paths = {parent for path in reserved_paths for parent in path.parents}
    for task in tasks:
        path = PurePosixPath(task.path)
        if path in ancestor_paths or reserved_paths.intersection([path, *path.parents]):
            raise BatchRejectedError(
                f"folder {task.folder!r} overlaps the output of another batch"
            )
