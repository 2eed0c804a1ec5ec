"""Statistical significance tests for hot cells."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbheat.functions.statistics import normal_tail
from kerbheat.grid import Grid
from kerbheat.operators.getis_ord import getis_ord_scores
from kerbheat.operators.neighbourhoods import neighbourhood_sums
from kerbheat.plans.joins import lookup_join, with_summary
from kerbheat.plans.lineage import materialise
from kerbheat.plans.ranking import with_row_number


def find_significant_cells(
    cells: DataFrame, grid: Grid, confidences: Sequence[int] = (90, 95, 99)
) -> DataFrame:
    """Return the cells that pass the Benjamini-Hochberg procedure, with the highest ``confidence`` each reaches.

    A confidence of 95 corresponds to a false discovery rate of 5%. Every grid cell, including empty ones, counts
    as a test, but only cells with a positive score can pass, so only those are ranked.
    """
    if not all(50 < confidence < 100 for confidence in confidences):
        raise ValueError(f"confidences must lie between 50 and 100, not {confidences}")
    scored = getis_ord_scores(cells, grid, include_empty=True).select(
        *grid.keys, "point_count", "gi_score"
    )
    candidates = scored.filter(F.col("gi_score") > 0).withColumn(
        "p", normal_tail(F.col("gi_score"))
    )
    ranked = with_row_number(candidates, [F.desc("gi_score"), *grid.keys], "position")
    p_value, rank = F.col("p"), F.col("position")
    cutoff_ranks = ranked.agg(
        *(
            F.max(
                F.when(p_value <= (100 - level) / 100 * rank / grid.size, rank)
            ).alias(f"passing_{level}")
            for level in confidences
        )
    )
    passed_levels = [
        F.when(rank <= F.col(f"passing_{level}"), level)
        for level in sorted(confidences)
    ]
    confidence = F.coalesce(*reversed(passed_levels)).cast("long").alias("confidence")
    return (
        with_summary(ranked, cutoff_ranks)
        .select(*scored.columns, confidence)
        .dropna(subset="confidence")
    )


def permutation_test(
    cells: DataFrame, grid: Grid, draws: int = 4999, seed: int = 0
) -> DataFrame:
    """Compute a conditional permutation ``p_value`` for each non-empty cell's neighbourhood sum.

    The cell's own count is held fixed, and its neighbours are sampled without replacement from all other cells.
    The same ``draws`` samples are reused for every cell, so the cost is O(cells + draws) rather than
    O(cells * draws). If a sample includes the cell under test, an extra sampled cell is substituted for it.
    """
    cells = materialise(cells)
    observed = materialise(
        neighbourhood_sums(cells, grid).select(
            "*",
            grid.block_size().alias("weight"),
            grid.cell_number().alias("cell"),
            (F.col("neighbour_sum") - F.col("point_count")).alias("needed"),
        )
    )
    samples = materialise(_sample_neighbours(cells, grid, draws, seed))
    sample_sum = F.col("drawn")
    threshold = F.col("needed")

    thresholds = samples.select(
        "weight", sample_sum.alias("needed"), F.lit(1).alias("samples")
    ).unionByName(observed.select("weight", threshold, F.lit(0).alias("samples")))
    tail_count = F.sum(F.sum("samples")).over(
        Window.partitionBy("weight").orderBy(threshold.desc())
    )
    tail_counts = thresholds.groupBy("weight", threshold).agg(
        tail_count.alias("reaching")
    )

    adjusted_sum = sample_sum - F.col("point_count") + F.col("spare")
    corrections = (
        samples.withColumn("cell", F.explode("cells"))
        .join(observed, ["cell", "weight"])
        .groupBy("cell")
        .agg(
            (
                F.count_if(adjusted_sum >= threshold)
                - F.count_if(sample_sum >= threshold)
            ).alias("correction")
        )
    )
    p_value = (F.col("reaching") + F.coalesce("correction", F.lit(0)) + 1) / (draws + 1)
    return (
        lookup_join(observed, tail_counts, ["weight", "needed"])
        .join(corrections, "cell", "left")
        .select(*grid.keys, "neighbour_sum", "weight", p_value.alias("p_value"))
    )


def _sample_neighbours(
    cells: DataFrame, grid: Grid, draws: int, seed: int
) -> DataFrame:
    """Sample ``weight - 1`` cells without replacement for each draw and possible neighbourhood size ``weight``.

    Each row holds the sampled ``cells``, their total count (``drawn``) and the count of one extra cell (``spare``).
    """
    weights = sorted(grid.block_sizes())

    def sample_next_cell(selected: Column, step: Column) -> Column:
        unselected_index = F.pmod(F.xxhash64(F.lit(seed), "id", step), grid.size - step)
        cell = F.aggregate(
            F.sort_array(selected),
            unselected_index,
            lambda acc, x: acc + (x <= acc).cast("long"),
        )
        return F.concat(selected, F.array(cell))

    steps = F.sequence(F.lit(0), F.lit(weights[-1] - 1))
    sample = F.aggregate(steps, F.array().cast("array<bigint>"), sample_next_cell)
    sampled_cells = cells.sparkSession.range(draws).select(
        "id", F.posexplode(sample).alias("turn", "cell")
    )
    counts = cells.select(grid.cell_number().alias("cell"), "point_count")
    sampled_counts = sampled_cells.join(counts, "cell", "left").fillna(
        {"point_count": 0}
    )
    ordered_sample = F.sort_array(
        F.collect_list(F.struct("turn", "cell", "point_count"))
    )
    sample_size = (F.col("weight") - 1).cast("int")
    sample_sum = F.aggregate(
        F.slice("picks.point_count", 1, sample_size),
        F.lit(0).cast("long"),
        lambda a, b: a + b,
    )
    return (
        sampled_counts.groupBy("id")
        .agg(ordered_sample.alias("picks"))
        .withColumn("weight", F.explode(F.lit(weights).cast("array<bigint>")))
        .select(
            "weight",
            F.slice("picks.cell", 1, sample_size).alias("cells"),
            sample_sum.alias("drawn"),
            F.col("picks.point_count")[sample_size].alias("spare"),
        )
    )
