"""Greedy maximum coverage: select a small set of zones that covers as many pickups as possible."""

from collections import Counter
from collections.abc import Iterator

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from kerbheat.operators.zones import index_zones
from kerbheat.plans.lineage import materialise
from kerbheat.plans.literals import create_literal_table

_COVER_SCHEMA = (
    "pick_no bigint, rectangle string, new_points bigint, covered_points bigint"
)


def greedy_zone_cover(
    points: DataFrame, zones: DataFrame, k: int = 20, shortlist: int = 64
) -> DataFrame:
    """Greedily select up to ``k`` zones by marginal gain in covered points, breaking ties by lowest ``rectangle``.

    A single scan counts the points for each combination of containing zones. Each iteration over those counts
    then takes the top ``shortlist`` zones and selects as many of them as it safely can on the driver. Marginal
    gains never increase, so a pick is safe as long as it outranks the best zone outside the shortlist. The result
    is identical to that of the standard greedy algorithm.
    """
    zone_names = F.sort_array(F.col("zones.rectangle")).alias("zones")
    matched = index_zones(zones).with_matches(points.select("lon", "lat"), "zones")
    combination_counts = materialise(
        matched.groupBy(zone_names).agg(F.count("*").alias("points"))
    )
    picks: list[tuple[int, str, int, int]] = []
    covered_count = 0
    while len(picks) < k:
        selected_zones = F.lit([name for _, name, _, _ in picks]).cast("array<string>")
        uncovered = combination_counts.filter(
            ~F.arrays_overlap("zones", selected_zones)
        )
        top_zones = _top_zones_by_gain(uncovered, shortlist + 1)
        if not top_zones:
            break
        for name, gain in _iter_guaranteed_picks(
            uncovered, top_zones[:shortlist], top_zones[shortlist:]
        ):
            covered_count += gain
            picks.append((len(picks) + 1, name, gain, covered_count))
    return create_literal_table(points.sparkSession, picks[:k], _COVER_SCHEMA)


def _top_zones_by_gain(uncovered: DataFrame, limit: int) -> list[Row]:
    gains = (
        uncovered.withColumn("name", F.explode("zones"))
        .groupBy("name")
        .agg(F.sum("points").alias("gain"))
    )
    return gains.orderBy(F.desc("gain"), "name").take(limit)


def _iter_guaranteed_picks(
    uncovered: DataFrame, candidates: list[Row], excluded: list[Row]
) -> Iterator[tuple[str, int]]:
    """Yield greedy picks from ``candidates`` until a zone in ``excluded`` could outrank the next pick.

    ``n`` rectangles form at most ``(2n + 1) ** 2`` overlap combinations, which bounds the rows collected to the driver.
    """
    candidate_zones = F.array_intersect(
        "zones", F.lit([candidate.name for candidate in candidates])
    )
    overlaps = uncovered.groupBy(candidate_zones).agg(F.sum("points")).collect()
    while True:
        gains: Counter[str] = Counter()
        for names, point_count in overlaps:
            gains.update(dict.fromkeys(names, point_count))
        if not gains:
            return
        best_zone = min(gains, key=lambda name: (-gains[name], name))
        if any(
            (-other.gain, other.name) < (-gains[best_zone], best_zone)
            for other in excluded
        ):
            return
        yield best_zone, gains[best_zone]
        overlaps = [
            (names, point_count)
            for names, point_count in overlaps
            if best_zone not in names
        ]
