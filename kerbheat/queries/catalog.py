"""Registry of reports by name, used by the CLI."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame

from kerbheat.queries import (
    cells,
    clusters,
    deliveries,
    geofences,
    models,
    points,
    square_history,
    surfaces,
    trips,
    zone_history,
    zones,
)


class Report(NamedTuple):
    """A report function of ``(spark, data_dir)`` and its DuckDB reference query, if it can be expressed in SQL.

    ``exports`` describes any files the report writes. Such a report takes the output folder as a third argument.
    """

    run: Callable[..., DataFrame]
    sql: str | None = None
    exports: str | None = None

    @property
    def purpose(self) -> str:
        return self.run.__doc__.splitlines()[0]


_ALL_REPORTS = (
    Report(trips.parse_points, trips.PARSE_POINTS_SQL),
    Report(trips.parse_times, trips.PARSE_TIMES_SQL),
    Report(trips.assign_day_of_month, trips.ASSIGN_DAY_OF_MONTH_SQL),
    Report(trips.assign_day_of_year, trips.ASSIGN_DAY_OF_YEAR_SQL),
    Report(trips.assign_cells, trips.ASSIGN_CELLS_SQL),
    Report(trips.clip_to_grid, trips.CLIP_TO_GRID_SQL),
    Report(trips.stuck_meter_runs, trips.STUCK_METER_RUNS_SQL),
    Report(trips.audit_trip_files, trips.AUDIT_TRIP_FILES_SQL),
    Report(trips.sample_trip_files, exports="the sampled trip files"),
    Report(trips.approx_clip_envelope),
    Report(trips.frequent_pickup_points),
    Report(deliveries.merge_trip_deliveries, deliveries.MERGE_TRIP_DELIVERIES_SQL),
    Report(deliveries.refresh_cell_counts, deliveries.REFRESH_CELL_COUNTS_SQL),
    Report(zones.points_in_rectangle, zones.POINTS_IN_RECTANGLE_SQL),
    Report(zones.join_points_to_zones, zones.JOIN_POINTS_TO_ZONES_SQL),
    Report(zones.sql_spatial_join, zones.SQL_SPATIAL_JOIN_SQL),
    Report(zones.count_by_zone, zones.COUNT_BY_ZONE_SQL),
    Report(zones.sort_zones, zones.SORT_ZONES_SQL),
    Report(zones.hot_zones_include_empty, zones.HOT_ZONES_INCLUDE_EMPTY_SQL),
    Report(zones.zone_density, zones.ZONE_DENSITY_SQL),
    Report(zones.assign_smallest_zone, zones.ASSIGN_SMALLEST_ZONE_SQL),
    Report(zones.zone_coverage_gaps, zones.ZONE_COVERAGE_GAPS_SQL),
    Report(zones.zone_flows, zones.ZONE_FLOWS_SQL),
    Report(zones.zone_getis_ord, zones.ZONE_GETIS_ORD_SQL),
    Report(zones.zone_hot_cell_share, zones.ZONE_HOT_CELL_SHARE_SQL),
    Report(zones.greedy_zone_cover),
    Report(zones.sampled_hot_zones),
    Report(zone_history.zone_daily_series, zone_history.ZONE_DAILY_SERIES_SQL),
    Report(zone_history.zone_demand_spikes, zone_history.ZONE_DEMAND_SPIKES_SQL),
    Report(zone_history.zone_weekly_rhythm, zone_history.ZONE_WEEKLY_RHYTHM_SQL),
    Report(zone_history.zone_monthly_ranking, zone_history.ZONE_MONTHLY_RANKING_SQL),
    Report(zone_history.approx_zone_cabs),
    Report(geofences.parse_zones, geofences.PARSE_ZONES_SQL),
    Report(geofences.hot_geofences, geofences.HOT_GEOFENCES_SQL),
    Report(geofences.active_geofence_counts, geofences.ACTIVE_GEOFENCE_COUNTS_SQL),
    Report(geofences.geofence_zone_overlaps, geofences.GEOFENCE_ZONE_OVERLAPS_SQL),
    Report(geofences.dissolve_geofences, geofences.DISSOLVE_GEOFENCES_SQL),
    Report(geofences.pickups_near_stands, geofences.PICKUPS_NEAR_STANDS_SQL),
    Report(geofences.nearest_stand, geofences.NEAREST_STAND_SQL),
    Report(points.build_spatial_store, exports="the store and its index"),
    Report(points.isolated_pickup_points, points.ISOLATED_PICKUP_POINTS_SQL),
    Report(points.space_time_pair_counts, points.SPACE_TIME_PAIR_COUNTS_SQL),
    Report(cells.count_by_cell, cells.COUNT_BY_CELL_SQL),
    Report(cells.grid_moments, cells.GRID_MOMENTS_SQL),
    Report(cells.join_neighbour_cells, cells.JOIN_NEIGHBOUR_CELLS_SQL),
    Report(cells.neighbourhood_sums, cells.NEIGHBOURHOOD_SUMS_SQL),
    Report(cells.neighbourhood_sizes, cells.NEIGHBOURHOOD_SIZES_SQL),
    Report(cells.getis_ord_scores, cells.GETIS_ORD_SCORES_SQL),
    Report(cells.getis_ord_scores_as_coded, cells.GETIS_ORD_SCORES_AS_CODED_SQL),
    Report(cells.top_cells, cells.TOP_CELLS_SQL),
    Report(cells.hot_cells_as_coded, cells.HOT_CELLS_AS_CODED_SQL),
    Report(cells.hot_cell_full_ranking, cells.HOT_CELL_FULL_RANKING_SQL),
    Report(cells.hot_cells_day_of_year, cells.HOT_CELLS_DAY_OF_YEAR_SQL),
    Report(cells.hot_cells_hour_of_week, cells.HOT_CELLS_HOUR_OF_WEEK_SQL),
    Report(cells.hot_cells_fine_grid, cells.HOT_CELLS_FINE_GRID_SQL),
    Report(cells.hot_cells_dropoff_passengers, cells.HOT_CELLS_DROPOFF_PASSENGERS_SQL),
    Report(cells.hot_cells_radius_sweep, cells.HOT_CELLS_RADIUS_SWEEP_SQL),
    Report(cells.separated_hot_cells),
    Report(cells.significant_hot_cells),
    Report(cells.hot_cell_permutation_test),
    Report(cells.sampled_hot_cells),
    Report(cells.global_autocorrelation, cells.GLOBAL_AUTOCORRELATION_SQL),
    Report(cells.local_moran_clusters, cells.LOCAL_MORAN_CLUSTERS_SQL),
    Report(square_history.daily_hot_squares, square_history.DAILY_HOT_SQUARES_SQL),
    Report(square_history.hot_square_streaks, square_history.HOT_SQUARE_STREAKS_SQL),
    Report(square_history.emerging_hot_spots, square_history.EMERGING_HOT_SPOTS_SQL),
    Report(
        square_history.square_demand_trends, square_history.SQUARE_DEMAND_TRENDS_SQL
    ),
    Report(
        square_history.monthly_hot_square_overlap,
        square_history.MONTHLY_HOT_SQUARE_OVERLAP_SQL,
    ),
    Report(square_history.space_time_scan, square_history.SPACE_TIME_SCAN_SQL),
    Report(surfaces.heat_map_pyramid, surfaces.HEAT_MAP_PYRAMID_SQL),
    Report(surfaces.kernel_density_map, surfaces.KERNEL_DENSITY_MAP_SQL),
    Report(surfaces.best_zone_placement, surfaces.BEST_ZONE_PLACEMENT_SQL),
    Report(surfaces.square_net_flow, surfaces.SQUARE_NET_FLOW_SQL),
    Report(surfaces.adaptive_zones, surfaces.ADAPTIVE_ZONES_SQL),
    Report(clusters.hot_regions, clusters.HOT_REGIONS_SQL),
    Report(clusters.pickup_density_clusters, clusters.PICKUP_DENSITY_CLUSTERS_SQL),
    Report(clusters.hot_spot_basins, clusters.HOT_SPOT_BASINS_SQL),
    Report(clusters.nested_density_clusters),
    Report(clusters.hot_region_outlines, exports="the outlines as GeoJSON"),
    Report(models.pickup_centres),
    Report(models.hot_spot_ellipses),
    Report(models.square_rhythm_clusters),
    Report(models.zone_demand_forecast),
    Report(models.next_day_hot_squares),
)

REPORTS = {report.run.__name__: report for report in _ALL_REPORTS}
