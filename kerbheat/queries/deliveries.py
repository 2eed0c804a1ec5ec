"""Reports on tables built incrementally from monthly trip deliveries, applied in the order received.

Pass the ``folder`` of an earlier run to resume it; otherwise each report starts in a new scratch folder.
"""

from pyspark.sql import DataFrame, SparkSession

from kerbheat.jobs import deliveries
from kerbheat.plans.lineage import new_scratch_path
from kerbheat.queries.inputs import with_square_sql
from kerbheat.queries.trips import CURRENT_TRIPS_SQL
from kerbheat.sources.tables import read_table


def merge_trip_deliveries(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Merge the monthly deliveries and return the current version of each trip."""
    monthly_deliveries = deliveries.split_monthly_deliveries(
        read_table(spark, data_dir, "trips")
    )
    return deliveries.merge_deliveries(
        spark, monthly_deliveries, folder or new_scratch_path(spark, "current-trips")
    )


MERGE_TRIP_DELIVERIES_SQL = f"""
    SELECT trip_id, ts AS pickup_ts, lon, lat, first_received_at, received_at FROM {CURRENT_TRIPS_SQL}
"""


def refresh_cell_counts(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Incrementally refresh the count of current trips per city square and date."""
    monthly_deliveries = deliveries.split_monthly_deliveries(
        read_table(spark, data_dir, "trips")
    )
    return deliveries.refresh_cell_counts(
        spark, monthly_deliveries, folder or new_scratch_path(spark, "cell-counts")
    )


REFRESH_CELL_COUNTS_SQL = f"""
    SELECT x, y, ts::DATE AS pickup_date, count(*) AS point_count
    FROM {with_square_sql(CURRENT_TRIPS_SQL)}
    WHERE in_city AND year(ts) BETWEEN 2009 AND 2012 GROUP BY ALL
"""
