"""Base class for streaming jobs."""

from abc import ABC, abstractmethod
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from kerbheat.plans.parallel import get_shuffle_partitions, override_shuffle_partitions
from kerbheat.sources.store import BatchId, TableChange, VersionedStore, TableSpec

STATE_PARTITIONS_CONF_KEY = "spark.kerbheat.statePartitions"


class StreamingJob(ABC):
    """Incrementally updates the stored ``table`` from a stream of trips.

    The checkpoint and the store are both located in ``folder``. The store skips committed micro-batches that Spark
    replays after a restart, giving exactly-once semantics. There is no watermark because trips can arrive weeks
    late and none may be dropped. State is instead bounded by the grid or zones and the date range.
    """

    table: TableSpec
    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder

    def start(self, trips: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or resume the query. It stops once caught up, unless given a trigger ``interval`` like ``1 minute``.

        ``spark.kerbheat.statePartitions`` sets the number of state partitions and defaults to the session's shuffle
        partition count. The number cannot be changed after the first start.
        """
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.prepare(trips)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(
                partial(self._publish, VersionedStore(self.spark, self.folder))
            )
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
        )
        state_partitions = int(
            self.spark.conf.get(
                STATE_PARTITIONS_CONF_KEY, str(get_shuffle_partitions(self.spark))
            )
        )
        with override_shuffle_partitions(trips.sparkSession, state_partitions):
            return writer.start()

    def catch_up(self, trips: DataFrame) -> DataFrame:
        """Process all available input and return the result."""
        self.start(trips).awaitTermination()
        return self.result()

    def result(self) -> DataFrame:
        """Return the table as of the last committed batch. Safe to call while the job is running."""
        return VersionedStore(self.spark, self.folder).read(self.table)

    @abstractmethod
    def prepare(self, trips: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations to ``trips``."""

    @abstractmethod
    def changes(self, batch_df: DataFrame, store: VersionedStore) -> list[TableChange]:
        """Return the table changes for one micro-batch. Must consume ``batch_df`` fully and exactly once."""

    def _publish(
        self, store: VersionedStore, batch_df: DataFrame, batch_id: int
    ) -> None:
        store.commit(BatchId("stream", batch_id), *self.changes(batch_df, store))
