"""Base class for streaming jobs, each with a source, a micro-batch handler and a result table."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from playledger.settings import Settings
from playledger.sources.changelog import ChangeLog
from playledger.sources.feeds import FeedStream

FeedReader = Callable[[str], DataFrame]

# State is never evicted, so store it on disk with RocksDB instead of on the executor heap.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_QUERY_START_LOCK = Lock()


@contextmanager
def _temporary_conf(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark config while a starting query clones the session."""
    with _QUERY_START_LOCK:
        original_conf = {key: spark.conf.get(key, None) for key in settings}
        for key, value in settings.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key, value in original_conf.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)


class StreamJob(ABC):
    """Streams the feeds in ``landing``, storing its checkpoint and tables in ``folder`` and resuming from there.

    Subclasses declare the ``columns`` and ``key`` of their result table. ``apply`` must read stored
    tables as of the start of its batch, so that replays are idempotent. If a landing file is missing
    a column of its feed, the job fails before any of the file's rows are written.
    """

    columns: str
    key: Sequence[str]

    def __init__(
        self,
        spark: SparkSession,
        landing: str,
        folder: str,
        settings: Settings | None = None,
    ) -> None:
        self.spark = spark
        self.landing = landing
        self.folder = folder
        self.settings = settings or Settings.of(spark)
        self.table = self.change_log("result", self.columns, self.key, self.part())

    def part(self) -> Column | None:
        """Return the result table's partition expression, if any. Override when the result grows with the feeds."""
        return None

    @abstractmethod
    def source(self, feeds: FeedReader) -> DataFrame:
        """Build the streaming DataFrame. ``feeds`` returns the raw stream for a feed name."""

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Update the stored tables with one micro-batch from ``source``."""

    def result(self) -> DataFrame:
        """Return the result table as of the last completed batch."""
        return self.table.read()

    def change_log(
        self,
        name: str,
        columns: str,
        key: Sequence[str] = (),
        part: Column | None = None,
    ) -> ChangeLog:
        return ChangeLog(self.spark, f"{self.folder}/{name}", columns, key, part=part)

    def start(
        self,
        files_per_batch: int | None = None,
        every: str | None = None,
        partitions: int | None = None,
    ) -> StreamingQuery:
        """Start the query with ``every`` as its trigger interval, or with an available-now trigger if omitted.

        The number of state ``partitions`` is fixed on the first start and defaults to the session's shuffle
        partitions. Each partition adds a commit per batch, so use few for low-volume streams.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        feed_streams: list[FeedStream] = []

        def read_stream(feed: str) -> DataFrame:
            feed_streams.append(
                FeedStream(self.spark, self.landing, feed, files_per_batch)
            )
            return feed_streams[-1].rows

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            for stream in feed_streams:
                stream.check_new_files()
            self.apply(batch, batch_id)

        writer = (
            self.source(read_stream)
            .writeStream.outputMode("update")
            .foreachBatch(process_batch)
            .trigger(**trigger)
        )
        shuffle_conf = (
            {"spark.sql.shuffle.partitions": str(partitions)} if partitions else {}
        )
        with _temporary_conf(self.spark, STATE_STORE_CONF | shuffle_conf):
            return writer.start(checkpointLocation=f"{self.folder}/checkpoint")

    def catch_up(
        self, files_per_batch: int | None = None, partitions: int | None = None
    ) -> DataFrame:
        """Process all files that have landed since the last run, and return the result."""
        self.start(files_per_batch, partitions=partitions).awaitTermination()
        return self.result()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame that is reused within a micro-batch, so that streaming state is updated only once."""
    # This coalesce merges no partitions. It hides the output ordering, which Spark 4.1 cannot propagate
    # when a cached plan appears twice in one query.
    cached_df = rows.coalesce(2**31 - 1).persist()
    try:
        yield cached_df
    finally:
        cached_df.unpersist()
