"""Starting, running and watching streaming queries."""

from __future__ import annotations

import logging
from weakref import WeakSet

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery, StreamingQueryListener

log = logging.getLogger("ferryline")


#: Input that one micro-batch of a file stream takes at most, unless one file alone is larger.
BATCH_BYTES = 256 << 30


def read_stream(spark: SparkSession, folder: str, schema: T.StructType, pattern: str | None = None,
                batch_bytes: int = BATCH_BYTES, fmt: str = "parquet", options: dict[str, str] | None = None) -> DataFrame:
    """A folder read as a stream: every new file is new input. ``pattern`` picks files by
    name, ``batch_bytes`` bounds the input of one micro-batch, and ``fmt`` with its
    ``options`` is any of Spark's file formats."""
    r = spark.readStream.format(fmt).schema(schema).option("maxBytesPerTrigger", str(int(batch_bytes)))
    if pattern:
        r = r.option("pathGlobFilter", pattern)
    return r.options(**(options or {})).load(folder)


def read_source(spark: SparkSession, fmt: str, options: dict[str, str]) -> DataFrame:
    """A stream from a source that brings its own columns, such as ``kafka``."""
    return spark.readStream.format(fmt).options(**options).load()


def with_trigger(writer: DataStreamWriter, trigger: str | None) -> DataStreamWriter:
    """``None`` or 'available-now' processes what is there and stops, as a backfill
    does; otherwise a processing-time interval such as '10 seconds'."""
    if trigger is None or trigger == "available-now":
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


class StreamFailed(RuntimeError):
    """A streaming query stopped because a micro-batch failed."""


def await_done(query: StreamingQuery) -> StreamingQuery:
    """Block until the query stops; a failed batch fails the caller."""
    try:
        query.awaitTermination()
    except StreamingQueryException as err:
        raise StreamFailed(f"streaming query {query.name or query.id} failed: {err}") from err
    err = query.exception()
    if err is not None:
        raise StreamFailed(f"streaming query {query.name or query.id} failed: {err}")
    return query


class BatchCountLogger(StreamingQueryListener):
    """Logs the row count each micro-batch observed (``DataFrame.observe`` metrics) and keeps
    the latest batch and its count per query."""

    def __init__(self, metric: str = "ingest_batch") -> None:
        self.metric = metric
        self.latest: dict[str, tuple[int, int]] = {}

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        p = event.progress
        m = p.observedMetrics.get(self.metric)
        if m is not None:
            self.latest[str(p.id)] = (p.batchId, int(m["rows"]))
            log.info("query %s batch %d: %d rows", p.name or p.id, p.batchId, int(m["rows"]))

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        pass


_watched: WeakSet[SparkSession] = WeakSet()


def log_batch_counts(spark: SparkSession) -> None:
    """Log the observed row count of every micro-batch of the session's streams from now on."""
    if spark not in _watched:
        _watched.add(spark)
        spark.streams.addListener(BatchCountLogger())
