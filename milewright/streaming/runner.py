"""Start, monitor and stop related streaming queries as a group."""

import logging
import math
import time
from collections.abc import Callable, Mapping
from contextlib import ExitStack
from types import TracebackType

from pyspark.sql import SparkSession
from pyspark.sql.functions import lit, timestamp_seconds, unix_millis
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from milewright.session import default_settings

logger = logging.getLogger(__name__)

_POLL_SECONDS = 1


class QueryGroup:
    """Context manager that stops all its streaming queries on exit, whether normal or caused by a query failure.

    ``every`` is the trigger interval, such as ``"1 minute"``. If None, the queries process available data and stop.
    ``settings`` apply within the context but do not override values set by the deployment. ``prepare`` is a callback
    that prepares the input: it is called before the first query starts, and by ``wait`` shortly before each batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        every: str | None,
        settings: Mapping[str, str] | None = None,
        prepare: Callable[[], None] | None = None,
    ):
        self._prepare = prepare
        self._prepare_due = 0.0 if prepare else math.inf
        self._interval = (
            max(_POLL_SECONDS, _interval_to_seconds(spark, every))
            if prepare and every
            else None
        )
        self._settings = default_settings(spark, settings or {})
        self._trigger = {"processingTime": every} if every else {"availableNow": True}
        self._queries: dict[str, StreamingQuery] = {}
        self._cleanup = ExitStack()

    def __enter__(self) -> "QueryGroup":
        self._cleanup.enter_context(self._settings)
        return self

    def __exit__(
        self,
        kind: type | None,
        error: BaseException | None,
        traceback: TracebackType | None,
    ) -> None:
        if isinstance(error, Exception):
            logger.error("Stopping after a failure", exc_info=error)
        self._cleanup.close()

    def start(
        self, name: str, writer: DataStreamWriter, checkpoint: str
    ) -> StreamingQuery:
        """Start a query, resuming from ``checkpoint`` if it exists."""
        if not self._queries:
            self._prepare_if_due()
        self._queries[name] = (
            writer.option("checkpointLocation", checkpoint)
            .trigger(**self._trigger)
            .start()
        )
        self._cleanup.callback(self._queries[name].stop)
        logger.info("Started %s with its progress in %s", name, checkpoint)
        return self._queries[name]

    def wait(
        self, on_poll: Callable[[], None] | None = None, status_seconds: float = 60
    ) -> None:
        """Block until all queries terminate, logging their status, and raise as soon as any of them fails.

        ``on_poll`` is a monitoring callback, called about once a second and once more at the end. Its exceptions are
        logged and do not stop the queries.
        """
        next_status_time = 0.0
        while True:
            active_queries = [
                query for query in self._queries.values() if query.isActive
            ]
            if on_poll:
                _run_monitoring_step(on_poll)
            if not active_queries or time.monotonic() >= next_status_time:
                _run_monitoring_step(self._log_status)
                next_status_time = time.monotonic() + status_seconds
            for query in self._queries.values():
                if error := query.exception():
                    raise error
            if not active_queries:
                return
            self._prepare_if_due()
            active_queries[0].awaitTermination(_POLL_SECONDS)

    def _prepare_if_due(self) -> None:
        if (start_time := time.time()) < self._prepare_due:
            return
        self._prepare()
        now = time.time()
        # Spark aligns processing-time triggers to wall-clock multiples of the interval.
        lead_seconds = 2 * (now - start_time + _POLL_SECONDS)
        self._prepare_due = (
            now + -(now + lead_seconds) % self._interval if self._interval else math.inf
        )

    def _log_status(self) -> None:
        for name, query in self._queries.items():
            status, progress = query.status, query.lastProgress
            offsets = (
                [source.endOffset for source in progress.sources] if progress else []
            )
            logger.info(
                "%s: active=%s, data waiting=%s, offsets=%s, %s",
                name,
                query.isActive,
                status["isDataAvailable"],
                offsets,
                status["message"],
            )


def _interval_to_seconds(spark: SparkSession, interval: str) -> float:
    end = timestamp_seconds(lit(0)) + lit(interval).cast("interval")
    return spark.range(1).select(unix_millis(end)).first()[0] / 1000


def _run_monitoring_step(step: Callable[[], None]) -> None:
    try:
        step()
    except Exception:
        logger.warning("Monitoring failed; the job goes on", exc_info=True)
