"""A started stream job, as its caller sees it."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


@dataclass(frozen=True)
class StreamJob:
    """Watch a stream job, read what it has produced so far, and stop it.

    A stopped job goes on where it was when it is started again with the same
    sink and checkpoint folders.
    """

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def status(self) -> dict:
        """Whether the job runs and what it is doing, its last batch and that batch's rows, and its error if it failed."""
        last = self.query.lastProgress
        error = self.query.exception()
        return {"active": self.query.isActive, "doing": self.query.status["message"],
                "batch_id": last.batchId if last else None, "rows": last.numInputRows if last else 0,
                "error": str(error) if error else None}

    def catch_up(self) -> DataFrame:
        """Wait until all that has arrived by now is processed, and read the result."""
        self.query.processAllAvailable()
        return self.read()

    def finish(self) -> DataFrame:
        """Wait until the job ends, and read the result; a job run at an interval ends when it is stopped."""
        self.query.awaitTermination()
        return self.read()

    def stop(self) -> None:
        self.query.stop()


def start(writer: DataStreamWriter, read: Callable[[], DataFrame], interval: str | None = None) -> StreamJob:
    """Start a stream: every ``interval`` (such as "1 minute") until stopped, or once over what has arrived."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return StreamJob(writer.trigger(**trigger).start(), read)
