"""Stream an extract to a job in micro-batches.

Log rows may arrive weeks late and duplicates after any delay, so no watermark is safe and Spark's
state store would grow without bound. Jobs that need long-lived state keep it in tables, where old
week partitions add no processing cost. Each job processes micro-batches idempotently, which
together with the stream's checkpoint gives exactly-once results.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from jobmart.sources.extracts import Extracts, read_sources, stream_source
from jobmart.sources.scratch import tidy

_logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Feed:
    """A streaming file source over the extracts under `source`, one of which receives new files.

    If `every` is set, e.g. to "1 minute", a job triggers at that interval until it is stopped.
    Otherwise it processes the available files and exits. A capture must not be split across
    micro-batches.
    """

    spark: SparkSession
    source: str
    every: str | None = None
    files_per_portion: int | None = None
    file_format: str = "parquet"

    def extracts(self) -> Extracts:
        """Read the current contents of all extracts."""
        return read_sources(self.spark, self.source, self.file_format)

    def stream(self, extract_name: str) -> DataFrame:
        """Read one extract as a streaming DataFrame."""
        options = (self.file_format, self.files_per_portion)
        return stream_source(self.spark, self.source, extract_name, *options)

    def start(
        self,
        extract_name: str,
        handler: Callable[[Extracts], None],
        location: str,
        job_name: str,
    ) -> StreamingQuery:
        """Call `handler` with each micro-batch of one extract and the others' current contents."""

        @tidy
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            _logger.info("%s: portion %d", job_name, batch_id)
            extracts = self.extracts()
            # A micro-batch always has the declared schema, so validate the source files instead.
            extracts.check(extract_name)
            handler(extracts.replacing(**{extract_name: batch_df}))

        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        return (
            self.stream(extract_name)
            .writeStream.foreachBatch(process_batch)
            .option("checkpointLocation", f"{location}/checkpoints/{job_name}")
            .trigger(**trigger)
            .start()
        )
