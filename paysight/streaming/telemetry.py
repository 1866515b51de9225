"""Streaming summary of terminal telemetry as report files land.

Each micro-batch parses its reports (quarantining unparsable payloads), drops
payloads already seen in any earlier batch (a growing table of payload
digests), flattens the events and merges per (type, severity) counts and
latency sums into the stored state, so the mean stays exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysight.operators import documents
from paysight.streaming.store import BatchStore


class EventSummaryPipeline:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.store = BatchStore(spark, root)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        s = self.store
        if batch_id in s.refresh():
            return
        kept, quarantine = documents.parse_reports(batch)
        s.write("quarantine", quarantine, batch_id)
        digests = kept.withColumnRenamed("payload_key", "digest")
        seen = s.read("seen", "digest STRING", before=batch_id)
        fresh = digests.join(seen, "digest", "left_anti")
        s.write("seen", fresh.select("digest"), batch_id)
        fresh = s.written("seen", batch_id, fresh.select("digest").schema).join(digests, "digest")
        state = documents.event_state(documents.flatten_events(fresh))
        old = s.state("event_state", before=batch_id)
        both = state if old is None else old.select(*state.columns).unionByName(state)
        merged = both.groupBy("event_type", "severity").agg(
            F.sum("events").alias("events"), F.sum("latency_sum").alias("latency_sum"), F.sum("latency_n").alias("latency_n")
        )
        s.write_state("event_state", merged, batch_id)
        s.commit(batch_id)

    def summary(self) -> DataFrame:
        return documents.finish_event_summary(self.store.state("event_state")).orderBy(
            F.col("events").desc(), F.col("event_type").asc_nulls_last(), F.col("severity").asc_nulls_last()
        )


def run_event_summary(spark: SparkSession, stream: DataFrame, pipeline: EventSummaryPipeline, checkpoint: str) -> DataFrame:
    q = stream.writeStream.foreachBatch(pipeline.process).option("checkpointLocation", checkpoint).trigger(
        availableNow=True
    ).start()
    q.awaitTermination()
    return pipeline.summary()
