"""A restart drill to verify on a deployment's storage that a crash loses or duplicates no data."""

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from sondeline.streaming.consumer import ENRICHED_TABLE, RAW_TABLE, TopicConsumer
from sondeline.streaming.replay import replayed, run_waves, assign_waves_by_offset

_INJECTED_FAILURE_MESSAGE = (
    "Restart drill: planned stop between the raw and the enriched write."
)


class InterruptedConsumer(TopicConsumer):
    """A consumer that injects a failure between a batch's raw and enriched writes."""

    def store_enriched(self, df: DataFrame, label: str) -> None:
        raise InterruptedError(_INJECTED_FAILURE_MESSAGE)

    def run(self, stream: DataFrame, every: str | None = None) -> None:
        try:
            super().run(stream, every)
        except StreamingQueryException as exc:
            if _INJECTED_FAILURE_MESSAGE not in str(exc):
                raise


def restart_drill(
    messages: DataFrame,
    folder: str,
    raw_table: str = RAW_TABLE,
    enriched_table: str = ENRICHED_TABLE,
) -> DataFrame:
    """Consume a broker dump with an injected crash and restarts; return counts for both tables."""
    consumer_args = (messages.sparkSession, folder, raw_table, enriched_table)
    consumer = TopicConsumer(*consumer_args)
    with replayed(assign_waves_by_offset(messages)) as replay:
        stream = replay.topic().subscribe()
        replay.release()
        consumer.run(stream)
        replay.release()
        InterruptedConsumer(*consumer_args).run(stream)
        run_waves(consumer, stream, replay)
        # Retry the interrupted batch if there were no waves left to run. Otherwise this is a no-op.
        consumer.run(stream)
    return consumer.tally()
