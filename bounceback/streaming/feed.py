"""Maintain the current state of each visit from the stream of feed messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bounceback.operators.feed import VISIT_FIELDS, deduplicate_messages, is_accepted
from bounceback.streaming.base import StreamJob

_VISIT_SCHEMA = (
    "sent_at timestamp_ntz, patient string, encounterclass string, "
    "start_time timestamp_ntz, stop_time timestamp_ntz"
)
_RAW_SCHEMA = "id string, patient string, encounterclass string, start_text string, stop_text string"


class CurrentEncounters(StreamJob):
    """Upserts the latest accepted message for each visit and quarantines rejected messages.

    A message can be redelivered at any time, so messages are deduplicated against a stored log,
    which, unlike streaming state, does not have to fit on the executors.
    """

    source_table = "encounter_feed"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._log = self._append_table(
            "messages",
            f"message_id long, id string, {_VISIT_SCHEMA}, status string, raw struct<{_RAW_SCHEMA}>",
            lookup_key="message_id",
        )
        self._quarantine = self._append_table(
            "quarantine",
            f"message_id long, sent_at timestamp_ntz, {_RAW_SCHEMA}, reason string",
        )
        self._visits = self._keyed_table(
            "visits",
            f"id string, last_message_id long, {_VISIT_SCHEMA}, messages long",
            "id",
            lookup_key="id",
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        seen_messages = self._log.find(batch_df, before=batch_id)
        new_messages = self._log.append(
            batch_id,
            deduplicate_messages(batch_df).join(
                seen_messages, "message_id", "left_anti"
            ),
        )
        rejected = new_messages.where(~is_accepted()).withColumnRenamed(
            "status", "reason"
        )
        self._quarantine.append(
            batch_id, rejected.select("message_id", "sent_at", "raw.*", "reason")
        )

        updates = new_messages.where(is_accepted()).withColumns(
            {"last_message_id": F.col("message_id"), "messages": F.lit(1)}
        )
        existing_visits = self._visits.find(updates, before=batch_id)
        visits = (
            existing_visits.unionByName(updates.select(*existing_visits.columns))
            .groupBy("id")
            .agg(
                F.max("last_message_id").alias("last_message_id"),
                F.max_by(F.struct("sent_at", *VISIT_FIELDS), "last_message_id").alias(
                    "newest"
                ),
                F.sum("messages").alias("messages"),
            )
        )
        self._visits.merge(batch_id, visits.select("*", "newest.*"))

    def result(self) -> DataFrame:
        return self._visits.read()

    def quarantine(self) -> DataFrame:
        """Return each rejected message once, with its raw fields and rejection ``reason``."""
        return self._quarantine.read()
