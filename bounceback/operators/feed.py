"""Parsing the raw encounter feed and upserting it into the encounter store.

Each message is a full snapshot of an encounter. The accepted message with the highest
``message_id`` takes precedence, so upserts are idempotent and independent of arrival order.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bounceback.functions.text import null_if_missing
from bounceback.functions.times import parse_naive_timestamp
from bounceback.sources.stored import KeyedTable
from bounceback.workspace import materialize

ACCEPTED = "accepted"
VISIT_FIELDS = ("patient", "encounterclass", "start_time", "stop_time")
RAW_FIELDS = ("id", "patient", "encounterclass", "start_text", "stop_text")


def parse_messages(feed: DataFrame) -> DataFrame:
    """Parse messages and add a validation ``status``, keeping rejected input values in ``raw``."""
    normalized_cols = {name: null_if_missing(F.col(name)) for name in RAW_FIELDS}
    status = (
        F.when(F.isnull("id"), "missing_id")
        .when(F.isnotnull("start_text") & F.isnull("start_time"), "bad_start")
        .when(F.isnotnull("stop_text") & F.isnull("stop_time"), "bad_stop")
        .otherwise(ACCEPTED)
    )
    return (
        feed.withColumns({"raw": F.struct(*RAW_FIELDS), **normalized_cols})
        .withColumn("start_time", parse_naive_timestamp(F.col("start_text")))
        .withColumn("stop_time", parse_naive_timestamp(F.col("stop_text")))
        .withColumn("status", status)
        .withColumn("raw", F.when(~is_accepted(), F.col("raw")))
        .select("message_id", "sent_at", "id", *VISIT_FIELDS, "status", "raw")
    )


def deduplicate_messages(feed: DataFrame) -> DataFrame:
    """Deduplicate the feed by ``message_id`` and parse the remaining messages."""
    return parse_messages(feed.dropDuplicates(["message_id"]))


def is_accepted() -> Column:
    """Return whether a parsed message passed validation."""
    return F.col("status") == ACCEPTED


def get_latest_accepted_messages(feed: DataFrame) -> DataFrame:
    """Return the latest accepted message's fields and ``last_message_id`` per encounter ``id``."""
    # Filtering first would make Spark parse every timestamp twice.
    accepted_message_id = F.when(is_accepted(), F.col("message_id"))
    latest_visit = F.max_by(F.struct(*VISIT_FIELDS), accepted_message_id)
    return (
        parse_messages(feed)
        .groupBy("id")
        .agg(
            latest_visit.alias("visit"),
            F.max(accepted_message_id).alias("last_message_id"),
        )
        .where(F.isnotnull("last_message_id"))
        .select("id", "visit.*", "last_message_id")
    )


def open_encounter_store(encounters: DataFrame, path: str) -> KeyedTable:
    """Open the encounter store at ``path``, initializing it from ``encounters`` if it is new."""
    initial_df = encounters.withColumn("last_message_id", F.lit(None).cast("long"))
    store = KeyedTable(encounters.sparkSession, path, initial_df.schema, ["id"])
    store.merge(0, initial_df)
    return store


def upsert_feed(store: KeyedTable, feed: DataFrame) -> None:
    """Upsert the encounters for which ``feed`` has a newer message than the store.

    Materializing the latest messages gives Spark their size, so a small feed can be joined without
    shuffling the stored rows.
    """
    latest_messages = materialize(get_latest_accepted_messages(feed))
    stored = (
        store.read()
        .join(latest_messages, "id", "left_semi")
        .drop(*VISIT_FIELDS)
        .withColumnRenamed("last_message_id", "applied")
    )
    is_newer = F.isnull("applied") | (F.col("last_message_id") > F.col("applied"))
    store.merge(
        store.next_batch(), latest_messages.join(stored, "id", "left").where(is_newer)
    )


def read_merge_results(store: KeyedTable) -> DataFrame:
    """Read the stored encounters, with ``merge_result`` showing changes since the initial load."""
    merged = store.read()
    visit = F.struct(*VISIT_FIELDS)
    initial_versions = (
        store.read(before=1)
        .join(store.changed_keys(since=1), "id", "left_semi")
        .select("id", visit.alias("before"))
    )
    has_message = F.isnotnull("last_message_id")
    merge_result = (
        F.when(F.isnull("before"), "inserted")
        .when(visit.eqNullSafe(F.col("before")), "unchanged")
        .otherwise("updated")
    )
    upserted = (
        merged.where(has_message)
        .join(initial_versions, "id", "left")
        .select(*merged.columns, merge_result.alias("merge_result"))
    )
    unchanged = merged.where(~has_message).withColumn(
        "merge_result", F.lit("unchanged")
    )
    return upserted.unionByName(unchanged)
