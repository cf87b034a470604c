"""Jobs that ingest the encounter feed. Each is safe to rerun on the same output folder."""

from pyspark.sql import DataFrame, SparkSession

from bounceback.operators import feed, relabel
from bounceback.operators.feed import VISIT_FIELDS
from bounceback.sources import files
from bounceback.sources.reports import publish
from bounceback.sources.stored import KeyedTable
from bounceback.sources.tables import read_table
from bounceback.workspace import materialize, resolve_output_folder


def ingest_encounter_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse feed messages, storing the valid ones and quarantining the rest with a reason."""
    messages = materialize(
        feed.deduplicate_messages(read_table(spark, data_dir, "encounter_feed"))
    )
    output_tables = {
        "accepted": messages.where(feed.is_accepted()).drop("raw"),
        "quarantine": messages.where(~feed.is_accepted()),
    }
    published = publish(output_tables, resolve_output_folder(spark, output_dir, "feed"))
    all_messages = published["accepted"].unionByName(
        published["quarantine"].drop("raw")
    )
    return all_messages.select("message_id", "id", *VISIT_FIELDS, "status")


def upsert_encounter_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the feed into a stored copy of the encounters and return each row's merge result."""
    output_folder = resolve_output_folder(spark, output_dir, "encounters")
    encounter_store = _open_encounter_store(
        spark, data_dir, output_folder, "organization"
    )
    feed.upsert_feed(encounter_store, read_table(spark, data_dir, "encounter_feed"))
    return feed.read_merge_results(encounter_store).select(
        "id", *VISIT_FIELDS, "organization", "last_message_id", "merge_result"
    )


def refresh_labels_from_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recompute labels only for patients affected by the feed and return the label changes."""
    output_folder = resolve_output_folder(spark, output_dir, "labels")
    encounter_store = _open_encounter_store(spark, data_dir, output_folder)
    label_store = relabel.open_label_store(
        encounter_store, files.join(output_folder, "labels")
    )
    feed.upsert_feed(encounter_store, read_table(spark, data_dir, "encounter_feed"))
    relabel.refresh_labels(label_store, encounter_store)
    return relabel.read_label_changes(label_store)


def _open_encounter_store(
    spark: SparkSession, data_dir: str, output_folder: str, *required_cols: str
) -> KeyedTable:
    encounters = read_table(
        spark, data_dir, "encounters", required_cols, keep_extra=True
    )
    return feed.open_encounter_store(
        encounters, files.join(output_folder, "encounters")
    )
