"""Test that feed jobs write the same tables regardless of batching, replays or interruptions."""

import pytest
from pyspark.sql import functions as F

from bounceback.operators import feed, relabel
from bounceback.operators.cohort import index_admissions
from bounceback.plans import feed_sql
from bounceback.plans.feed import ingest_encounter_feed, refresh_labels_from_feed
from bounceback.sources.reports import read_published
from bounceback.sources.tables import read_table
from tests.samples import at, make_message, make_visit
from tests.support import (
    SimulatedCrash,
    assert_same_table,
    run_sql,
    stop_before_commit,
    to_sorted_tuples,
    write_hospital_tables,
)


def test_rejected_messages_are_quarantined_with_raw_values(spark, tmp_path):
    # The malformed values are synthetic.
    messages = [
        make_message(1, "e1", "NA", "2024-03-10T02:30:00-05:00", "None"),
        make_message(2, "NULL", "p1", "soon", "later"),
        make_message(3, "e3", "N/A", "soon", "later"),
        make_message(4, "e4", "p1", "", "2024-02-30"),
    ]
    data_dir = write_hospital_tables(tmp_path / "in", encounter_feed=messages * 2)
    ingest_encounter_feed(spark, data_dir, str(tmp_path / "out"))
    published = read_published(spark, str(tmp_path / "out"))
    assert to_sorted_tuples(
        published["accepted"].select("id", "patient", "start_time", "stop_time")
    ) == [("e1", None, at("2024-03-10T02:30"), None)]
    quarantined_df = published["quarantine"].select(
        "message_id", "status", "raw.id", "raw.stop_text"
    )
    assert to_sorted_tuples(quarantined_df) == [
        (2, "missing_id", "NULL", "later"),
        (3, "bad_start", "e3", "later"),
        (4, "bad_stop", "e4", "2024-02-30"),
    ]


def test_reassigning_encounter_relabels_both_patients(spark, tmp_path):
    data_dir = write_hospital_tables(
        tmp_path,
        encounters=[
            make_visit("a1", "ann", "2024-01-01", "2024-01-02"),
            make_visit("a2", "ann", "2024-01-10", "2024-01-11"),
            make_visit("b1", "bo", "2024-01-04", "2024-01-05"),
        ],
        encounter_feed=[make_message(1, "a2", "bo", "2024-01-10", "2024-01-11")],
    )
    assert to_sorted_tuples(refresh_labels_from_feed(spark, data_dir)) == [
        ("a1", "removed", "ann", None, 8, None, 1, None),
        ("b1", "added", None, "bo", None, 5, None, 1),
    ]


def test_out_of_order_incremental_upserts_match_full_load(spark, messy_dir, tmp_path):
    encounters_df = read_table(spark, messy_dir, "encounters")
    messages_df = read_table(spark, messy_dir, "encounter_feed")
    full_store = feed.open_encounter_store(encounters_df, str(tmp_path / "whole"))
    feed.upsert_feed(full_store, messages_df)

    incremental_store = feed.open_encounter_store(
        encounters_df, str(tmp_path / "pieces")
    )
    label_store = relabel.open_label_store(incremental_store, str(tmp_path / "labels"))
    message_id = F.col("message_id")
    feed.upsert_feed(
        incremental_store, messages_df.where(message_id.between(2000, 4000))
    )
    relabel.refresh_labels(label_store, incremental_store)
    feed.upsert_feed(incremental_store, messages_df.where(message_id > 3000))
    feed.upsert_feed(incremental_store, messages_df.where(message_id < 2500))
    relabel.refresh_labels(label_store, incremental_store)

    assert incremental_store.read().columns == [
        *encounters_df.columns,
        "last_message_id",
    ]
    assert_same_table(incremental_store.read(), full_store.read())
    assert_same_table(
        label_store.read(),
        index_admissions(full_store.read()).select(*label_store.read().columns),
    )


@pytest.mark.parametrize("table", ["encounters", "labels"])
def test_rerun_completes_interrupted_refresh(spark, messy_dir, tmp_path, table):
    with stop_before_commit(table, batch=1), pytest.raises(SimulatedCrash):
        refresh_labels_from_feed(spark, messy_dir, str(tmp_path))
    changes_df = refresh_labels_from_feed(spark, messy_dir, str(tmp_path))
    assert_same_table(changes_df, run_sql(messy_dir, feed_sql.LABEL_CHANGES))
