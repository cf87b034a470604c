"""Incremental updates of stored readmission labels as the stored encounters change."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bounceback.operators.cohort import LABEL, filter_cohort, index_admissions
from bounceback.operators.feed import VISIT_FIELDS
from bounceback.operators.skew import skew_aware_join
from bounceback.sources.stored import KeyedTable
from bounceback.workspace import materialize

LABEL_FIELDS = (
    "patient",
    "start_time",
    "stop_time",
    "next_admission",
    "days_to_next",
    LABEL,
)

_REPORTED_LABEL_FIELDS = ("patient", "days_to_next", LABEL)


def open_label_store(encounter_store: KeyedTable, path: str) -> KeyedTable:
    """Open the label store at ``path``, bootstrapping it from the initial encounter load."""
    labels = index_admissions(encounter_store.read(before=1)).select(
        "id", *LABEL_FIELDS
    )
    store = KeyedTable(labels.sparkSession, path, labels.schema, ["id"])
    store.merge(0, labels)
    return store


def refresh_labels(label_store: KeyedTable, encounter_store: KeyedTable) -> None:
    """Relabel the patients whose encounters changed since the labels were last written.

    Each label batch uses the ID of the encounter batch it reflects, so a refresh also catches
    up on merges whose own refresh never ran.
    """
    start_batch = label_store.next_batch()
    latest_batch = encounter_store.next_batch() - 1
    if start_batch > latest_batch:
        return
    encounters = encounter_store.read()
    combined_snapshots = encounter_store.read(before=start_batch).unionByName(
        encounters
    )
    affected_patients = materialize(
        combined_snapshots.join(
            encounter_store.changed_keys(start_batch), "id", "left_semi"
        )
        .transform(filter_cohort)
        .select("patient")
        .distinct()
    )
    admissions = filter_cohort(encounters).select("id", *VISIT_FIELDS)
    new_labels = index_admissions(
        materialize(
            skew_aware_join(admissions, affected_patients, "patient", "left_semi")
        )
    )
    old_labels = skew_aware_join(
        label_store.read(), affected_patients, "patient", "left_semi"
    )
    changes = materialize(_diff_snapshots(old_labels, new_labels, LABEL_FIELDS))
    label_store.merge(
        latest_batch,
        upserts=changes.where(F.isnotnull("new")).select("id", "new.*"),
        deletes=changes.where(F.isnull("new")),
    )


def read_label_changes(label_store: KeyedTable, start_batch: int = 1) -> DataFrame:
    """Return old and new values of labels added, removed or changed from ``start_batch`` onward."""
    changed_keys = label_store.changed_keys(start_batch)
    old_labels, new_labels = (
        labels.join(changed_keys, "id", "left_semi")
        for labels in (label_store.read(before=start_batch), label_store.read())
    )
    change_kind = (
        F.when(F.isnull("old"), "added")
        .when(F.isnull("new"), "removed")
        .otherwise("changed")
    )
    return _diff_snapshots(old_labels, new_labels, _REPORTED_LABEL_FIELDS).select(
        "id",
        change_kind.alias("change_kind"),
        *(
            F.col(side)[name].alias(f"{side}_{name}")
            for name in _REPORTED_LABEL_FIELDS
            for side in ("old", "new")
        ),
    )


def _diff_snapshots(
    old: DataFrame, new: DataFrame, fields: tuple[str, ...]
) -> DataFrame:
    """Return the IDs whose ``fields`` differ, with ``old`` and ``new`` structs (null if absent)."""
    return (
        old.select("id", F.struct(*fields).alias("old"))
        .join(new.select("id", F.struct(*fields).alias("new")), "id", "full")
        .where(~F.col("old").eqNullSafe(F.col("new")))
    )
