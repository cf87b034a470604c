"""A logistic model with one 0/1 feature for every diagnosis, drug and procedure code.

A patient's records shrink to the first date of each code before they meet the admissions, and
each admission is a sparse vector. Nothing gathered is longer than the list of coefficients.
"""

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bounceback.models.base import LabelCounts
from bounceback.models.logistic import fit_by_lbfgs
from bounceback.operators.cohort import (
    LABEL,
    drop_last_admission,
    build_labelled_timelines,
)
from bounceback.operators.ordered import OrderedGroups
from bounceback.operators.scans import row_number
from bounceback.operators.skew import skew_aware_join
from bounceback.workspace import materialize, create_literal_table

INTERCEPT = "intercept"


def estimate_code_effects(
    encounters: DataFrame,
    conditions: DataFrame,
    medications: DataFrame,
    procedure_records: DataFrame,
    c: float = 1.0,
) -> DataFrame:
    """Per ``source_table`` and ``code``: its index admissions, their readmissions and its effect.

    An admission has the diagnoses and drugs dated up to its start, and its own procedures. The fit
    is class-weighted and penalized like ``fit_logistic``, but the features are not scaled.
    """
    dated = _extract_terms(
        conditions, "conditions", "patient", "start_time"
    ).unionByName(_extract_terms(medications, "medications", "patient", "start_time"))
    onsets = materialize(
        dated.groupBy("patient", "term").agg(F.min("start_time").alias("onset"))
    )
    performed = materialize(
        _extract_terms(procedure_records, "procedure_records", "encounter").distinct()
    )
    slots = _index_terms(onsets.select("term").union(performed.select("term")))
    rows = materialize(
        _collect_admission_term_indices(encounters, onsets, performed, slots)
    )

    counts = LabelCounts.of(rows)
    width = max(slots.count(), 1)
    solution = fit_by_lbfgs(_build_sparse_examples(rows, counts, width), counts, c)
    effects = create_literal_table(
        rows.sparkSession,
        list(enumerate(solution, start=-1)),
        "slot int, coefficient double",
    )
    source, code = (F.split("term", ":", 2)[part] for part in range(2))
    return (
        rows.select(LABEL, F.explode(F.array_prepend("slots", -1)).alias("slot"))
        .groupBy("slot")
        .agg(F.count("*").alias("index_admissions"), F.sum(LABEL).alias("readmissions"))
        .join(effects, "slot")
        .join(slots, "slot", "left")
        .withColumns({"source_table": source, "code": code})
        .select(
            "source_table", "code", "index_admissions", "readmissions", "coefficient"
        )
        .fillna(INTERCEPT)
    )


def _extract_terms(records: DataFrame, source: str, *columns: str) -> DataFrame:
    return records.select(
        *columns, F.concat(F.lit(f"{source}:"), "code").alias("term")
    ).dropna()


def _index_terms(terms: DataFrame) -> DataFrame:
    distinct = materialize(terms.distinct()).withColumn("list", F.lit("all"))
    numbered = (
        OrderedGroups.of(distinct, ["list"], ["term"]).scan(seq=row_number()).rows
    )
    return materialize(
        numbered.select("term", (F.col("seq") - 1).cast("int").alias("slot"))
    )


def _collect_admission_term_indices(
    encounters: DataFrame, onsets: DataFrame, performed: DataFrame, slots: DataFrame
) -> DataFrame:
    """The label and the ascending ``slots`` of the codes of each index admission."""
    entries = F.collect_list(F.struct("slot", "onset")).alias("history")
    histories = skew_aware_join(onsets, slots, "term").groupBy("patient").agg(entries)
    procedures = (
        skew_aware_join(performed, slots, "term")
        .groupBy(F.col("encounter").alias("id"))
        .agg(F.collect_list("slot").alias("performed"))
    )
    known = F.filter("history", lambda entry: entry["onset"] <= F.col("start_time"))[
        "slot"
    ]
    both = F.flatten(F.array_compact(F.array("known", "performed")))
    return (
        drop_last_admission(build_labelled_timelines(encounters).attach(histories).rows)
        .select("id", LABEL, known.alias("known"))
        .join(procedures, "id", "left")
        .select(LABEL, F.sort_array(both).alias("slots"))
    )


def _build_sparse_examples(
    rows: DataFrame, counts: LabelCounts, width: int
) -> DataFrame:
    """SQL cannot build a sparse vector, but it can write the form in which MLlib stores one."""
    examples = rows.select(
        _build_sparse_vector_struct(F.col("slots"), width).alias("features"),
        F.col(LABEL).alias("label"),
        counts.weight().alias("weight"),
    )
    schema = StructType().add("features", VectorUDT()).add("label", "integer")
    return materialize(examples, schema.add("weight", "double"))


def _build_sparse_vector_struct(ones: Column, width: int) -> Column:
    return F.struct(
        F.lit(0).cast("tinyint").alias("type"),
        F.lit(width).alias("size"),
        ones.alias("indices"),
        F.array_repeat(F.lit(1.0), F.size(ones)).alias("values"),
    )
