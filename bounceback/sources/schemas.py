"""Input table schemas: column names, data types and aliases."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
TIME = TimestampNTZType()


@dataclass(frozen=True)
class TableSpec:
    """Schema definition for an input table.

    Attributes:
        columns: the columns to load, mapped to their data types.
        required: the columns every input must have. Jobs may require additional columns.
        aliases: an alternative header for a column. Header matching is case-insensitive.
        other_names: alternative file names for the table.
    """

    columns: Mapping[str, DataType]
    required: tuple[str, ...]
    aliases: Mapping[str, str] = field(default_factory=dict)
    other_names: tuple[str, ...] = ()

    @property
    def schema(self) -> StructType:
        """The columns as a Spark schema."""
        return StructType(
            [StructField(name, dtype) for name, dtype in self.columns.items()]
        )


_PERIOD_ALIASES = {"start_time": "start", "stop_time": "stop"}

TABLES = {
    "patients": TableSpec(
        columns={
            "id": TEXT,
            "birthdate": TIME,
            "deathdate": TIME,
            "gender": TEXT,
            "race": TEXT,
            "ethnicity": TEXT,
            "address": TEXT,
            "city": TEXT,
        },
        required=("id", "birthdate", "gender", "race", "ethnicity"),
    ),
    "encounters": TableSpec(
        columns={
            "id": TEXT,
            "patient": TEXT,
            "encounterclass": TEXT,
            "start_time": TIME,
            "stop_time": TIME,
            "organization": TEXT,
            "description": TEXT,
            "reasondescription": TEXT,
            "total_claim_cost": DoubleType(),
        },
        required=("id", "patient", "encounterclass", "start_time", "stop_time"),
        aliases=_PERIOD_ALIASES,
    ),
    "conditions": TableSpec(
        columns={
            "patient": TEXT,
            "encounter": TEXT,
            "start_time": TIME,
            "stop_time": TIME,
            "code": TEXT,
            "description": TEXT,
        },
        required=("patient", "start_time", "description"),
        aliases=_PERIOD_ALIASES,
    ),
    "medications": TableSpec(
        columns={
            "patient": TEXT,
            "encounter": TEXT,
            "start_time": TIME,
            "stop_time": TIME,
            "code": TEXT,
            "description": TEXT,
            "dispenses": IntegerType(),
        },
        required=("patient",),
        aliases=_PERIOD_ALIASES,
    ),
    "procedure_records": TableSpec(
        columns={
            "encounter": TEXT,
            "patient": TEXT,
            "start_time": TIME,
            "code": TEXT,
            "description": TEXT,
        },
        required=("encounter",),
        aliases=_PERIOD_ALIASES,
        other_names=("procedures",),
    ),
    "observations": TableSpec(
        columns={
            "patient": TEXT,
            "encounter": TEXT,
            "observed_at": TIME,
            "category": TEXT,
            "code": TEXT,
            "description": TEXT,
            "reading": TEXT,
            "units": TEXT,
        },
        required=(),
        aliases={"observed_at": "date", "reading": "value"},
    ),
    "risk_scores": TableSpec(
        columns={
            "encounter": TEXT,
            "model_name": TEXT,
            "scored_at": TIME,
            "score": DoubleType(),
        },
        required=("encounter", "model_name", "score"),
    ),
    "encounter_feed": TableSpec(
        columns={
            "message_id": LongType(),
            "sent_at": TIME,
            "id": TEXT,
            "patient": TEXT,
            "encounterclass": TEXT,
            "start_text": TEXT,
            "stop_text": TEXT,
        },
        required=(
            "message_id",
            "sent_at",
            "id",
            "patient",
            "encounterclass",
            "start_text",
            "stop_text",
        ),
    ),
}

EXPORT_TABLES = (
    "patients",
    "encounters",
    "conditions",
    "medications",
    "procedure_records",
    "observations",
)
