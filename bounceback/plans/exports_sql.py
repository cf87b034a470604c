"""DuckDB SQL reference queries for the export jobs that have exact results."""

_RECORDS = ("conditions", "medications", "procedure_records", "observations")

_TABLE_SIZES = " UNION ALL ".join(
    f"SELECT 'table', '{table}', count(*) FROM {table}"
    for table in ("patients", "encounters", *_RECORDS)
)

EXPORT_PROFILE = f"""
WITH counted (section, item, row_count) AS (
    {_TABLE_SIZES}
    UNION ALL
    SELECT 'encounterclass', encounterclass, count(*) FROM encounters
    WHERE encounterclass IS NOT NULL GROUP BY encounterclass
)
SELECT *, (row_number() OVER (PARTITION BY section ORDER BY row_count DESC, item))::INT AS place
FROM counted
"""

_ROW_CHECKS = (
    ("null_patient", ("encounters", *_RECORDS), "patient IS NULL"),
    (
        "unknown_patient",
        ("encounters", *_RECORDS),
        "patient IS NOT NULL AND patient NOT IN (SELECT id FROM patients)",
    ),
    ("null_encounter", _RECORDS, "encounter IS NULL"),
    (
        "unknown_encounter",
        _RECORDS,
        "encounter IS NOT NULL AND encounter NOT IN (SELECT id FROM encounters)",
    ),
    ("null_start", ("encounters", "conditions", "medications"), "start_time IS NULL"),
    (
        "stop_before_start",
        ("encounters", "conditions", "medications"),
        "stop_time < start_time",
    ),
    (
        "start_before_birth",
        ("encounters",),
        "start_time < (SELECT birthdate FROM patients p WHERE p.id = patient)",
    ),
    (
        "null_demographics",
        ("patients",),
        "birthdate IS NULL OR gender IS NULL OR race IS NULL OR ethnicity IS NULL",
    ),
)

_FAILING_ROWS = [
    *(
        (table, check, f"FROM {table} WHERE {condition}")
        for check, tables, condition in _ROW_CHECKS
        for table in tables
    ),
    *(
        (
            table,
            "repeated_row",
            f"FROM {table} EXCEPT ALL SELECT DISTINCT * FROM {table}",
        )
        for table in _RECORDS
    ),
]

EXPORT_INTEGRITY_AUDIT = "UNION ALL".join(f"""
    SELECT '{table}' AS table_name, '{check}' AS check_name,
           (SELECT count(*) FROM ({failed_rows_sql})) AS failed_rows,
           (SELECT count(*) FROM {table}) AS total_rows
    """ for table, check, failed_rows_sql in _FAILING_ROWS)
