"""DuckDB reference queries for training inputs that no other job returns."""

from bounceback.plans.cohort_sql import INDEX_ADMISSIONS

CODES_OF_ADMISSIONS = f"""
WITH a AS ({INDEX_ADMISSIONS})
SELECT * FROM (
    SELECT a.id, 'conditions' AS source_table, r.code
    FROM a JOIN conditions r ON r.patient = a.patient AND r.start_time <= a.start_time
    UNION
    SELECT a.id, 'medications', r.code
    FROM a JOIN medications r ON r.patient = a.patient AND r.start_time <= a.start_time
    UNION
    SELECT a.id, 'procedure_records', r.code FROM a JOIN procedure_records r ON r.encounter = a.id
)
WHERE code IS NOT NULL
"""
