"""DuckDB SQL reference queries for the cohort jobs."""


def days(start: str, end: str) -> str:
    """Return SQL for the number of 24-hour days between two timestamps, rounded down."""
    return f"floor((epoch_us({end}) - epoch_us({start})) / 86400e6)::INT"


DATA_END = "TIMESTAMP '2025-01-01'"

ADMISSIONS = """
SELECT * FROM encounters
WHERE patient IS NOT NULL AND encounterclass IN ('inpatient', 'emergency')
"""

LABELLED_ADMISSIONS = f"""
SELECT *,
       next_id IS NULL AS is_last,
       {days("stop_time", "next_admission")} AS days_to_next,
       coalesce(next_admission >= stop_time + INTERVAL 1 DAY
                AND next_admission < stop_time + INTERVAL 31 DAY, false)::INT AS readmitted_30
FROM (
    SELECT *, row_number() OVER timeline AS seq,
           lead(id) OVER timeline AS next_id, lead(start_time) OVER timeline AS next_admission
    FROM ({ADMISSIONS})
    WINDOW timeline AS (PARTITION BY patient ORDER BY start_time NULLS LAST, id)
)
"""

INDEX_ADMISSIONS = f"SELECT * FROM ({LABELLED_ADMISSIONS}) WHERE NOT is_last"

LABEL_READMISSIONS = f"""
SELECT id, patient, start_time, stop_time, next_admission, days_to_next, readmitted_30
FROM ({INDEX_ADMISSIONS})
"""

ADMISSION_TIMELINE = f"""
SELECT id, patient, encounterclass, start_time, seq, next_id, next_admission, is_last
FROM ({LABELLED_ADMISSIONS})
"""

COHORT_ATTRITION = f"""
WITH steps (step, step_name, encounter_count, patient_count) AS (
    SELECT 1, 'all_encounters', count(*), count(DISTINCT patient) FROM encounters
    UNION ALL
    SELECT 2, 'admission_class', count(*), count(DISTINCT patient) FROM encounters
    WHERE encounterclass IN ('inpatient', 'emergency')
    UNION ALL
    SELECT 3, 'has_patient', count(*), count(DISTINCT patient) FROM ({ADMISSIONS})
    UNION ALL
    SELECT 4, 'index_admission', count(*), count(DISTINCT patient) FROM ({INDEX_ADMISSIONS})
    UNION ALL
    SELECT 5, 'readmitted', count(*), count(DISTINCT patient) FROM ({INDEX_ADMISSIONS})
    WHERE readmitted_30 = 1
)
SELECT *, coalesce(lag(encounter_count) OVER (ORDER BY step) - encounter_count, 0) AS removed
FROM steps
"""

FOLLOW_UP_LABELS = f"""
SELECT a.id, patient, days_to_next, is_last,
       CASE WHEN stop_time IS NULL THEN 'no_discharge'
            WHEN days_to_next BETWEEN 1 AND 30 THEN 'readmitted'
            WHEN days_to_next <= 0 THEN 'immediate_return'
            WHEN deathdate < stop_time + INTERVAL 31 DAY THEN 'died'
            WHEN stop_time + INTERVAL 31 DAY > {DATA_END} THEN 'too_recent'
            ELSE 'not_readmitted' END AS outcome
FROM ({LABELLED_ADMISSIONS}) a LEFT JOIN patients p ON p.id = a.patient
"""

POST_DISCHARGE_FOLLOW_UP = f"""
SELECT a.id, a.patient, a.next_admission, count(v.id) AS visit_count,
       first(v.id ORDER BY v.start_time, v.id) AS first_visit_id,
       min({days("a.stop_time", "v.start_time")}) AS days_to_first_visit
FROM ({LABELLED_ADMISSIONS}) a
LEFT JOIN encounters v
  ON v.patient = a.patient
 AND v.encounterclass IN ('ambulatory', 'outpatient', 'wellness', 'home', 'virtual')
 AND v.start_time >= a.stop_time
 AND v.start_time < least(a.stop_time + INTERVAL 31 DAY, a.next_admission)
WHERE a.stop_time IS NOT NULL
GROUP BY a.id, a.patient, a.next_admission
"""

TIME_TO_NEXT_ADMISSION_CURVE = f"""
WITH spells AS (
    SELECT encounterclass, is_last,
           if(is_last, {days("stop_time", DATA_END)}, days_to_next) AS duration
    FROM ({LABELLED_ADMISSIONS})
), steps AS (
    SELECT encounterclass, duration AS days_since_discharge,
           (SELECT count(*) FROM spells other
            WHERE other.encounterclass = s.encounterclass AND other.duration >= s.duration
           ) AS at_risk,
           count(*) AS return_count
    FROM spells s WHERE NOT is_last AND duration >= 1 GROUP BY encounterclass, duration
)
SELECT *, product(1 - return_count / at_risk)
          OVER (PARTITION BY encounterclass ORDER BY days_since_discharge) AS survival
FROM steps
"""

MERGED_HOSPITAL_STAYS = f"""
WITH dated AS (
    SELECT id, patient, start_time, if(stop_time >= start_time, stop_time, start_time) AS end_time
    FROM ({ADMISSIONS}) WHERE start_time IS NOT NULL
), marked AS (
    SELECT *, coalesce(start_time >= INTERVAL 1 DAY + max(end_time) OVER (
        PARTITION BY patient ORDER BY start_time, id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true)::INT AS opens
    FROM dated
), numbered AS (
    SELECT *, sum(opens) OVER (PARTITION BY patient ORDER BY start_time, id) AS stay FROM marked
), stays AS (
    SELECT first(id ORDER BY start_time, id) AS first_id, patient, min(start_time) AS stay_start,
           max(end_time) AS stay_end, count(*) AS admissions
    FROM numbered GROUP BY patient, stay
), gaps AS (
    SELECT *, {days("stay_end", "lead(stay_start) OVER timeline")} AS days_to_next
    FROM stays WINDOW timeline AS (PARTITION BY patient ORDER BY stay_start)
)
SELECT *, (days_to_next <= 30)::INT AS readmitted_30 FROM gaps
"""

READMISSION_CHAINS = f"""
WITH numbered AS (
    SELECT *, coalesce(sum(1 - readmitted_30) OVER (
        PARTITION BY patient ORDER BY seq
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS breaks
    FROM ({LABELLED_ADMISSIONS})
)
SELECT arg_min(id, seq) AS first_id, patient, arg_min(start_time, seq) AS first_start,
       arg_max(id, seq) AS last_id, arg_max(start_time, seq) AS last_start, count(*) AS admissions
FROM numbered GROUP BY patient, breaks HAVING count(*) > 1
"""
