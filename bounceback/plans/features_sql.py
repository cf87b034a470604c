"""DuckDB SQL reference queries for the feature jobs, written as per-admission lookups."""

from bounceback.plans.cohort_sql import ADMISSIONS, DATA_END, INDEX_ADMISSIONS, days

KEYWORDS = """
SELECT * FROM (VALUES
    (1, 'diabetes'), (2, 'heart failure'), (3, 'myocardial infarction'), (4, 'kidney'),
    (5, 'chronic obstructive'), (6, 'hypertension'), (7, 'stroke')
) AS keywords (slot, keyword)
"""

ADMISSION_DEMOGRAPHICS = f"""
SELECT a.id, patient, p.id IS NOT NULL AS patient_found, birthdate, gender, race, ethnicity,
       {days("birthdate", "start_time")} / 365.25::DOUBLE AS age_at_admission
FROM ({INDEX_ADMISSIONS}) a LEFT JOIN patients p ON p.id = a.patient
"""

STAY_CALENDAR_FEATURES = f"""
SELECT id, {days("start_time", "stop_time")} AS length_of_stay,
       (isodow(start_time) - 1)::INT AS day_of_week, month(start_time)::INT AS month,
       coalesce(isodow(start_time) >= 6, false)::INT AS is_weekend
FROM ({INDEX_ADMISSIONS})
"""

PRIOR_ADMISSION_COUNTS = f"""
SELECT a.id, a.patient,
       count(*) FILTER (e.start_time >= a.start_time - INTERVAL 30 DAY) AS prior_admits_30,
       count(*) FILTER (e.start_time >= a.start_time - INTERVAL 90 DAY) AS prior_admits_90,
       count(*) FILTER (e.start_time >= a.start_time - INTERVAL 180 DAY) AS prior_admits_180,
       count(*) FILTER (e.start_time >= a.start_time - INTERVAL 365 DAY) AS prior_admits_365
FROM ({INDEX_ADMISSIONS}) a
LEFT JOIN ({ADMISSIONS}) e ON e.patient = a.patient AND e.start_time < a.start_time
GROUP BY a.id, a.patient
"""

HIGH_RISK_KEYWORD_ONSETS = f"""
SELECT patient, keyword, min(start_time) AS onset, count(*) AS matching_rows
FROM conditions JOIN ({KEYWORDS}) ON contains(lower(description), keyword)
WHERE patient IS NOT NULL AND start_time IS NOT NULL
GROUP BY patient, keyword
"""

KEYWORDS_AT_ADMISSION = f"""
SELECT DISTINCT a.id, slot, keyword
FROM conditions c
JOIN ({KEYWORDS}) ON contains(lower(c.description), keyword)
JOIN ({ADMISSIONS}) a ON c.patient = a.patient AND c.start_time <= a.start_time
"""

HIGH_RISK_CONDITIONS_AT_ADMISSION = f"""
SELECT id, patient, count(keyword)::INT AS high_risk_conditions,
       coalesce(string_agg(keyword, ',' ORDER BY slot), '') AS keywords
FROM ({INDEX_ADMISSIONS}) LEFT JOIN ({KEYWORDS_AT_ADMISSION}) USING (id)
GROUP BY id, patient
"""

ADMISSION_UTILIZATION = f"""
SELECT id, patient,
       (SELECT count(*) FROM conditions c WHERE c.patient = a.patient) AS total_conditions,
       (SELECT count(*) FROM medications m WHERE m.patient = a.patient) AS total_medications,
       (SELECT count(*) >= 5 FROM medications m WHERE m.patient = a.patient)::INT AS polypharmacy,
       (SELECT count(*) FROM procedure_records r WHERE r.encounter = a.id) AS num_procedures
FROM ({INDEX_ADMISSIONS}) a
"""

ADMISSION_FEATURES = f"""
SELECT id, coalesce(age_at_admission, 0) AS age_at_admission,
       coalesce(length_of_stay, 0) AS length_of_stay,
       prior_admits_30, prior_admits_90, prior_admits_180, prior_admits_365, high_risk_conditions,
       total_conditions, total_medications, polypharmacy, num_procedures,
       coalesce(day_of_week, 0) AS day_of_week, coalesce(month, 0) AS month, is_weekend,
       coalesce(gender, '0') AS gender, coalesce(race, '0') AS race,
       coalesce(ethnicity, '0') AS ethnicity, readmitted_30
FROM ({INDEX_ADMISSIONS})
JOIN ({ADMISSION_DEMOGRAPHICS}) USING (id)
JOIN ({STAY_CALENDAR_FEATURES}) USING (id)
JOIN ({PRIOR_ADMISSION_COUNTS}) USING (id)
JOIN ({HIGH_RISK_CONDITIONS_AT_ADMISSION}) USING (id)
JOIN ({ADMISSION_UTILIZATION}) USING (id)
"""

PATIENT_AGE_AND_TOTALS = f"""
SELECT *, (total_medications >= 5)::INT AS polypharmacy
FROM (
    SELECT id AS patient, {days("birthdate", DATA_END)} / 365.25::DOUBLE AS age,
           (SELECT count(*) FROM ({ADMISSIONS}) a WHERE a.patient = p.id) AS admissions,
           (SELECT count(*) FROM conditions c WHERE c.patient = p.id) AS total_conditions,
           (SELECT count(*) FROM medications m WHERE m.patient = p.id) AS total_medications
    FROM patients p
)
"""

POINT_IN_TIME_TOTALS = f"""
WITH known AS (
    SELECT id,
           (SELECT count(*) FROM conditions c
            WHERE c.patient = a.patient AND c.start_time <= a.start_time) AS conditions_so_far,
           (SELECT count(*) FROM medications m
            WHERE m.patient = a.patient AND m.start_time <= a.start_time) AS medications_so_far
    FROM ({INDEX_ADMISSIONS}) a
)
SELECT known.*, (medications_so_far >= 5)::INT AS polypharmacy_so_far,
       total_conditions - conditions_so_far AS other_conditions,
       total_medications - medications_so_far AS other_medications
FROM known JOIN ({ADMISSION_UTILIZATION}) USING (id)
"""

ACTIVE_MEDICATIONS_AT_DISCHARGE = f"""
SELECT a.id, if(a.stop_time IS NULL, NULL, count(DISTINCT m.code)) AS active_drugs,
       (active_drugs >= 5)::INT AS active_polypharmacy
FROM ({INDEX_ADMISSIONS}) a
LEFT JOIN medications m ON m.patient = a.patient AND m.start_time <= a.stop_time
                       AND coalesce(m.stop_time, 'infinity') > a.stop_time
GROUP BY a.id, a.stop_time
"""

LATEST_OBSERVATIONS_AT_DISCHARGE = f"""
WITH usable AS (
    SELECT patient, code, observed_at, try_cast(reading AS DOUBLE) AS number FROM observations
    WHERE regexp_full_match(reading, '-?[0-9]+([.][0-9]+)?')
      AND code IN ('systolic', 'glucose', 'creatinine')
)
SELECT id,
       arg_max(number, (observed_at, number)) FILTER (code = 'systolic') AS systolic,
       arg_max(number, (observed_at, number)) FILTER (code = 'glucose') AS glucose,
       arg_max(number, (observed_at, number)) FILTER (code = 'creatinine') AS creatinine
FROM ({INDEX_ADMISSIONS}) a
LEFT JOIN usable o ON o.patient = a.patient AND o.observed_at <= a.stop_time
GROUP BY id
"""
