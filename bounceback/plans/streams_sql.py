"""DuckDB reference queries for each streaming job's output after all input is processed."""

from bounceback.plans.cohort_sql import ADMISSIONS, INDEX_ADMISSIONS, days
from bounceback.plans.evaluation_sql import CASES
from bounceback.plans.features_sql import KEYWORDS_AT_ADMISSION

DAILY_CLASS_COUNTS = """
SELECT start_time::DATE AS visit_date, encounterclass, count(*) AS encounter_count,
       count(*) - count(stop_time) AS open_count
FROM encounters WHERE start_time IS NOT NULL AND encounterclass IS NOT NULL GROUP BY ALL
"""

READMISSION_LABELS = f"""
SELECT id, patient, next_admission, days_to_next, readmitted_30 FROM ({INDEX_ADMISSIONS})
"""

ADMISSION_RISK_FACTORS = f"""
WITH known AS ({KEYWORDS_AT_ADMISSION})
SELECT a.id, patient,
       coalesce({days("birthdate", "start_time")} / 365.25::DOUBLE, 0) AS age_at_admission,
       (SELECT count(*) FROM known WHERE known.id = a.id)::INT AS high_risk_conditions,
       (SELECT count(*) FROM conditions c WHERE c.patient = a.patient) AS total_conditions,
       (SELECT count(*) FROM medications m WHERE m.patient = a.patient) AS total_medications,
       (SELECT count(*) >= 5 FROM medications m WHERE m.patient = a.patient)::INT AS polypharmacy
FROM ({ADMISSIONS}) a LEFT JOIN patients p ON p.id = a.patient
"""

MONTHLY_SCORE_OUTCOMES = f"""
SELECT model_name, date_trunc('month', scored_at)::DATE AS score_month,
       count(*) FILTER (actual = 1 AND predicted = 1) AS tp,
       count(*) FILTER (actual = 0 AND predicted = 1) AS fp,
       count(*) FILTER (actual = 1 AND predicted = 0) AS fn,
       count(*) FILTER (actual = 0 AND predicted = 0) AS tn,
       avg(score) AS mean_score
FROM ({CASES}) WHERE scored_at IS NOT NULL GROUP BY ALL
"""
