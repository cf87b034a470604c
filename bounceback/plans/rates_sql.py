"""DuckDB reference queries for the readmission rate jobs."""

from bounceback.plans.cohort_sql import (
    ADMISSIONS,
    INDEX_ADMISSIONS,
    LABELLED_ADMISSIONS,
)
from bounceback.plans.features_sql import (
    ADMISSION_DEMOGRAPHICS,
    HIGH_RISK_CONDITIONS_AT_ADMISSION,
    KEYWORDS,
    KEYWORDS_AT_ADMISSION,
)

_RATE = """
count(*) AS index_admissions, count(*) FILTER (readmitted_30 = 1) AS readmissions,
readmissions / nullif(index_admissions, 0) AS readmission_rate
"""

READMISSION_RATE = f"""
SELECT (SELECT count(*) FROM ({ADMISSIONS})) AS admissions, {_RATE} FROM ({INDEX_ADMISSIONS})
"""

READMISSION_RATE_BY_WINDOW = f"""
SELECT window_days, encounterclass, count(*) AS index_admissions,
       count(*) FILTER (days_to_next BETWEEN 1 AND window_days) AS readmissions,
       readmissions / index_admissions AS readmission_rate
FROM (SELECT *, unnest([7, 14, 30, 60, 90]) AS window_days FROM ({INDEX_ADMISSIONS}))
GROUP BY window_days, encounterclass
"""

MONTHLY_READMISSION_TREND = f"""
WITH monthly AS (
    SELECT date_trunc('month', start_time)::DATE AS admission_month, {_RATE}
    FROM ({INDEX_ADMISSIONS}) WHERE start_time IS NOT NULL GROUP BY admission_month
)
SELECT *, sum(readmissions) OVER past_year / sum(index_admissions) OVER past_year AS trailing_rate
FROM monthly
WINDOW past_year AS (ORDER BY admission_month RANGE INTERVAL 11 MONTH PRECEDING)
"""

READMISSION_RATE_BY_DEMOGRAPHICS = f"""
SELECT gender, race, ethnicity, {_RATE}, count(DISTINCT patient) AS patient_count
FROM (
    SELECT patient, readmitted_30, coalesce(gender, '0') AS gender, coalesce(race, '0') AS race,
           coalesce(ethnicity, '0') AS ethnicity
    FROM ({INDEX_ADMISSIONS}) a LEFT JOIN patients p ON p.id = a.patient
)
GROUP BY CUBE (gender, race, ethnicity) HAVING count(*) > 0
"""

READMISSION_RATE_BY_CONDITION = f"""
WITH labelled AS ({INDEX_ADMISSIONS}), counted AS (
    SELECT keyword, count(id) AS with_count, count(*) FILTER (readmitted_30 = 1) AS with_readmitted,
           (SELECT count(*) FROM labelled) - with_count AS without_count,
           (SELECT count(*) FROM labelled WHERE readmitted_30 = 1) - with_readmitted
               AS without_readmitted
    FROM ({KEYWORDS})
    LEFT JOIN (FROM ({KEYWORDS_AT_ADMISSION}) JOIN labelled USING (id)) USING (keyword)
    GROUP BY keyword
)
SELECT *, CASE WHEN with_count > 0 AND without_readmitted > 0
               THEN (with_readmitted / with_count) / (without_readmitted / without_count)
          END AS risk_ratio
FROM counted
"""

ORGANIZATION_OBSERVED_EXPECTED = f"""
WITH rated AS (
    SELECT organization, readmitted_30, avg(readmitted_30) OVER (
        PARTITION BY encounterclass, floor(coalesce(age_at_admission, 0) / 10), high_risk_conditions
    ) AS stratum_rate
    FROM ({INDEX_ADMISSIONS})
    JOIN ({ADMISSION_DEMOGRAPHICS}) USING (id)
    JOIN ({HIGH_RISK_CONDITIONS_AT_ADMISSION}) USING (id)
)
SELECT organization, count(*) AS index_admissions, sum(readmitted_30)::BIGINT AS observed,
       sum(stratum_rate) AS expected, observed / nullif(expected, 0) AS observed_to_expected
FROM rated WHERE organization IS NOT NULL GROUP BY organization
"""

TOP_READMITTED_PATIENTS = f"""
SELECT (row_number() OVER (ORDER BY readmissions DESC, admissions DESC, patient))::INT AS place, *,
       readmissions / sum(readmissions) OVER () AS share_of_readmissions
FROM (
    SELECT patient, count(*) AS admissions, sum(readmitted_30)::BIGINT AS readmissions
    FROM ({LABELLED_ADMISSIONS}) GROUP BY patient HAVING readmissions > 0
)
QUALIFY place <= 100
"""
