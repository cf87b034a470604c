"""DuckDB reference queries for the preparation jobs whose results do not depend on a seed."""

from itertools import combinations

from bounceback.operators.features import FEATURES
from bounceback.plans.cohort_sql import ADMISSIONS, INDEX_ADMISSIONS
from bounceback.plans.features_sql import ADMISSION_FEATURES
from bounceback.sources.schemas import EXPORT_TABLES

MODELING_TABLE = f"""
SELECT * REPLACE (
    (dense_rank() OVER (ORDER BY gender) - 1)::INT AS gender,
    (dense_rank() OVER (ORDER BY race) - 1)::INT AS race,
    (dense_rank() OVER (ORDER BY ethnicity) - 1)::INT AS ethnicity
)
FROM ({ADMISSION_FEATURES})
"""

_UNPIVOTED_FEATURES = f"""
SELECT id, readmitted_30,
       unnest({list(FEATURES)}) AS feature, unnest([{", ".join(FEATURES)}]) AS value
FROM ({MODELING_TABLE})
"""

_STUDY_TABLES = {
    **{name: f"FROM {name}" for name in EXPORT_TABLES},
    "admissions": ADMISSIONS,
    "feature_table": f"""
        SELECT described.*, patient, start_time, stop_time, days_to_next
        FROM ({ADMISSION_FEATURES}) described JOIN ({INDEX_ADMISSIONS}) USING (id)
    """,
    "modeling_table": f"SELECT * EXCLUDE (id) FROM ({MODELING_TABLE})",
}

STUDY_TABLE_SHAPES = "UNION ALL".join(f"""
    SELECT '{name}' AS table_name, (SELECT count(*) FROM ({query})) AS row_count,
           (SELECT count(*) FROM (DESCRIBE {query}))::INT AS column_count
    """ for name, query in _STUDY_TABLES.items())

LABEL_COUNTS = f"""
SELECT readmitted_30, count(*) AS row_count FROM ({INDEX_ADMISSIONS}) GROUP BY readmitted_30
"""

CATEGORY_CODES = f"""
SELECT feature, category,
       (row_number() OVER (PARTITION BY feature ORDER BY category) - 1)::INT AS code,
       count(*) AS index_admissions
FROM (
    SELECT unnest(['gender', 'race', 'ethnicity']) AS feature,
           unnest([gender, race, ethnicity]) AS category
    FROM ({ADMISSION_FEATURES})
)
GROUP BY feature, category
"""

SPLIT_BALANCE_AND_WEIGHTS = f"""
WITH classes AS (
    SELECT readmitted_30, count(*) AS m, sum(m) OVER () AS n
    FROM ({INDEX_ADMISSIONS}) GROUP BY readmitted_30
), floors AS (
    SELECT *, (n + 4) // 5 AS t, m * t // n AS quota, m * t % n AS remainder FROM classes
), quotas AS (
    SELECT readmitted_30, m, quota + (
        row_number() OVER (ORDER BY remainder DESC, readmitted_30) <= t - sum(quota) OVER ()
    )::INT AS held_out
    FROM floors
), sides AS (
    SELECT unnest(['test', 'train']) AS split, readmitted_30,
           unnest([held_out, m - held_out])::BIGINT AS row_count
    FROM quotas
)
SELECT *, (sum(row_count) OVER (PARTITION BY split))::BIGINT AS split_rows,
       row_count / split_rows AS share,
       if(split = 'train', split_rows / (2 * row_count), NULL) AS class_weight
FROM sides WHERE row_count > 0
"""

FEATURE_SUMMARY_BY_LABEL = f"""
SELECT feature, readmitted_30, count(*) AS row_count, count(*) FILTER (value = 0) AS zero_count,
       avg(value) AS mean, stddev_pop(value) AS deviation,
       min(value) AS minimum, median(value) AS median, max(value) AS maximum
FROM ({_UNPIVOTED_FEATURES}) GROUP BY feature, readmitted_30
"""

_CORRELATION_PAIRS = ", ".join(
    f"""struct_pack(feature_a := '{a}', feature_b := '{b}', correlation := CASE
        WHEN min({a}) < max({a}) AND min({b}) < max({b}) THEN corr({a}, {b}) END)"""
    for a, b in combinations([*FEATURES, "readmitted_30"], 2)
)

FEATURE_CORRELATIONS = f"""
SELECT unnest(pairs, recursive := true) FROM (SELECT [{_CORRELATION_PAIRS}] AS pairs FROM ({MODELING_TABLE}))
"""

YEARLY_FEATURE_DRIFT = f"""
WITH dated AS (
    SELECT feature, value, year(start_time)::INT AS admission_year
    FROM ({_UNPIVOTED_FEATURES}) JOIN encounters USING (id)
    WHERE start_time IS NOT NULL
), pooled AS (
    SELECT *, 1 AS is_now FROM dated
    UNION ALL
    SELECT feature, value, admission_year + 1, 0 FROM dated
), gaps AS (
    SELECT *, abs(sum(is_now) OVER up_to / sum(is_now) OVER pair
                  - sum(1 - is_now) OVER up_to / sum(1 - is_now) OVER pair) AS gap
    FROM pooled
    WINDOW pair AS (PARTITION BY feature, admission_year),
           up_to AS (PARTITION BY feature, admission_year ORDER BY value)
)
SELECT feature, admission_year,
       count(*) FILTER (is_now = 1) AS row_count, count(*) FILTER (is_now = 0) AS previous_count,
       avg(value) FILTER (is_now = 1) AS mean, avg(value) FILTER (is_now = 0) AS previous_mean,
       max(gap) AS distance
FROM gaps GROUP BY feature, admission_year HAVING row_count > 0 AND previous_count > 0
"""
