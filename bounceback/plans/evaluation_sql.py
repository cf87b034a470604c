"""DuckDB SQL reference queries for the evaluation jobs."""

from bounceback.plans.cohort_sql import ADMISSIONS, INDEX_ADMISSIONS

# Parquet statistics ignore NaN, so DuckDB may skip the range predicate that would exclude it.
_IS_VALID = "model_name IS NOT NULL AND score BETWEEN 0 AND 1 AND NOT isnan(score)"

CASES = f"""
SELECT s.*, a.patient, a.readmitted_30 AS actual, (score >= 0.5)::INT AS predicted
FROM risk_scores s JOIN ({INDEX_ADMISSIONS}) a ON a.id = s.encounter
WHERE {_IS_VALID}
"""

_THRESHOLDS = f"""
SELECT model_name, score AS threshold, sum(actual)::BIGINT AS pos, count(*) - pos AS neg,
       (sum(pos) OVER downward)::BIGINT AS tp, (sum(neg) OVER downward)::BIGINT AS fp,
       (sum(pos) OVER model)::BIGINT AS positives, (sum(neg) OVER model)::BIGINT AS negatives
FROM ({CASES}) GROUP BY model_name, score
WINDOW model AS (PARTITION BY model_name),
       downward AS (PARTITION BY model_name ORDER BY score DESC)
"""


def _mid_rank_sql(cases_sql: str, partition_by: str) -> str:
    return f"""
    SELECT *, rank() OVER (PARTITION BY {partition_by} ORDER BY score)
              + (count(*) OVER (PARTITION BY {partition_by}, score) - 1) / 2 AS mid_rank
    FROM ({cases_sql})
    """


_RANK_SUM_AUC = """
count(*) AS cases, sum(actual)::BIGINT AS positives,
(sum(actual * mid_rank) - positives * (positives + 1) / 2)
    / nullif(positives * (cases - positives), 0) AS roc_auc
"""

ROC_CURVE_POINTS = f"""
SELECT model_name, threshold, tp, fp,
       tp / nullif(positives, 0) AS tpr, fp / nullif(negatives, 0) AS fpr
FROM (
    SELECT model_name, threshold, tp, fp, positives, negatives FROM ({_THRESHOLDS})
    WINDOW downward AS (PARTITION BY model_name ORDER BY threshold DESC)
    QUALIFY row_number() OVER downward = 1
         OR lead(pos) OVER downward IS DISTINCT FROM pos
         OR lead(neg) OVER downward IS DISTINCT FROM neg
    UNION ALL
    SELECT DISTINCT model_name, NULL, 0, 0, positives, negatives FROM ({_THRESHOLDS})
)
"""

PRECISION_RECALL_POINTS = f"""
SELECT model_name, threshold, tp, fp,
       tp / (tp + fp) AS precision, tp / nullif(positives, 0) AS recall
FROM ({_THRESHOLDS})
UNION ALL
SELECT DISTINCT model_name, NULL, 0, 0, 1, 0 FROM ({CASES})
"""

COMPARE_MODEL_AREAS = f"""
WITH roc AS (
    SELECT model_name, {_RANK_SUM_AUC} FROM ({_mid_rank_sql(CASES, "model_name")}) GROUP BY model_name
), strips AS (
    SELECT model_name,
           (recall - lag(recall) OVER curve) * (precision + lag(precision) OVER curve) / 2 AS area
    FROM ({PRECISION_RECALL_POINTS})
    WINDOW curve AS (PARTITION BY model_name ORDER BY threshold DESC NULLS FIRST)
)
SELECT * FROM roc
JOIN (SELECT model_name, sum(area) AS pr_auc FROM strips GROUP BY model_name) USING (model_name)
"""

PAIRED_MODEL_DIFFERENCES = f"""
WITH latest AS (
    SELECT * FROM ({CASES})
    QUALIFY row_number() OVER (PARTITION BY model_name, encounter
                               ORDER BY scored_at DESC NULLS LAST, score DESC) = 1
), shared AS (
    SELECT a.model_name AS model_a, b.model_name AS model_b, encounter, a.actual,
           a.score AS score_a, b.score AS score_b
    FROM latest a JOIN latest b USING (encounter) WHERE a.model_name < b.model_name
), placed AS (
    SELECT own.model_a, own.model_b, own.actual,
           avg((1 + sign(own.score_a - other.score_a) * (own.actual - other.actual)) / 2) AS a,
           avg((1 + sign(own.score_b - other.score_b) * (own.actual - other.actual)) / 2) AS b
    FROM shared own LEFT JOIN shared other
      ON own.model_a = other.model_a AND own.model_b = other.model_b AND own.actual <> other.actual
    GROUP BY own.model_a, own.model_b, own.encounter, own.actual
)
SELECT model_a, model_b, count(*) AS cases, sum(actual)::BIGINT AS positives,
       avg(a) FILTER (actual = 1) AS auc_a, avg(b) FILTER (actual = 1) AS auc_b,
       sqrt(var_samp(a - b) FILTER (actual = 0) / (cases - positives)
            + var_samp(a - b) FILTER (actual = 1) / positives) AS std_error,
       auc_a - auc_b - 1.96 * std_error AS lower_bound,
       auc_a - auc_b + 1.96 * std_error AS upper_bound
FROM placed GROUP BY model_a, model_b
"""

BEST_F1_THRESHOLDS = f"""
WITH at_half AS (
    SELECT model_name,
           coalesce(2 * sum(actual * predicted) / nullif(sum(actual + predicted), 0), 0)
               AS f1_at_half
    FROM ({CASES}) GROUP BY model_name
)
SELECT model_name, threshold, tp, fp, positives - tp AS fn,
       2 * tp / (2 * tp + fp + fn) AS f1, f1_at_half
FROM ({_THRESHOLDS}) JOIN at_half USING (model_name)
QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY f1 DESC, threshold DESC) = 1
"""

CONFUSION_COUNTS = f"""
WITH scored AS ({CASES}), grid AS (
    SELECT model_name, unnest([0, 0, 1, 1]) AS actual, unnest([0, 1, 0, 1]) AS predicted
    FROM (SELECT DISTINCT model_name FROM scored)
)
SELECT model_name, actual, predicted, count(score) AS cases
FROM grid LEFT JOIN scored USING (model_name, actual, predicted) GROUP BY ALL
"""

PER_CLASS_REPORT = f"""
WITH classes AS (
    SELECT model_name, class, count(*) FILTER (actual = class) AS support,
           count(*) FILTER (actual = class AND predicted = class) AS hits,
           coalesce(hits / nullif(count(*) FILTER (predicted = class), 0), 0) AS p,
           coalesce(hits / nullif(support, 0), 0) AS r,
           coalesce(2 * p * r / nullif(p + r, 0), 0) AS f
    FROM (SELECT *, unnest([0, 1]) AS class FROM ({CASES})) GROUP BY model_name, class
)
SELECT model_name, if(class = 1, 'Readmission', 'No Readmission') AS report_row,
       p AS precision, r AS recall, f AS f1, support
FROM classes
UNION ALL
SELECT model_name, 'accuracy', NULL, NULL, sum(hits) / sum(support), sum(support)::BIGINT
FROM classes GROUP BY model_name
UNION ALL
SELECT model_name, 'macro avg', avg(p), avg(r), avg(f), sum(support)::BIGINT
FROM classes GROUP BY model_name
UNION ALL
SELECT model_name, 'weighted avg', sum(p * support) / sum(support), sum(r * support) / sum(support),
       sum(f * support) / sum(support), sum(support)::BIGINT
FROM classes GROUP BY model_name
"""

SCORE_CALIBRATION = f"""
SELECT model_name, least(floor(10 * score), 9)::INT AS band, count(*) AS cases,
       sum(actual)::BIGINT AS positives, avg(score) AS mean_score,
       positives / cases AS observed_rate, avg((score - actual) ^ 2) AS brier
FROM ({CASES}) GROUP BY model_name, band
"""

RISK_CAPTURE_BY_DECILE = f"""
WITH dealt AS (
    SELECT *, 10 * (row_number() OVER (PARTITION BY model_name ORDER BY score DESC, encounter) - 1)
              // count(*) OVER (PARTITION BY model_name) + 1 AS decile
    FROM ({CASES})
), deciles AS (
    SELECT model_name, decile::INT AS decile, count(*) AS cases, sum(actual)::BIGINT AS positives,
           min(score) AS lowest_score
    FROM dealt GROUP BY model_name, decile
)
SELECT *,
       sum(positives) OVER so_far / nullif(sum(positives) OVER model, 0) AS captured_share,
       positives / cases / nullif(sum(positives) OVER model / sum(cases) OVER model, 0) AS lift
FROM deciles
WINDOW model AS (PARTITION BY model_name), so_far AS (PARTITION BY model_name ORDER BY decile)
"""

OUTREACH_NET_BENEFIT = f"""
WITH weighed AS (
    SELECT *, if(actual = 1, 1, -threshold / (1 - threshold)) AS gain
    FROM (
        SELECT *, unnest([0.05, 0.1, 0.15, 0.2, 0.25, 0.3, 0.4, 0.5])::DOUBLE AS threshold
        FROM ({CASES})
    )
)
SELECT model_name, threshold, count(*) FILTER (score >= threshold AND actual = 1) AS tp,
       count(*) FILTER (score >= threshold AND actual = 0) AS fp, count(*) AS cases,
       avg(if(score >= threshold, gain, 0)) AS net_benefit, avg(gain) AS treat_all_benefit
FROM weighed GROUP BY model_name, threshold
"""

_SUBGROUP_CASES = f"""
SELECT c.*, unnest(['gender', 'race', 'ethnicity']) AS attribute,
       coalesce(unnest([gender, race, ethnicity]), '0') AS category
FROM ({CASES}) c LEFT JOIN patients p ON p.id = c.patient
"""

SUBGROUP_MODEL_PERFORMANCE = f"""
SELECT model_name, attribute, category, {_RANK_SUM_AUC},
       avg(predicted) FILTER (actual = 1) AS tpr, avg(predicted) FILTER (actual = 0) AS fpr
FROM ({_mid_rank_sql(_SUBGROUP_CASES, "model_name, attribute, category")})
GROUP BY model_name, attribute, category
"""

OUTREACH_WORKLIST = f"""
WITH best_per_patient AS (
    SELECT model_name, organization, date_trunc('month', stop_time)::DATE AS discharge_month,
           patient, encounter, score
    FROM risk_scores s JOIN ({ADMISSIONS}) a ON a.id = s.encounter
    WHERE {_IS_VALID} AND organization IS NOT NULL AND stop_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY model_name, organization, discharge_month, patient
                               ORDER BY score DESC, encounter) = 1
)
SELECT model_name, organization, discharge_month,
       (row_number() OVER (PARTITION BY model_name, organization, discharge_month
                           ORDER BY score DESC, encounter))::INT AS place,
       patient, encounter, score
FROM best_per_patient QUALIFY place <= 5
"""

EVALUATION_REPORT_SUMMARY = f"""
WITH report AS ({PER_CLASS_REPORT})
SELECT model_name, cases, roc_points, pr_points, roc_auc, pr_auc, accuracy, macro_f1
FROM ({COMPARE_MODEL_AREAS})
NATURAL JOIN (SELECT model_name, count(*) AS roc_points FROM ({ROC_CURVE_POINTS}) GROUP BY 1)
NATURAL JOIN (SELECT model_name, count(*) AS pr_points FROM ({PRECISION_RECALL_POINTS}) GROUP BY 1)
NATURAL JOIN (SELECT model_name, f1 AS accuracy FROM report WHERE report_row = 'accuracy')
NATURAL JOIN (SELECT model_name, f1 AS macro_f1 FROM report WHERE report_row = 'macro avg')
"""
