"""DuckDB SQL reference queries for the feed jobs."""

from bounceback.plans.cohort_sql import LABEL_READMISSIONS

NULL_MARKERS = """(
    '', 'NA', 'N/A', 'n/a', '#NA', '#N/A', '#N/A N/A', '<NA>', 'NULL', 'null', 'None',
    'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'
)"""

_TIME_OF_DAY_PATTERN = r"[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?"
_UTC_OFFSET_PATTERN = r"(Z|[+-]\d\d:\d\d)"


def _normalize_null_sql(col_name: str) -> str:
    return f"if({col_name} IN {NULL_MARKERS}, NULL, {col_name}) AS {col_name}"


def _parse_naive_timestamp_sql(col_name: str) -> str:
    return rf"""
    CASE WHEN regexp_full_match({col_name}, '\d\d\d\d-\d\d-\d\d({_TIME_OF_DAY_PATTERN}{_UTC_OFFSET_PATTERN}?)?')
              AND {col_name} NOT LIKE '0000%'
         THEN try_cast(regexp_replace({col_name}, '{_UTC_OFFSET_PATTERN}$', '') AS TIMESTAMP) END
    """


PARSED_MESSAGES = f"""
SELECT message_id, sent_at, id, patient, encounterclass,
       {_parse_naive_timestamp_sql("start_text")} AS start_time, {_parse_naive_timestamp_sql("stop_text")} AS stop_time,
       CASE WHEN id IS NULL THEN 'missing_id'
            WHEN start_text IS NOT NULL AND start_time IS NULL THEN 'bad_start'
            WHEN stop_text IS NOT NULL AND stop_time IS NULL THEN 'bad_stop'
            ELSE 'accepted' END AS status
FROM (
    SELECT DISTINCT message_id, sent_at, {_normalize_null_sql("id")}, {_normalize_null_sql("patient")},
           {_normalize_null_sql("encounterclass")}, {_normalize_null_sql("start_text")}, {_normalize_null_sql("stop_text")}
    FROM encounter_feed
)
"""

INGESTED_MESSAGES = f"SELECT * EXCLUDE (sent_at) FROM ({PARSED_MESSAGES})"

CURRENT_VISITS = f"""
SELECT id, message_id AS last_message_id, sent_at, patient, encounterclass, start_time, stop_time,
       count(*) OVER (PARTITION BY id) AS messages
FROM ({PARSED_MESSAGES}) WHERE status = 'accepted'
QUALIFY message_id = max(message_id) OVER (PARTITION BY id)
"""

MERGED_ENCOUNTERS = f"""
WITH winners AS ({CURRENT_VISITS})
SELECT id, w.patient, w.encounterclass, w.start_time, w.stop_time, organization, last_message_id,
       CASE WHEN e.id IS NULL THEN 'inserted'
            WHEN (w.patient, w.encounterclass, w.start_time, w.stop_time) IS DISTINCT FROM
                 (e.patient, e.encounterclass, e.start_time, e.stop_time) THEN 'updated'
            ELSE 'unchanged' END AS merge_result
FROM winners w LEFT JOIN encounters e USING (id)
UNION ALL
SELECT id, patient, encounterclass, start_time, stop_time, organization, NULL, 'unchanged'
FROM encounters ANTI JOIN winners USING (id)
"""

LABEL_CHANGES = f"""
WITH merged AS ({MERGED_ENCOUNTERS}),
     old_labels AS ({LABEL_READMISSIONS}),
     new_labels AS (WITH encounters AS (FROM merged) {LABEL_READMISSIONS})
SELECT id,
       CASE WHEN o.id IS NULL THEN 'added' WHEN n.id IS NULL THEN 'removed' ELSE 'changed' END
           AS change_kind,
       o.patient AS old_patient, n.patient AS new_patient,
       o.days_to_next AS old_days_to_next, n.days_to_next AS new_days_to_next,
       o.readmitted_30 AS old_readmitted_30, n.readmitted_30 AS new_readmitted_30
FROM old_labels o FULL JOIN new_labels n USING (id)
WHERE (o.patient, o.days_to_next, o.readmitted_30)
      IS DISTINCT FROM (n.patient, n.days_to_next, n.readmitted_30)
"""
