"""DuckDB reference queries for the exactly reproducible outputs of the corpus jobs."""

from bounceback.llm import line_rules


def _to_sql_literal(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


# DuckDB has no CRC-32, so `documents` must include a precomputed `held_out` column.
UNIGRAM_SCORES = r"""
WITH lowered AS (
    SELECT doc_id, held_out,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                     'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), tokens AS (
    SELECT doc_id, held_out,
           unnest(list_append(regexp_extract_all(text, '[^\x20\x09-\x0D]+'), ' end')) AS token
    FROM lowered
), counts AS (
    SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known,
       (SELECT coalesce(sum(c), 0)::BIGINT FROM counts) AS train_tokens,
       sum(log10((coalesce(c, 0) + 1) / (SELECT coalesce(sum(c + 1), 0) + 1 FROM counts)))
           AS base_score
FROM tokens LEFT JOIN counts USING (token)
GROUP BY doc_id, held_out
"""

LINE_RULE_VERDICTS = rf"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS n, doc_id, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '{line_rules.WORD}') AS words
    FROM documents
), windows AS (
    SELECT n, generate_subscripts(words, 1) AS start,
           unnest(words) || ' ' || unnest(words[2:]) || ' ' || unnest(words[3:]) AS phrase
    FROM texts
), repeats AS (
    SELECT n, count(DISTINCT word) AS n_repeat_words
    FROM (SELECT n, unnest([start, start + 1, start + 2]) AS word
          FROM (FROM windows QUALIFY count(phrase) OVER (PARTITION BY n, phrase) > 1))
    GROUP BY n
), lines AS (
    SELECT n, line,
           lower(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g')) AS content,
           len(regexp_extract_all(line, '{line_rules.WORD}')) AS n_words,
           len(regexp_extract_all(content, '{line_rules.MENU_SEPARATOR}')) AS separators,
           len(regexp_extract_all(content, '{line_rules.NOISE_CHARACTER}')) AS loud_marks
    FROM (SELECT n, unnest(string_split(text, chr(10))) AS line FROM texts)
), judged AS (
    SELECT n, line, n_words, CASE
        WHEN n_words = 0 THEN NULL
        WHEN separators >= 2 AND n_words - separators <= 4 * (separators + 1)
          OR trim(content, '.!»› ') IN {line_rules.NAVIGATION_LABELS} THEN 'navigation'
        WHEN regexp_matches(content, '{line_rules.BOILERPLATE_PHRASE}')
         AND n_words <= 40 THEN 'boilerplate'
        WHEN NOT regexp_matches(right(content, 8), {_to_sql_literal(line_rules.SENTENCE_END)})
          OR 100 * (loud_marks - 1) > 15 * length(content) THEN 'punctuation'
    END AS rule
    FROM lines
), per_text AS (
    SELECT n, sum(length(line)) AS line_chars,
           count(*) FILTER (n_words > 0) - count(DISTINCT line) FILTER (n_words > 0) AS n_dup_lines,
           count(*) FILTER (rule = 'navigation') AS n_navigation_lines,
           count(*) FILTER (rule = 'boilerplate') AS n_boilerplate_lines,
           count(*) FILTER (rule = 'punctuation') AS n_punctuation_lines,
           coalesce(sum(length(line)) FILTER (rule IS NOT NULL), 0)::BIGINT AS lost_chars
    FROM judged GROUP BY n
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '{line_rules.SYMBOL}')) AS n_symbols, n_dup_lines,
       coalesce(repeats.n_repeat_words, 0) AS n_repeat_words,
       n_words < 50 OR 100 * coalesce(repeats.n_repeat_words, 0) > 50 * n_words AS base_failed,
       NOT base_failed AND 100 * lost_chars <= 50 * line_chars AS kept,
       n_navigation_lines, n_boilerplate_lines, n_punctuation_lines, lost_chars
FROM texts JOIN per_text USING (n) LEFT JOIN repeats USING (n)
"""
