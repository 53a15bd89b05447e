"""DuckDB SQL implementation of the quality report, reading from the ``documents`` view."""

from halfstar.llm.quality import STOP_WORDS

QUALITY_REPORT_SQL = rf"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(body, chr(10)),
                       lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), words AS (
    SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT row_no, place, string_agg(word, ' ') OVER eight AS wording
    FROM words
    WINDOW eight AS (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING)
    QUALIFY count(*) OVER eight = 8
), repeated AS (
    SELECT row_no, place FROM windows QUALIFY count(*) OVER (PARTITION BY row_no, wording) > 1
), covered AS (
    SELECT row_no, count(DISTINCT place) AS n
    FROM (SELECT row_no, unnest(range(place, place + 8)) AS place FROM repeated) GROUP BY row_no
), counts AS (
    SELECT doc_id, len(words) AS n_words, length(array_to_string(words, '')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(covered.n, 0) AS n_repeat_words,
           len(regexp_extract_all(body, '\p{{Lu}}')) AS n_capitals,
           len(list_filter(words, lambda w: lower(w) IN {tuple(sorted(STOP_WORDS))})) AS n_stop,
           len(list_filter(lines, lambda l: regexp_matches(l, '^[\s\v]*[-*•‣◦]'))) AS n_bullets,
           len(list_filter(lines, lambda l: regexp_matches(l, '(\.\.\.|…)[\s\v]*$'))) AS n_cut,
           greatest(len(words), 1) AS all_words, greatest(len(lines), 1) AS all_lines
    FROM texts LEFT JOIN covered USING (row_no)
), judged AS (
    SELECT *, concat_ws(',',
        CASE WHEN n_words NOT BETWEEN 20 AND 100000 THEN 'n_words' END,
        CASE WHEN word_chars / all_words NOT BETWEEN 3 AND 10 THEN 'mean_word_length' END,
        CASE WHEN 10 * n_symbols > all_words THEN 'symbols_per_word' END,
        CASE WHEN 10 * n_capitals > 4 * word_chars THEN 'capital_share' END,
        CASE WHEN 20 * n_stop < all_words THEN 'stop_word_share' END,
        CASE WHEN 10 * n_repeat_words > 3 * all_words THEN 'repeat_word_share' END,
        CASE WHEN 10 * n_dup_lines > 4 * all_lines THEN 'dup_line_share' END,
        CASE WHEN 10 * n_bullets > 9 * all_lines THEN 'bullet_line_share' END,
        CASE WHEN 10 * n_cut > 3 * all_lines THEN 'ellipsis_line_share' END
    ) AS failed_rules
    FROM counts
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
       failed_rules = '' AS kept, failed_rules
FROM judged
"""
