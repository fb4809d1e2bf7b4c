WITH placed AS (
    SELECT row_no, unnest(range(len(words))) AS start, unnest(words) AS word FROM document_words
), windows AS (
    SELECT row_no, start, word || ' ' || lead(word) OVER own || ' ' || lead(word, 2) OVER own AS trio
    FROM placed
    WINDOW own AS (PARTITION BY row_no ORDER BY start)
), repeated AS (
    SELECT row_no, start FROM windows QUALIFY count(trio) OVER (PARTITION BY row_no, trio) > 1
), covered AS (
    SELECT row_no, count(DISTINCT place) AS places
    FROM (SELECT row_no, unnest([start, start + 1, start + 2]) AS place FROM repeated)
    GROUP BY row_no
), lined AS (
    SELECT *, list_filter(
        string_split(content, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')
    ) AS lines
    FROM document_words
)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(content, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(content, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(places, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM lined LEFT JOIN covered USING (row_no)
