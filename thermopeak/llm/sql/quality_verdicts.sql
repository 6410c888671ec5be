WITH texts AS (
    SELECT doc_id, text, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(text, chr(10))
                 IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM (SELECT doc_id, coalesce(text, '') AS text FROM documents)
),
places AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS size
    FROM texts
),
windows AS (
    SELECT doc_id, place,
           list(word) OVER (PARTITION BY doc_id ORDER BY place
                            ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS five
    FROM places
    QUALIFY place + 4 <= size
),
repeats AS (
    SELECT doc_id, count(DISTINCT place + step) AS n_repeat_words
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, five) > 1), range(5) AS steps(step)
    GROUP BY doc_id
),
counts AS (
    SELECT doc_id, len(words) AS n_words,
           length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(n_repeat_words, 0) AS n_repeat_words,
           len([word FOR word IN words IF list_contains($stop_words, lower(word))]) AS n_stop_words,
           len(lines) AS n_lines,
           len([line FOR line IN lines
                     IF regexp_matches(line, '^[\x20\x09-\x0D]*[-*•] .*[^\x20\x09-\x0D]')]) AS bullets,
           len([line FOR line IN lines
                     IF regexp_matches(line, '(\.\.\.|…)[\x20\x09-\x0D]*$')]) AS ellipses
    FROM texts LEFT JOIN repeats USING (doc_id)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
       NOT base_failed AND failed_rules = '' AS kept, failed_rules
FROM (
    SELECT *, n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
           concat_ws(',',
               if(word_chars / greatest(n_words, 1) NOT BETWEEN 2 AND 15, 'mean_word_length', NULL),
               if(10 * n_symbols > word_chars, 'symbol_ratio', NULL),
               if(n_words >= 50 AND 50 * n_stop_words < n_words, 'stop_word_ratio', NULL),
               if(2 * n_dup_lines > n_lines, 'dup_line_ratio', NULL),
               if(n_words >= 50 AND 10 * bullets > 9 * n_lines, 'bullet_line_ratio', NULL),
               if(n_words >= 50 AND 2 * ellipses > n_lines, 'ellipsis_line_ratio', NULL)
           ) AS failed_rules
    FROM counts
)
