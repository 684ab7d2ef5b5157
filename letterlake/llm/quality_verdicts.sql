WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id, coalesce(text, '') AS whole,
           regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(whole, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), placed AS (
    SELECT doc, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT doc, n, place, word = lag(word) OVER reading AS stutters,
           string_agg(word, ' ') OVER (reading ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING) AS eight
    FROM placed
    WINDOW reading AS (PARTITION BY doc ORDER BY place)
), repeats AS (
    SELECT doc, count(DISTINCT covered) AS repeated
    FROM (
        SELECT doc, unnest(range(place, place + 8)) AS covered
        FROM (SELECT * FROM windows WHERE place + 7 <= n QUALIFY count(*) OVER (PARTITION BY doc, eight) > 1)
    )
    GROUP BY doc
), counts AS (
    SELECT doc_id, len(words) AS n_words, length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(repeated, 0) AS n_repeat_words,
           len(regexp_extract_all(whole, '[\p{L}\p{M}]')) AS letters,
           len(regexp_extract_all(whole, '\p{Lu}')) AS capitals,
           len(list_filter(regexp_extract_all(lower(whole), '\p{L}+'), lambda word: list_contains(string_split(
               'a an and are as at be by for from have in is it not of on or that the this to was with '
               || 'auf das dem den der des die ein eine für im ist mit nicht sich und von zu '
               || 'au avec dans de du en est et la le les par pour que qui sur un une '
               || 'al con del el es las lo los no para por se su una y', ' '), word))) AS stop_words,
           (SELECT count(*) FROM windows WHERE windows.doc = texts.doc AND stutters) AS stutter_words,
           len(list_filter(lines, lambda line: regexp_matches(line, '^\s*[-*•‣◦▪]\s'))) AS bullets,
           len(list_filter(lines, lambda line: regexp_matches(line, '(\.\.\.|…)\s*$'))) AS ellipses,
           greatest(len(words), 1) AS per_word, greatest(len(lines), 1) AS per_line
    FROM texts LEFT JOIN repeats USING (doc)
), judged AS (
    SELECT *, concat_ws(',',
        CASE WHEN n_words < 20 THEN 'n_words' END,
        CASE WHEN 100 * n_repeat_words > 30 * per_word THEN 'repeat_ratio' END,
        CASE WHEN word_chars NOT BETWEEN 3 * per_word AND 10 * per_word THEN 'mean_word_length' END,
        CASE WHEN 100 * n_symbols > 10 * per_word THEN 'symbol_ratio' END,
        CASE WHEN 100 * letters < 60 * greatest(word_chars, 1) THEN 'letter_ratio' END,
        CASE WHEN 100 * capitals > 30 * letters THEN 'capital_ratio' END,
        CASE WHEN 100 * stop_words < 4 * per_word THEN 'stop_word_ratio' END,
        CASE WHEN 100 * stutter_words > 20 * per_word THEN 'stutter_ratio' END,
        CASE WHEN 100 * n_dup_lines > 40 * per_line THEN 'dup_line_ratio' END,
        CASE WHEN 100 * bullets > 90 * per_line THEN 'bullet_line_ratio' END,
        CASE WHEN 100 * ellipses > 30 * per_line THEN 'ellipsis_line_ratio' END,
        CASE WHEN n_words < 3 * per_line THEN 'words_per_line' END) AS failed_rules
    FROM counts
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed, failed_rules = '' AS kept, failed_rules
FROM judged
