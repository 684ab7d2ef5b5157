WITH numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS page, doc_id, source, text, count(*) OVER (PARTITION BY source) AS site_pages
    FROM documents
), lines AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS trimmed
    FROM (
        SELECT page, source, site_pages, unnest(string_split(text, chr(10))) AS line,
               generate_subscripts(string_split(text, chr(10)), 1) AS place
        FROM numbered
    )
), marked AS (
    SELECT *, trimmed <> '' AND holders >= 5 AND holders / site_pages > 0.01::DOUBLE AS boilerplate
    FROM (SELECT *, count(DISTINCT page) OVER (PARTITION BY source, trimmed) AS holders FROM lines)
), cleaned AS (
    SELECT page, coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT boilerplate), '') AS remaining,
           count(*) FILTER (boilerplate) AS removed
    FROM marked
    GROUP BY page
)
SELECT doc_id, source, remaining AS text, coalesce(removed, 0) AS n_removed_lines
FROM numbered LEFT JOIN cleaned USING (page)
