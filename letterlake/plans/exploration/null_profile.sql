-- uses: analytical_base_table
SELECT coluna, count(*) FILTER (missing) AS nulos, 100 * nulos / count(*) AS percentual
FROM (SELECT COLUMNS(*) IS NULL FROM analytical_base_table)
UNPIVOT (missing FOR coluna IN (COLUMNS(*)))
GROUP BY coluna
HAVING nulos > 0
