-- uses: series_trends
WITH RECURSIVE states AS (
    SELECT
        id_municipio, rates, (pair // 9 + 1) / 10 AS alpha, (pair % 9 + 1) / 10 AS beta,
        1 AS seen, rates[1] AS height, rates[2] - rates[1] AS trend, 0::DOUBLE AS errors
    FROM (SELECT *, unnest(range(81)) AS pair FROM series_trends WHERE len(rates) >= 4)
    UNION ALL
    SELECT
        id_municipio, rates, alpha, beta, seen + 1,
        alpha * rates[seen + 1] + (1 - alpha) * (height + trend) AS new_height,
        beta * (new_height - height) + (1 - beta) * trend,
        errors + (rates[seen + 1] - height - trend) ^ 2
    FROM states
    WHERE seen < len(rates)
), tied AS (
    SELECT * FROM states WHERE seen = len(rates) QUALIFY errors <= min(errors) OVER (PARTITION BY id_municipio) + 1e-6
)
SELECT id_municipio, alpha, beta, height, trend
FROM tied
QUALIFY row_number() OVER (PARTITION BY id_municipio ORDER BY alpha, beta) = 1
