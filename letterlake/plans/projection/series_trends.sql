-- uses: passed_results, national_series
-- The country's series has no municipality code.
WITH points AS (
    SELECT id_municipio, ano, arg_min(taxa_alfabetizacao, linha) AS rate
    FROM passed_results
    WHERE rede = '3'
    GROUP BY id_municipio, ano
    UNION ALL
    SELECT NULL, ano, taxa_observada FROM national_series
)
SELECT
    id_municipio, list(rate ORDER BY ano) AS rates, max(ano) AS last_year,
    regr_slope(rate, ano) AS slope, regr_intercept(rate, ano - 2020) AS rate_in_2020
FROM points
GROUP BY id_municipio
HAVING count(*) >= 2
