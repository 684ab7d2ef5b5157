-- uses: smoothed_series
SELECT
    id_municipio, if(alpha IS NULL, 'linear', 'holt') AS metodo, alpha, beta,
    greatest(least(coalesce(height + trend * (2030 - last_year), rate_in_2020 + slope * 10), 100), 0) AS projecao_2030
FROM series_trends
LEFT JOIN smoothed_series USING (id_municipio)
WHERE id_municipio IS NOT NULL
