-- uses: series_trends
SELECT
    id_municipio, ano, len(rates)::INTEGER AS pontos, slope AS crescimento_anual,
    greatest(least(rate_in_2020 + slope * (ano - 2020), 100), 0) AS projecao_linear,
    greatest(least(rates[-1] + slope * 0.85 * (1 - 0.85 ^ (ano - greatest(last_year, 2024))) / 0.15, 100), 0)
        AS projecao_amortecida
FROM (SELECT *, unnest(range(2025, 2031))::INTEGER AS ano FROM series_trends WHERE id_municipio IS NOT NULL)
WHERE ano > last_year
