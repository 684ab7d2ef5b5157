-- uses: smoothed_series
WITH future AS (
    SELECT
        *,
        ano - greatest(last_year, 2024) AS step,
        least(rates[-1] + slope * 0.85, 100) AS after_first_step,
        greatest(least(rate_in_2020 + slope * (ano - 2020), 100), 0) AS line
    FROM series_trends AS t
    LEFT JOIN smoothed_series AS s ON s.id_municipio IS NOT DISTINCT FROM t.id_municipio
    JOIN agreed_targets ON ano > greatest(last_year, 2024)
    WHERE t.id_municipio IS NULL
)
SELECT
    ano,
    greatest(least(after_first_step + slope * (0.85 ^ 2 - 0.85 ^ (step + 1)) / 0.15, 100), 0) AS projecao_amortecida,
    if(alpha IS NULL, line, greatest(least(height + trend * (ano - last_year), 100), 0)) AS projecao_holt,
    line AS projecao_linear,
    meta,
    projecao_amortecida - meta AS gap_amortecida_vs_meta,
    line - meta AS gap_linear_vs_meta,
    slope AS crescimento_anual
FROM future
