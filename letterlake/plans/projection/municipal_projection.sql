-- uses: shrunken_change
WITH RECURSIVE steps AS (
    SELECT id_municipio, delta_projetado, 0 AS step, taxa_alvo AS rate
    FROM shrunken_change
    JOIN analytical_base_table USING (id_municipio)
    WHERE delta_projetado IS NOT NULL
    UNION ALL
    SELECT id_municipio, delta_projetado, step + 1, greatest(least(rate + delta_projetado * 0.85 ^ (step + 1), 100), 0)
    FROM steps
    WHERE step < 6
), paths AS (
    SELECT id_municipio, list(round_even(rate * 100, 0) / 100 ORDER BY step)[2:] AS path FROM steps GROUP BY id_municipio
)
SELECT
    id_municipio, delta_observado, delta_projetado,
    path[1] AS projecao_2025, path[2] AS projecao_2026, path[3] AS projecao_2027,
    path[4] AS projecao_2028, path[5] AS projecao_2029, path[6] AS projecao_2030,
    round_even((path[6] - meta_2030) * 100, 0) / 100 AS gap_2030,
    round_even((meta_2030 - taxa_alvo) / 6 * 100, 0) / 100 AS ritmo_necessario,
    if(path[1] >= meta_2025, 1, 0) AS atinge_meta_2025,
    if(path[6] >= meta_2030, 1, 0) AS atinge_meta_2030,
    CASE
        WHEN delta_observado < 0 THEN 'Em retrocesso'
        WHEN delta_projetado >= ritmo_necessario THEN 'No ritmo da meta'
        WHEN delta_projetado >= 0.6 * ritmo_necessario THEN 'Ritmo insuficiente'
        ELSE 'Ritmo critico'
    END AS classificacao_ritmo
FROM shrunken_change
JOIN analytical_base_table USING (id_municipio)
LEFT JOIN paths USING (id_municipio)
