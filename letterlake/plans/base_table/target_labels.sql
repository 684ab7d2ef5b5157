-- uses: passed_results, passed_targets
WITH first_result AS (
    SELECT id_municipio, taxa_alfabetizacao AS taxa_alvo
    FROM passed_results
    WHERE ano = 2024 AND rede = '3'
    QUALIFY linha = min(linha) OVER (PARTITION BY id_municipio)
), first_target AS (
    SELECT * FROM passed_targets WHERE ano = 2024 QUALIFY linha = min(linha) OVER (PARTITION BY id_municipio)
)
SELECT
    id_municipio, taxa_alvo,
    if(taxa_alvo >= 60, 1, 0) AS alfabetizado,
    if(taxa_alvo >= meta_2025, 1, 0) AS atinge_meta_2025,
    meta_2024, meta_2025, meta_2030,
    round_even((meta_2030 - meta_2025) / 5 * 1000, 0) / 1000 AS inclinacao_meta_anual
FROM first_result
LEFT JOIN first_target USING (id_municipio)
