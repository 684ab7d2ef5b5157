-- uses: passed_results, passed_targets
SELECT
    r.* REPLACE ('municipal' AS rede),
    t.* EXCLUDE (linha, id_municipio, ano),
    round_even((taxa_alfabetizacao - meta_2025) * 100, 0) / 100 AS gap_meta_2025,
    if(taxa_alfabetizacao >= meta_2025, 'ATINGIU', 'NAO_ATINGIU') AS status_meta_2025
FROM passed_results AS r
LEFT JOIN passed_targets AS t ON r.id_municipio = t.id_municipio AND r.ano = t.ano
WHERE r.rede = '3'
