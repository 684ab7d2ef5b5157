-- uses: validated_rows
SELECT
    s.linha, s.ano, s.sigla_uf,
    round_even(s.taxa_alfabetizacao * 100, 0) / 100 AS taxa_uf,
    n.taxa_alfabetizacao AS taxa_nacional,
    n.meta_2025 AS meta_nacional_2025,
    n.meta_2030 AS meta_nacional_2030,
    s.meta_2025 AS meta_uf_2025,
    round_even((taxa_uf - n.meta_2025) * 100, 0) / 100 AS gap_meta_nacional,
    if(taxa_uf >= n.meta_2025, 'ATINGIU', 'NAO_ATINGIU') AS status_meta
FROM validated_rows AS s
LEFT JOIN validated_rows AS n ON n.entidade = 'meta_nacional' AND n._dq_passou AND n.ano = s.ano
WHERE s.entidade = 'meta_uf' AND s._dq_passou AND s.taxa_alfabetizacao IS NOT NULL
