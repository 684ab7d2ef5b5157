-- uses: budget_allocation, target_labels
SELECT
    atendido,
    count(id_municipio) AS municipios,
    coalesce(sum(custo_relativo), 0) AS custo_total,
    coalesce(sum(ganho_esperado_pp), 0) AS ganho_esperado_total_pp,
    avg(probabilidade_alfabetizar) AS probabilidade_media,
    avg(taxa_alvo) AS taxa_media
FROM (VALUES (1), (0)) AS kinds(atendido)
LEFT JOIN budget_allocation USING (atendido)
LEFT JOIN target_labels USING (id_municipio)
GROUP BY atendido
