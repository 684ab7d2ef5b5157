-- uses: locality_hierarchy_flatten, demography_outer_merge
SELECT
    id_municipio, nome_municipio, sigla_uf, regiao, regiao_intermediaria,
    populacao_2022, area_km2, densidade_hab_km2, taxa_alfabetizacao_15mais, pib_mil_reais,
    round_even(pib_mil_reais * 1000 / nullif(populacao_2022, 0) * 100, 0) / 100 AS pib_per_capita,
    ln(1 + if(populacao_2022 >= 0, populacao_2022, NULL)) AS log_populacao,
    ln(1 + if(pib_per_capita >= 0, pib_per_capita, NULL)) AS log_pib_per_capita,
    CASE
        WHEN populacao_2022 >= 500000 THEN 'Acima de 500 mil'
        WHEN populacao_2022 >= 100000 THEN '100-500 mil'
        WHEN populacao_2022 >= 50000 THEN '50-100 mil'
        WHEN populacao_2022 >= 20000 THEN '20-50 mil'
        WHEN populacao_2022 >= 10000 THEN '10-20 mil'
        WHEN populacao_2022 >= 5000 THEN '5-10 mil'
        WHEN populacao_2022 >= 0 THEN 'Ate 5 mil'
    END AS porte_municipio
FROM locality_hierarchy_flatten
LEFT JOIN demography_outer_merge USING (id_municipio)
LEFT JOIN (
    SELECT id_municipio, valor AS taxa_alfabetizacao_15mais
    FROM census_series_flatten
    WHERE variavel = 'alfabetizacao_15mais'
) USING (id_municipio)
LEFT JOIN (SELECT id_municipio, valor AS pib_mil_reais FROM census_series_flatten WHERE variavel = 'pib')
    USING (id_municipio)
