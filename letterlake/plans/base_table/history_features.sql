-- uses: gold_municipal_ranking, passed_targets
WITH first_result AS (
    SELECT * FROM gold_municipal_ranking WHERE ano = 2023 QUALIFY linha = min(linha) OVER (PARTITION BY id_municipio)
), first_target AS (
    SELECT * FROM passed_targets WHERE ano = 2023 QUALIFY linha = min(linha) OVER (PARTITION BY id_municipio)
), other_networks AS (
    SELECT
        id_municipio,
        avg(taxa_alfabetizacao) FILTER (rede = '2') AS taxa_estadual_2023,
        avg(taxa_alfabetizacao) FILTER (rede = '5') AS taxa_privada_2023
    FROM passed_results
    WHERE ano = 2023
    GROUP BY id_municipio
)
SELECT
    id_municipio,
    taxa_alfabetizacao AS taxa_alf_2023,
    media_portugues AS media_portugues_2023,
    nivel_alfabetizacao AS nivel_alfabetizacao_2023,
    percentual_participacao AS participacao_2023,
    ranking_uf AS ranking_uf_2023,
    municipios_na_uf AS municipios_na_uf_2023,
    percentil_uf AS percentil_uf_2023,
    taxa_estadual_2023,
    taxa_privada_2023
FROM first_result
LEFT JOIN first_target USING (id_municipio)
LEFT JOIN other_networks USING (id_municipio)
