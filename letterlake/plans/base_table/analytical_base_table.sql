-- uses: target_labels, history_features, municipal_context
WITH wide AS (
    SELECT
        l.*, h.* EXCLUDE (id_municipio),
        nome_municipio, sigla_uf, regiao, regiao_intermediaria, populacao_2022, log_populacao, area_km2,
        densidade_hab_km2, taxa_alfabetizacao_15mais, pib_per_capita, log_pib_per_capita, porte_municipio
    FROM target_labels AS l
    JOIN history_features AS h USING (id_municipio)
    LEFT JOIN municipal_context USING (id_municipio)
), sizes AS (
    SELECT id_municipio, (rank() OVER upward + count(*) OVER upward) / 2 / count(*) OVER (PARTITION BY sigla_uf) AS size
    FROM wide
    WHERE sigla_uf IS NOT NULL AND populacao_2022 IS NOT NULL
    WINDOW upward AS (PARTITION BY sigla_uf ORDER BY populacao_2022)
)
SELECT
    wide.*,
    round_even((taxa_alf_2023 - meta_2024) * 100, 0) / 100 AS gap_2023_para_meta_2024,
    round_even((taxa_alf_2023 - meta_2025) * 100, 0) / 100 AS gap_2023_para_meta_2025,
    round_even((taxa_alf_2023 - taxa_estadual_2023) * 100, 0) / 100 AS dif_municipal_estadual_2023,
    round_even((taxa_alf_2023 - taxa_privada_2023) * 100, 0) / 100 AS dif_municipal_privada_2023,
    round_even((taxa_alf_2023 - taxa_alfabetizacao_15mais) * 100, 0) / 100 AS dif_crianca_adulto,
    round_even(size * 10000, 0) / 10000 AS porte_relativo_na_uf
FROM wide
LEFT JOIN sizes USING (id_municipio)
