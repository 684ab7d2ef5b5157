-- uses: analytical_base_table, current_profiles
WITH members AS (
    SELECT * FROM analytical_base_table JOIN current_profiles USING (id_municipio)
), main_regions AS (
    SELECT perfil, regiao AS main_region
    FROM members
    WHERE regiao IS NOT NULL
    GROUP BY perfil, regiao
    QUALIFY row_number() OVER (PARTITION BY perfil ORDER BY count(*) DESC, regiao) = 1
)
SELECT
    perfil,
    count(*) AS municipios,
    avg(taxa_alvo) AS taxa_alfabetizacao_2024,
    avg(taxa_alf_2023) AS taxa_alfabetizacao_2023,
    avg(taxa_alvo) - avg(taxa_alf_2023) AS variacao_23_24,
    avg(gap_2023_para_meta_2025) AS gap_para_meta_2025,
    avg(taxa_alfabetizacao_15mais) AS alfabetizacao_adulta,
    avg(alfabetizado) AS perc_alfabetizados,
    median(pib_per_capita) AS pib_per_capita,
    median(populacao_2022) AS populacao_mediana,
    any_value(main_region) AS regiao_predominante
FROM members
LEFT JOIN main_regions USING (perfil)
GROUP BY perfil
