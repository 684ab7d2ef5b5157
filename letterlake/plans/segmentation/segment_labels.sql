-- uses: segment_profiles
WITH named AS (
    SELECT
        perfil, regiao_predominante,
        CASE
            WHEN round(taxa_alfabetizacao_2024, 2) >= 75 THEN 'Alto desempenho'
            WHEN round(taxa_alfabetizacao_2024, 2) >= 62 THEN 'Desempenho intermediario'
            WHEN round(taxa_alfabetizacao_2024, 2) >= 48 THEN 'Risco moderado'
            ELSE 'Risco critico'
        END || ' - ' || CASE
            WHEN round(populacao_mediana, 2) >= 100000 THEN 'centros urbanos'
            WHEN round(pib_per_capita, 2) >= 40000 THEN 'economia forte'
            WHEN round(pib_per_capita, 2) <= 20000 THEN 'baixa renda'
            WHEN round(populacao_mediana, 2) <= 6000 THEN 'municipios muito pequenos'
            ELSE 'interior'
        END AS plain
    FROM segment_profiles
), placed AS (
    SELECT
        perfil,
        concat(plain, if(count(*) OVER (PARTITION BY plain) > 1, ' (' || regiao_predominante || ')', NULL)) AS regional
    FROM named
)
SELECT perfil, concat(regional, ' ' || nullif(row_number() OVER (PARTITION BY regional ORDER BY perfil), 1)) AS rotulo
FROM placed
