-- uses: analytical_base_table
WITH boxes AS (
    SELECT
        regiao,
        row_number() OVER (ORDER BY quantile_cont(taxa_alvo, 0.5), regiao)::INTEGER AS posicao,
        count(*) AS municipios, avg(taxa_alvo) AS taxa_media, avg(alfabetizado) AS perc_alfabetizados,
        quantile_cont(taxa_alvo, 0.25) AS q25,
        quantile_cont(taxa_alvo, 0.5) AS mediana,
        quantile_cont(taxa_alvo, 0.75) AS q75
    FROM analytical_base_table
    WHERE regiao IS NOT NULL
    GROUP BY regiao
)
SELECT
    boxes.*,
    min(if(taxa_alvo BETWEEN q25 - 1.5 * (q75 - q25) AND q25, taxa_alvo, q25)) AS bigode_inferior,
    max(if(taxa_alvo BETWEEN q75 AND q75 + 1.5 * (q75 - q25), taxa_alvo, q75)) AS bigode_superior
FROM boxes
JOIN analytical_base_table USING (regiao)
GROUP BY ALL
