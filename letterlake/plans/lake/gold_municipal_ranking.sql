-- uses: passed_results
WITH ranked AS (
    SELECT
        linha, id_municipio, sigla_uf, ano, serie, taxa_alfabetizacao, media_portugues,
        if(sigla_uf IS NULL, NULL, rank() OVER (peers ORDER BY taxa_alfabetizacao DESC)) AS ranking_uf,
        if(sigla_uf IS NULL, NULL, count(*) OVER peers) AS municipios_na_uf
    FROM passed_results
    LEFT JOIN estados ON codigo_uf = id_municipio[1:2]
    WHERE rede = '3'
    WINDOW peers AS (PARTITION BY sigla_uf, ano)
)
SELECT *, round_even((1 - (ranking_uf - 1) / nullif(municipios_na_uf - 1, 0)) * 10000, 0) / 10000 AS percentil_uf
FROM ranked
