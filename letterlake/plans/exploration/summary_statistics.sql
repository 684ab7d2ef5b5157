-- uses: base_numbers
SELECT
    coluna, count(valor) AS n, avg(valor) AS media, stddev_samp(valor) AS desvio, min(valor) AS minimo,
    quantile_cont(valor, 0.25) AS q25, quantile_cont(valor, 0.5) AS q50, quantile_cont(valor, 0.75) AS q75,
    max(valor) AS maximo
FROM unnest(['taxa_alvo', 'pib_per_capita', 'populacao_2022', 'densidade_hab_km2', 'taxa_alfabetizacao_15mais'])
    AS names(coluna)
LEFT JOIN base_numbers ON variavel = coluna
GROUP BY coluna
