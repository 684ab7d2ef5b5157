-- uses: agreed_targets
WITH observed AS (
    SELECT ano, arg_min(taxa_alfabetizacao, linha) AS taxa_observada
    FROM meta_nacional
    WHERE ano BETWEEN 2020 AND 2030 AND isfinite(taxa_alfabetizacao)
    GROUP BY ano
)
SELECT
    ano, taxa_observada, meta,
    round_even((taxa_observada - lag(taxa_observada) OVER (ORDER BY ano)) * 100, 0) / 100 AS variacao_anual,
    (taxa_observada >= meta) IS TRUE AS acima_da_meta
FROM observed
LEFT JOIN agreed_targets USING (ano)
