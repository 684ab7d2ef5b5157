WITH cells AS (
    SELECT linha, ano = 2023 AS is_fit, coluna, if(isfinite(x), x, NULL) AS x
    FROM meta_municipio
    UNPIVOT INCLUDE NULLS (
        x FOR coluna IN (taxa_alfabetizacao, meta_alfabetizacao_2025, meta_alfabetizacao_2030, percentual_participacao)
    )
), learned AS (
    SELECT coluna, median(x) AS fill, count(x) < count(*) AS has_gaps
    FROM cells
    WHERE is_fit
    GROUP BY coluna
    HAVING count(x) > 0
), features AS (
    SELECT linha, is_fit, coluna AS variavel, coalesce(x, fill) AS x FROM cells JOIN learned USING (coluna)
    UNION ALL
    SELECT linha, is_fit, 'missingindicator_' || coluna, if(x IS NULL, 1, 0)
    FROM cells
    JOIN learned USING (coluna)
    WHERE has_gaps
), scales AS (
    SELECT variavel, avg(x) AS mean, if(min(x) = max(x), 1, stddev_pop(x)) AS deviation
    FROM features
    WHERE is_fit
    GROUP BY variavel
)
SELECT linha, variavel, (x - mean) / deviation AS valor FROM features JOIN scales USING (variavel)
