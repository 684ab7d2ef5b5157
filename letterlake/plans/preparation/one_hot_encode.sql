WITH cells AS (
    SELECT linha, ano = 2023 AS is_fit, coluna, x
    FROM meta_municipio
    UNPIVOT INCLUDE NULLS (x FOR coluna IN (rede, nivel_alfabetizacao))
), modes AS (
    SELECT coluna, x AS fill
    FROM cells
    WHERE is_fit AND x IS NOT NULL
    GROUP BY coluna, x
    QUALIFY row_number() OVER (PARTITION BY coluna ORDER BY count(*) DESC, x) = 1
), filled AS (
    SELECT linha, is_fit, coluna, coalesce(x, fill) AS x FROM cells LEFT JOIN modes USING (coluna)
), seen AS (
    SELECT coluna, x, if(count(*) >= 10, x, NULL) AS own FROM filled WHERE is_fit AND x IS NOT NULL GROUP BY coluna, x
), indicators AS (
    SELECT
        coluna, x,
        coluna || '_' || coalesce(own, 'infrequent') AS variavel,
        (dense_rank() OVER (PARTITION BY coluna ORDER BY own NULLS LAST) - 1)::INTEGER AS posicao
    FROM seen
)
SELECT linha, coluna, variavel, posicao FROM filled LEFT JOIN indicators USING (coluna, x)
