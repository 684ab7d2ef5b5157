-- uses: usable_decisions
WITH grid AS (
    SELECT perfil, unnest((SELECT list(id_intervencao) FROM intervencoes)) AS id_intervencao
    FROM (SELECT DISTINCT perfil FROM usable_decisions)
)
SELECT
    perfil, id_intervencao,
    count(recompensa) AS n,
    coalesce(avg(recompensa), 0) AS media,
    coalesce(sum(recompensa * recompensa), 0) AS soma_quadrados,
    coalesce(stddev_pop(recompensa), 0) AS desvio
FROM grid
LEFT JOIN usable_decisions USING (perfil, id_intervencao)
GROUP BY perfil, id_intervencao
