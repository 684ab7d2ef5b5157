-- uses: usable_decisions
SELECT agente, perfil, id_intervencao, count(*) AS n, avg(recompensa) AS media, stddev_pop(recompensa) AS desvio
FROM usable_decisions
GROUP BY agente, perfil, id_intervencao
