-- uses: judged_decisions
WITH own_best AS (
    SELECT agente, hit
    FROM judged_decisions
    GROUP BY agente, perfil, id_intervencao, hit
    QUALIFY row_number() OVER (PARTITION BY agente, perfil ORDER BY avg(recompensa) DESC, id_intervencao) = 1
)
SELECT
    agente,
    count(*) AS rodadas,
    sum(regret) AS regret_final,
    sum(recompensa) AS ganho_total_pp,
    avg(hit) AS taxa_acerto_final,
    count(DISTINCT perfil) AS perfis,
    (SELECT count(*) FROM own_best AS b WHERE b.agente = d.agente AND b.hit = 1) AS politica_correta,
    row_number() OVER (ORDER BY avg(regret), agente) = 1 AS escolhido
FROM judged_decisions AS d
GROUP BY agente
