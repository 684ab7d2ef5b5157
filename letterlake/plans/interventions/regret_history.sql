-- uses: judged_decisions
SELECT
    agente,
    row_number() OVER so_far - 1 AS rodada,
    sum(regret) OVER so_far AS regret_acumulado,
    sum(recompensa) OVER so_far AS ganho_acumulado,
    avg(hit) OVER so_far AS taxa_acerto
FROM judged_decisions
WINDOW so_far AS (PARTITION BY agente ORDER BY decidido_em, id_decisao)
QUALIFY rodada % 25 = 0
