-- uses: current_profiles, intervention_policy, scored_risk_list
WITH candidates AS (
    SELECT
        id_municipio, perfil, id_intervencao, ganho_esperado_pp, custo_relativo, probabilidade_alfabetizar,
        round_even(ganho_esperado_pp * (1 - probabilidade_alfabetizar) / nullif(custo_relativo, 0) * 10000, 0) / 10000
            AS prioridade
    FROM current_profiles
    LEFT JOIN intervention_policy USING (perfil)
    LEFT JOIN (SELECT * FROM scored_risk_list WHERE modelo = 'linear') USING (id_municipio)
)
SELECT
    *,
    if(custo_relativo IS NULL, NULL, sum(custo_relativo) OVER queue) AS custo_acumulado,
    if(custo_acumulado <= 3000, 1, 0) AS atendido
FROM candidates
WINDOW queue AS (ORDER BY prioridade DESC NULLS LAST, id_municipio)
