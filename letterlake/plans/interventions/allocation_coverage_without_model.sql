-- uses: current_profiles, intervention_policy, target_labels
WITH candidates AS (
    SELECT
        id_municipio, perfil, custo_relativo,
        round_even(ganho_esperado_pp * (1 - taxa_alvo / 100) / nullif(custo_relativo, 0) * 10000, 0) AS priority
    FROM current_profiles
    LEFT JOIN intervention_policy USING (perfil)
    LEFT JOIN target_labels USING (id_municipio)
), allocated AS (
    SELECT *, custo_relativo IS NOT NULL AND sum(custo_relativo) OVER queue <= 3000 AS served
    FROM candidates
    WINDOW queue AS (ORDER BY priority DESC NULLS LAST, id_municipio)
)
SELECT
    perfil,
    count(*) FILTER (served) AS atendidos,
    count(*) FILTER (NOT served) AS nao_atendidos,
    coalesce(sum(custo_relativo) FILTER (served), 0) AS custo_utilizado
FROM allocated
GROUP BY perfil
