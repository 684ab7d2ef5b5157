-- uses: arm_statistics
SELECT
    perfil,
    (sum(n) OVER (PARTITION BY perfil))::BIGINT AS decisoes,
    id_intervencao,
    nome AS intervencao_recomendada,
    round_even(media * 100, 0) / 100 AS ganho_esperado_pp,
    custo_relativo,
    round_even(ganho_esperado_pp / nullif(custo_relativo, 0) * 1000, 0) / 1000 AS ganho_por_unidade_de_custo
FROM arm_statistics
JOIN intervencoes USING (id_intervencao)
WHERE n > 0
QUALIFY row_number() OVER (PARTITION BY perfil ORDER BY media DESC, id_intervencao) = 1
