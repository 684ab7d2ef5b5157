-- uses: arm_statistics
WITH arms AS (SELECT *, (sum(n) OVER (PARTITION BY perfil))::BIGINT AS total FROM arm_statistics)
SELECT
    perfil, total, id_intervencao, n = 0 AS nao_testada, media + desvio * sqrt(2 * ln(total) / nullif(n, 0)) AS indice
FROM arms
QUALIFY row_number() OVER (PARTITION BY perfil ORDER BY indice DESC NULLS FIRST, id_intervencao) = 1
