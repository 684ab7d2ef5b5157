-- uses: base_correlations
SELECT
    variavel,
    abs(c.correlacao) AS correlacao,
    CASE
        WHEN variavel IN ('taxa_alvo', 'alfabetizado', 'atinge_meta_2025') THEN 'proibida'
        WHEN different <= 1 THEN 'constante'
        WHEN abs(c.correlacao) > 0.95 THEN 'suspeita'
        ELSE 'ok'
    END AS veredito
FROM (SELECT variavel, count(DISTINCT valor) AS different FROM base_numbers GROUP BY variavel)
JOIN base_correlations AS c ON variavel_a = variavel AND variavel_b = 'taxa_alvo'
