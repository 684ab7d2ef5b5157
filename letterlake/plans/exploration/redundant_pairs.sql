-- uses: base_correlations, candidate_predictors
SELECT variavel_a, variavel_b, abs(correlacao) AS correlacao
FROM base_correlations
WHERE variavel_a IN (SELECT variavel FROM candidate_predictors)
    AND variavel_b IN (SELECT variavel FROM candidate_predictors)
    AND variavel_a < variavel_b
    AND abs(correlacao) >= 0.95
