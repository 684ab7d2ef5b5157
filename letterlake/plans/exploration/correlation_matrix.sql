-- uses: base_correlations, candidate_predictors
WITH shown AS (SELECT variavel FROM candidate_predictors WHERE is_predictor UNION ALL SELECT 'taxa_alvo')
SELECT * FROM base_correlations WHERE variavel_a IN (FROM shown) AND variavel_b IN (FROM shown)
