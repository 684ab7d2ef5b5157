-- uses: judged_scores
WITH ranked AS (
    SELECT
        *,
        rank() OVER by_score + count(*) OVER by_score AS score_rank,
        rank() OVER by_rate + count(*) OVER by_rate AS rate_rank
    FROM judged_scores
    WINDOW by_score AS (PARTITION BY modelo ORDER BY p), by_rate AS (PARTITION BY modelo ORDER BY taxa_observada)
)
SELECT
    modelo, count(*) AS n,
    nullif(corr(p, taxa_observada), 'NaN') AS correlacao_pearson,
    nullif(corr(score_rank, rate_rank), 'NaN') AS correlacao_spearman
FROM ranked
GROUP BY modelo
