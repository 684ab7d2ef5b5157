-- uses: judged_scores
SELECT DISTINCT
    modelo,
    p AS limiar,
    count(*) FILTER (y = 1) OVER downward AS vp,
    count(*) FILTER (y = 0) OVER downward AS fp,
    vp / nullif(sum(y) OVER (PARTITION BY modelo), 0) AS recall,
    fp / nullif(sum(1 - y) OVER (PARTITION BY modelo), 0) AS taxa_falso_positivo,
    vp / (vp + fp) AS precisao
FROM judged_scores
WINDOW downward AS (PARTITION BY modelo ORDER BY p DESC)
