-- uses: judged_scores
WITH ranked AS (
    SELECT
        *,
        (rank() OVER upward + count(*) OVER upward) / 2 AS average_rank,
        avg(y) OVER (PARTITION BY modelo ORDER BY p DESC) AS precision_here
    FROM judged_scores
    WINDOW upward AS (PARTITION BY modelo ORDER BY p)
)
SELECT
    modelo,
    count(*) FILTER (p >= 0.5 AND y = 1) AS vp,
    count(*) FILTER (p < 0.5 AND y = 0) AS vn,
    count(*) FILTER (p >= 0.5 AND y = 0) AS fp,
    count(*) FILTER (p < 0.5 AND y = 1) AS fn,
    (vp + vn) / count(*) AS acuracia,
    vp / greatest(vp + fp, 1) AS precisao,
    vp / greatest(vp + fn, 1) AS recall,
    2 * vp / greatest(2 * vp + fp + fn, 1) AS f1,
    vn / greatest(vn + fp, 1) AS recall_risco,
    (avg(average_rank) FILTER (y = 1) - (sum(y) + 1) / 2) / nullif(vn + fp, 0) AS roc_auc,
    avg(precision_here) FILTER (y = 1) AS pr_auc,
    avg((p - y) ^ 2) AS brier
FROM ranked
GROUP BY modelo
