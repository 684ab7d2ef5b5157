-- uses: judged_scores
WITH places AS (
    SELECT modelo, list(p ORDER BY p) AS ps, unnest(range(11)) * (count(*) - 1) AS tenths
    FROM judged_scores
    GROUP BY modelo
), edges AS (
    SELECT DISTINCT
        modelo,
        ps[tenths // 10 + 1] + coalesce((ps[tenths // 10 + 2] - ps[tenths // 10 + 1]) * (tenths % 10 / 10), 0) AS edge
    FROM places
), bins AS (
    SELECT
        modelo,
        row_number() OVER upward::INTEGER AS faixa,
        edge AS limite_inferior,
        coalesce(lead(edge) OVER upward, edge) AS limite_superior
    FROM edges
    WINDOW upward AS (PARTITION BY modelo ORDER BY edge)
)
SELECT
    bins.*, count(*) AS n, avg(p) AS prob_media_prevista, avg(y) AS frequencia_real, abs(avg(p) - avg(y)) AS erro_absoluto
FROM bins
JOIN judged_scores USING (modelo)
WHERE p <= limite_superior AND (p > limite_inferior OR faixa = 1)
GROUP BY ALL
