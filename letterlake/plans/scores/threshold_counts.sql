-- uses: judged_scores
SELECT
    modelo, passo, passo / 100 AS limiar,
    count(*) FILTER (p >= passo / 100 AND y = 1) AS vp,
    count(*) FILTER (p < passo / 100 AND y = 0) AS vn,
    count(*) FILTER (p >= passo / 100 AND y = 0) AS fp,
    count(*) FILTER (p < passo / 100 AND y = 1) AS fn,
    (3 * fp + fn)::DOUBLE AS custo_total
FROM (SELECT *, unnest(range(5, 96))::INTEGER AS passo FROM judged_scores)
GROUP BY modelo, passo
