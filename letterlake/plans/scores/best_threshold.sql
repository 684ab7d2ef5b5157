-- uses: threshold_counts
SELECT
    modelo, limiar, custo_total, fp, fn,
    vn / greatest(vn + fp, 1) AS recall_risco,
    max(custo_total) FILTER (passo = 50) OVER (PARTITION BY modelo) AS custo_padrao
FROM threshold_counts
QUALIFY row_number() OVER (PARTITION BY modelo ORDER BY custo_total, passo) = 1
