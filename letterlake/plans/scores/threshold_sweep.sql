-- uses: threshold_counts
SELECT
    modelo, passo, limiar,
    vp / greatest(vp + fp, 1) AS precisao,
    vp / greatest(vp + fn, 1) AS recall,
    2 * vp / greatest(2 * vp + fp + fn, 1) AS f1,
    fp AS risco_nao_detectado,
    fn AS apoio_desnecessario,
    custo_total
FROM threshold_counts
