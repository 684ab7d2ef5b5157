-- uses: scored_risk_list
WITH bands AS (
    SELECT
        modelo,
        unnest(['Baixo', 'Moderado', 'Alto', 'Critico']) AS faixa_de_risco,
        unnest([1, 2, 3, 4]) AS ordem,
        count(*) AS total
    FROM scored_risk_list
    GROUP BY modelo
)
SELECT modelo, faixa_de_risco, ordem, count(id_municipio) AS municipios, 100 * municipios / total AS percentual
FROM bands
LEFT JOIN scored_risk_list USING (modelo, faixa_de_risco)
GROUP BY modelo, faixa_de_risco, ordem, total
