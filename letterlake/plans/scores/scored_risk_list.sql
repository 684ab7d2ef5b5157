-- uses: best_threshold
WITH latest AS (
    SELECT modelo, id_municipio, probabilidade AS p, round_even((1 - p) * 10000, 0) / 10000 AS risco
    FROM escores
    WHERE modelo IS NOT NULL AND id_municipio IS NOT NULL AND probabilidade BETWEEN 0 AND 1
    QUALIFY row_number() OVER (PARTITION BY modelo, id_municipio ORDER BY pontuado_em DESC, id_escore DESC) = 1
)
SELECT
    modelo, id_municipio,
    row_number() OVER (PARTITION BY modelo ORDER BY risco DESC, id_municipio) AS posicao,
    round_even(p * 10000, 0) / 10000 AS probabilidade_alfabetizar,
    risco,
    if(p >= coalesce(limiar, 0.5), 'Dentro do patamar', 'Risco educacional') AS classificacao,
    CASE
        WHEN risco <= 0.25 THEN 'Baixo' WHEN risco <= 0.5 THEN 'Moderado' WHEN risco <= 0.75 THEN 'Alto' ELSE 'Critico'
    END AS faixa_de_risco
FROM latest
LEFT JOIN best_threshold USING (modelo)
