-- uses: municipal_projection
SELECT
    classificacao_ritmo, ordem, count(id_municipio) AS municipios,
    100 * municipios / nullif(sum(municipios) OVER (), 0) AS percentual
FROM (VALUES ('No ritmo da meta', 1), ('Ritmo insuficiente', 2), ('Ritmo critico', 3), ('Em retrocesso', 4))
    AS classes(classificacao_ritmo, ordem)
LEFT JOIN municipal_projection USING (classificacao_ritmo)
GROUP BY classificacao_ritmo, ordem
