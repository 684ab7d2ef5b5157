-- uses: base_numbers
SELECT
    a.variavel AS variavel_a,
    b.variavel AS variavel_b,
    count(a.valor + b.valor) AS n,
    CASE
        WHEN min(a.valor + 0 * b.valor) < max(a.valor + 0 * b.valor)
            AND min(b.valor + 0 * a.valor) < max(b.valor + 0 * a.valor)
        THEN corr(a.valor, b.valor)
    END AS correlacao
FROM base_numbers AS a
JOIN base_numbers AS b USING (id_municipio)
GROUP BY a.variavel, b.variavel
