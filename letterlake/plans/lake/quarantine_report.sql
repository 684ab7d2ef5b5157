-- uses: source_rows, validated_rows
SELECT
    entidade,
    count(s.linha) AS source_rows,
    count(s.linha) FILTER (s.ano IS NULL) AS no_year_rows,
    count(*) FILTER (_dq_passou) AS passed_rows,
    count(*) FILTER (NOT _dq_passou) AS quarantined_rows,
    count(*) FILTER (NOT _dq_chave_valida) AS bad_key_rows,
    count(*) FILTER (NOT _dq_taxa_valida) AS bad_rate_rows,
    count(*) FILTER (NOT _dq_ano_valido) AS bad_year_rows
FROM unnest(['indicador_municipio', 'indicador_uf', 'meta_municipio', 'meta_uf', 'meta_nacional']) AS names(entidade)
LEFT JOIN source_rows AS s USING (entidade)
LEFT JOIN validated_rows USING (entidade, linha)
GROUP BY entidade
