-- uses: source_rows
WITH numbers AS (
    SELECT
        entidade, linha, ano, id_municipio, sigla_uf, serie, rede, nivel_alfabetizacao, business_key,
        entidade LIKE 'indicador%' AS is_result,
        nullif(taxa_alfabetizacao, 'NaN') AS rate,
        round_even(nullif(media_portugues, 'NaN') * 100, 0) / 100 AS media_portugues,
        round_even(nullif(meta_alfabetizacao_2024, 'NaN') * 100, 0) / 100 AS meta_2024,
        round_even(nullif(meta_alfabetizacao_2025, 'NaN') * 100, 0) / 100 AS meta_2025,
        round_even(nullif(meta_alfabetizacao_2030, 'NaN') * 100, 0) / 100 AS meta_2030,
        nullif(percentual_participacao, 'NaN') AS percentual_participacao
    FROM source_rows
    WHERE ano IS NOT NULL
)
SELECT
    *,
    if(is_result, round_even(rate * 100, 0) / 100, rate) AS taxa_alfabetizacao,
    CASE
        WHEN NOT is_result THEN NULL
        WHEN rede = '0' THEN 'total'
        WHEN rede = '2' THEN 'estadual'
        WHEN rede = '3' THEN 'municipal'
        WHEN rede = '5' THEN 'privada'
        ELSE rede
    END AS rede_desc,
    CASE entidade
        WHEN 'indicador_municipio' THEN (length(id_municipio) = 7) IS TRUE
        WHEN 'indicador_uf' THEN (length(sigla_uf) = 2) IS TRUE
        WHEN 'meta_municipio' THEN id_municipio IS NOT NULL
        WHEN 'meta_uf' THEN sigla_uf IS NOT NULL
        ELSE TRUE
    END AS _dq_chave_valida,
    if(is_result, (taxa_alfabetizacao BETWEEN 0 AND 100) IS TRUE, NULL) AS _dq_taxa_valida,
    ano BETWEEN 2020 AND 2030 AS _dq_ano_valido,
    _dq_chave_valida AND _dq_ano_valido AND _dq_taxa_valida IS NOT FALSE AS _dq_passou
FROM numbers
