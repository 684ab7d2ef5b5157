-- uses: validated_rows
SELECT
    entidade, linha, ano, rede_desc, taxa_alfabetizacao, media_portugues, meta_2025 AS meta_alfabetizacao_2025,
    _dq_chave_valida, _dq_taxa_valida, _dq_ano_valido, _dq_passou
FROM validated_rows
