-- uses: validated_rows
SELECT linha, id_municipio, ano, meta_2024, meta_2025, meta_2030, nivel_alfabetizacao, percentual_participacao
FROM validated_rows
WHERE entidade = 'meta_municipio' AND _dq_passou
