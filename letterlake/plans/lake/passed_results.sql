-- uses: validated_rows
SELECT linha, id_municipio, ano, serie, rede, taxa_alfabetizacao, media_portugues
FROM validated_rows
WHERE entidade = 'indicador_municipio' AND _dq_passou
