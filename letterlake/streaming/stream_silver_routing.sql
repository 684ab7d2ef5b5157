-- uses: validated_rows
SELECT
    linha, ano, id_municipio, md5(business_key) AS _record_hash, rede_desc, taxa_alfabetizacao,
    if(_dq_passou, 'pass', 'quarantine') AS destino
FROM validated_rows
WHERE entidade = 'indicador_municipio'
