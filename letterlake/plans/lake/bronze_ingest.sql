-- uses: source_rows
SELECT entidade, linha, ano, taxa_alfabetizacao, md5(business_key) AS _record_hash
FROM source_rows
WHERE ano IS NOT NULL
