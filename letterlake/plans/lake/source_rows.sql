SELECT 'indicador_municipio' AS entidade, concat(ano, '|', id_municipio, '|', serie, '|', rede) AS business_key, *
FROM indicador_municipio
UNION ALL BY NAME
SELECT 'indicador_uf' AS entidade, concat(ano, '|', sigla_uf, '|', serie, '|', rede) AS business_key, * FROM indicador_uf
UNION ALL BY NAME
SELECT 'meta_municipio' AS entidade, concat(ano, '|', id_municipio, '|', rede) AS business_key, * FROM meta_municipio
UNION ALL BY NAME
SELECT 'meta_uf' AS entidade, concat(ano, '|', sigla_uf, '|', rede) AS business_key, * FROM meta_uf
UNION ALL BY NAME
SELECT 'meta_nacional' AS entidade, concat(ano, '|', rede) AS business_key, * FROM meta_nacional
