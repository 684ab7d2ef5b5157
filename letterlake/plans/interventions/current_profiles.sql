SELECT id_municipio, perfil
FROM decisoes
WHERE id_municipio IS NOT NULL AND perfil IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id_municipio ORDER BY decidido_em DESC, id_decisao DESC) = 1
