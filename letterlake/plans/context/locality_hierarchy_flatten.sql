WITH located AS (
    SELECT *, coalesce(microrregiao.mesorregiao.uf, regiao_imediata.regiao_intermediaria.uf) AS uf FROM localidades
)
SELECT
    id AS id_municipio,
    nome AS nome_municipio,
    uf.sigla AS sigla_uf,
    uf.nome AS nome_uf,
    uf.regiao.nome AS regiao,
    located.microrregiao.mesorregiao.nome AS mesorregiao,
    located.microrregiao.nome AS microrregiao,
    regiao_imediata.regiao_intermediaria.nome AS regiao_intermediaria
FROM located
