SELECT
    linha, ano, id_municipio, serie, rede, taxa_alfabetizacao, media_portugues,
    count(*) OVER same_key AS copies,
    count(DISTINCT nullif(taxa_alfabetizacao, 'NaN')) OVER same_key AS distinct_rates
FROM indicador_municipio
WINDOW same_key AS (PARTITION BY ano, id_municipio, serie, rede)
QUALIFY linha = min(linha) OVER same_key
