SELECT linha, lote, ano, id_municipio, serie, rede, taxa_alfabetizacao
FROM indicador_municipio
WHERE ano IS NOT NULL
QUALIFY lote = max(lote) OVER (PARTITION BY ano)
