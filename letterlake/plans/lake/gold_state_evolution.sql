-- uses: validated_rows
SELECT
    sigla_uf, ano, serie,
    round_even(avg(taxa_alfabetizacao) * 100, 0) / 100 AS taxa_media,
    min(taxa_alfabetizacao) AS taxa_min,
    max(taxa_alfabetizacao) AS taxa_max,
    round_even(stddev_samp(taxa_alfabetizacao) * 100, 0) / 100 AS taxa_desvio,
    round_even(avg(media_portugues) * 100, 0) / 100 AS media_portugues_media
FROM validated_rows
WHERE entidade = 'indicador_uf' AND _dq_passou AND rede = '3' AND serie IS NOT NULL
GROUP BY sigla_uf, ano, serie
