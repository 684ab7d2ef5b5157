-- uses: analytical_base_table
SELECT
    count(*) AS municipios,
    nullif(corr(taxa_alvo, taxa_alf_2023), 'NaN') AS correlacao,
    avg(taxa_alvo - taxa_alf_2023) AS variacao_media,
    stddev_samp(taxa_alvo - taxa_alf_2023) AS variacao_desvio,
    avg(if(taxa_alvo < taxa_alf_2023, 1, 0)) AS perc_pioraram
FROM analytical_base_table
