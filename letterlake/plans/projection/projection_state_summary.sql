-- uses: municipal_projection
SELECT
    regiao, sigla_uf,
    row_number() OVER (ORDER BY avg(atinge_meta_2030), sigla_uf, regiao)::INTEGER AS posicao,
    count(*) AS municipios,
    avg(taxa_alvo) AS taxa_2024,
    avg(projecao_2030) AS projecao_2030,
    avg(meta_2030) AS meta_2030,
    avg(atinge_meta_2030) AS perc_atinge_2030,
    avg(if(classificacao_ritmo = 'Em retrocesso', 1, 0)) AS perc_em_retrocesso
FROM municipal_projection
JOIN analytical_base_table USING (id_municipio)
WHERE regiao IS NOT NULL AND sigla_uf IS NOT NULL
GROUP BY regiao, sigla_uf
