-- uses: municipal_projection
SELECT
    id_municipio,
    row_number() OVER (ORDER BY populacao_2022 DESC NULLS LAST, id_municipio)::INTEGER AS posicao,
    nome_municipio, sigla_uf, populacao_2022, taxa_alf_2023, taxa_alvo, projecao_2030, meta_2030, classificacao_ritmo
FROM municipal_projection
JOIN analytical_base_table USING (id_municipio)
WHERE classificacao_ritmo IN ('Ritmo critico', 'Em retrocesso')
QUALIFY posicao <= 20
