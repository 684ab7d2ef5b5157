-- uses: base_numbers
SELECT variavel, floor(valor / width)::BIGINT AS celula_x, floor(taxa_alvo / 5)::BIGINT AS celula_y, count(*) AS municipios
FROM (VALUES ('taxa_alf_2023', 5), ('taxa_alfabetizacao_15mais', 1), ('log_pib_per_capita', 0.25)) AS w(variavel, width)
JOIN base_numbers USING (variavel)
JOIN analytical_base_table USING (id_municipio)
WHERE valor IS NOT NULL
GROUP BY ALL
