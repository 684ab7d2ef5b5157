-- uses: analytical_base_table
WITH changes AS (
    SELECT id_municipio, sigla_uf, round((taxa_alvo - taxa_alf_2023) * 100) AS own FROM analytical_base_table
), states AS (
    SELECT sigla_uf, sum(own) / count(*) AS shared FROM changes GROUP BY sigla_uf
)
SELECT
    id_municipio, sigla_uf, own / 100 AS delta_observado, shared / 100 AS delta_uf,
    round_even((own + shared) / 2, 0) / 100 AS delta_projetado
FROM changes
LEFT JOIN states USING (sigla_uf)
