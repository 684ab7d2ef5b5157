-- uses: analytical_base_table
SELECT id_municipio, variavel, valor::DOUBLE AS valor
FROM (
    SELECT * EXCLUDE (nivel_alfabetizacao_2023, nome_municipio, sigla_uf, regiao, regiao_intermediaria, porte_municipio)
    FROM analytical_base_table
)
UNPIVOT INCLUDE NULLS (valor FOR variavel IN (COLUMNS(* EXCLUDE (id_municipio))))
