-- uses: analytical_base_table, current_profiles
WITH members AS (
    SELECT id_municipio, perfil, regiao
    FROM analytical_base_table
    JOIN current_profiles USING (id_municipio)
    WHERE regiao IS NOT NULL
), grid AS (
    SELECT perfil, count(*) AS total, unnest((SELECT list(DISTINCT regiao) FROM members)) AS regiao
    FROM members
    GROUP BY perfil
)
SELECT perfil, regiao, count(id_municipio) AS municipios, 100 * municipios / total AS percentual
FROM grid
LEFT JOIN members USING (perfil, regiao)
GROUP BY perfil, regiao, total
