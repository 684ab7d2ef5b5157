WITH lines AS (
    SELECT nome_arquivo, unnest(regexp_split_to_array(conteudo, '\r?\n')[2:]) AS line FROM remessas
), fields AS (
    SELECT nome_arquivo, [
        nullif(if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field), '')
        FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
    ] AS f
    FROM lines
), typed AS (
    SELECT
        if(f[1] SIMILAR TO ' *[+-]?[0-9]+ *', try_cast(f[1] AS INTEGER), NULL) AS ano,
        f[2] AS id_municipio,
        if(f[3] SIMILAR TO ' *[+-]?[0-9]+ *', try_cast(f[3] AS INTEGER), NULL) AS serie,
        f[4] AS rede,
        if(f[5] SIMILAR TO '[-+0-9.eE ]+', try_cast(f[5] AS DOUBLE), NULL) AS taxa_alfabetizacao,
        if(f[6] SIMILAR TO '[-+0-9.eE ]+', try_cast(f[6] AS DOUBLE), NULL) AS media_portugues,
        nome_arquivo
    FROM fields
)
SELECT
    * EXCLUDE (nome_arquivo),
    md5(concat(ano, '|', id_municipio, '|', serie, '|', rede)) AS _record_hash,
    nome_arquivo AS _source_file
FROM typed
WHERE ano IS NOT NULL
