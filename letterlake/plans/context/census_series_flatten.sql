WITH pages AS (
    SELECT id_resposta, variavel, json_extract(if(json_valid(corpo), corpo, NULL), '$[*].resultados[*].series[*]') AS items
    FROM agregados
), entries AS (
    SELECT id_resposta, variavel, unnest(items) AS entry, generate_subscripts(items, 1) AS place FROM pages
), fields AS (
    SELECT
        id_resposta, variavel, place,
        json_extract_string(entry, '$.localidade.id') AS id_municipio,
        json_keys(entry, '$.serie')[1] AS periodo,
        json_extract_string(entry, '$.serie.*')[1] AS number
    FROM entries
)
SELECT variavel, id_municipio, periodo, if(number SIMILAR TO '-?[0-9]+(\.[0-9]+)?', number, NULL)::DOUBLE AS valor
FROM fields
WHERE id_municipio IS NOT NULL AND periodo IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY variavel, id_municipio ORDER BY id_resposta, place) = 1
