WITH numbers AS (
    SELECT
        linha,
        if(isfinite(taxa_alfabetizacao), taxa_alfabetizacao, NULL) AS rate,
        if(isfinite(media_portugues), media_portugues, NULL) AS score
    FROM indicador_municipio
), bounded AS (
    SELECT
        *,
        (SELECT quantile_cont(rate, [0.01, 0.99]) FROM numbers) AS rates,
        (SELECT quantile_cont(score, [0.01, 0.99]) FROM numbers) AS scores
    FROM numbers
)
SELECT
    linha,
    CASE WHEN rate < rates[1] THEN rates[1] WHEN rate > rates[2] THEN rates[2] ELSE rate END AS taxa_alfabetizacao,
    CASE WHEN score < scores[1] THEN scores[1] WHEN score > scores[2] THEN scores[2] ELSE score END AS media_portugues
FROM bounded
