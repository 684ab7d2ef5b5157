-- uses: analytical_base_table
WITH span AS (
    SELECT
        min(taxa_alvo) - if(min(taxa_alvo) = max(taxa_alvo), 0.5, 0) AS low,
        max(taxa_alvo) + if(min(taxa_alvo) = max(taxa_alvo), 0.5, 0) AS high,
        unnest(range(40))::INTEGER AS faixa
    FROM analytical_base_table
    HAVING count(*) > 0
), bins AS (
    SELECT
        faixa,
        low + faixa * ((high - low) / 40) AS limite_inferior,
        if(faixa = 39, high, low + (faixa + 1) * ((high - low) / 40)) AS limite_superior
    FROM span
)
SELECT bins.*, count(taxa_alvo) AS municipios, count(*) FILTER (alfabetizado = 1) AS alfabetizados
FROM bins
LEFT JOIN analytical_base_table ON taxa_alvo >= limite_inferior AND (taxa_alvo < limite_superior OR faixa = 39)
GROUP BY ALL
