-- uses: municipal_context
WITH points AS (
    SELECT
        id_municipio,
        (densidade_hab_km2 - avg(densidade_hab_km2) OVER ())
            / coalesce(nullif(stddev_pop(densidade_hab_km2) OVER (), 0), 1) AS x,
        (pib_per_capita - avg(pib_per_capita) OVER ()) / coalesce(nullif(stddev_pop(pib_per_capita) OVER (), 0), 1) AS y
    FROM municipal_context
    WHERE densidade_hab_km2 IS NOT NULL AND pib_per_capita IS NOT NULL
), cores AS (
    SELECT a.*, if(count(*) >= 15, 1, 0) AS nucleo
    FROM points AS a
    JOIN points AS b ON sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)) <= 0.8
    GROUP BY ALL
)
SELECT a.*, 1 - max(b.nucleo) AS outlier
FROM cores AS a
JOIN cores AS b ON sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)) <= 0.8
GROUP BY ALL
