-- uses: census_series_flatten
SELECT *
FROM (SELECT id_municipio, valor AS populacao_2022 FROM census_series_flatten WHERE variavel = 'populacao')
FULL JOIN (SELECT id_municipio, valor AS area_km2 FROM census_series_flatten WHERE variavel = 'area')
    USING (id_municipio)
FULL JOIN (SELECT id_municipio, valor AS densidade_hab_km2 FROM census_series_flatten WHERE variavel = 'densidade')
    USING (id_municipio)
