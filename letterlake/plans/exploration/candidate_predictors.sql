SELECT variavel, preference, preference <= 16 AS is_predictor
FROM unnest([
    'taxa_alf_2023', 'gap_2023_para_meta_2025', 'percentil_uf_2023', 'taxa_alfabetizacao_15mais', 'log_pib_per_capita',
    'log_populacao', 'participacao_2023', 'densidade_hab_km2', 'media_portugues_2023', 'taxa_estadual_2023',
    'dif_municipal_estadual_2023', 'dif_municipal_privada_2023', 'dif_crianca_adulto', 'ranking_uf_2023', 'area_km2',
    'porte_relativo_na_uf', 'taxa_privada_2023', 'meta_2024', 'meta_2025', 'meta_2030', 'inclinacao_meta_anual',
    'gap_2023_para_meta_2024'
]) WITH ORDINALITY AS candidates(variavel, preference)
