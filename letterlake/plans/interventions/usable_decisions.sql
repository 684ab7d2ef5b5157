SELECT DISTINCT *
FROM decisoes
WHERE perfil IS NOT NULL AND isfinite(recompensa) AND id_intervencao IN (SELECT id_intervencao FROM intervencoes)
