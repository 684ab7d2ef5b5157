-- uses: intervention_policy
SELECT d.*, best.media - own.media AS regret, if(d.id_intervencao = p.id_intervencao, 1, 0) AS hit
FROM usable_decisions AS d
JOIN intervention_policy AS p ON p.perfil = d.perfil
JOIN arm_statistics AS own ON own.perfil = d.perfil AND own.id_intervencao = d.id_intervencao
JOIN arm_statistics AS best ON best.perfil = d.perfil AND best.id_intervencao = p.id_intervencao
