-- uses: intervention_policy, ucb_next_arm
SELECT perfil, p.decisoes, p.id_intervencao, ganho_esperado_pp, u.id_intervencao AS proxima_intervencao
FROM intervention_policy AS p
JOIN ucb_next_arm AS u USING (perfil)
