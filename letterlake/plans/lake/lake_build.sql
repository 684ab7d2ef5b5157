-- uses: gold_indicator_vs_target, gold_state_evolution, gold_municipal_ranking, gold_national_comparison
SELECT camada, tabela, ano, count(*) AS stored_rows
FROM (
    SELECT 'bronze' AS camada, entidade AS tabela, ano FROM validated_rows
    UNION ALL SELECT if(_dq_passou, 'silver_pass', 'silver_quarantine'), entidade, ano FROM validated_rows
    UNION ALL SELECT 'gold', 'gold_indicator_vs_target', ano FROM gold_indicator_vs_target
    UNION ALL SELECT 'gold', 'gold_state_evolution', ano FROM gold_state_evolution
    UNION ALL SELECT 'gold', 'gold_municipal_ranking', ano FROM gold_municipal_ranking
    UNION ALL SELECT 'gold', 'gold_national_comparison', ano FROM gold_national_comparison
)
GROUP BY camada, tabela, ano
