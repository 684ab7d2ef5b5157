SELECT modelo, probabilidade AS p, taxa_observada, if(taxa_observada >= 60, 1, 0) AS y
FROM escores
WHERE modelo IS NOT NULL AND probabilidade BETWEEN 0 AND 1 AND taxa_observada BETWEEN 0 AND 100
