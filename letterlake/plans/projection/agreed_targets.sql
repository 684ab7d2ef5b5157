SELECT ano, meta::DOUBLE AS meta
FROM (VALUES (2024, 59.9), (2025, 64), (2026, 67), (2027, 71), (2028, 74), (2029, 77), (2030, 80)) AS targets(ano, meta)
