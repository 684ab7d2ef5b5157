-- uses: base_correlations, candidate_predictors
WITH RECURSIVE rivals AS (
    SELECT
        own.preference, own.variavel,
        bool_or(variavel_a = variavel_b AND correlacao IS NULL) AS is_constant,
        list({'name': variavel_b, 'r': abs(correlacao)} ORDER BY other.preference) AS others
    FROM base_correlations
    JOIN candidate_predictors AS own ON own.variavel = variavel_a
    JOIN candidate_predictors AS other ON other.variavel = variavel_b
    GROUP BY own.preference, own.variavel
), walk(step, kept, twin) AS (
    SELECT 0::BIGINT, []::VARCHAR[], NULL::STRUCT(name VARCHAR, r DOUBLE)
    UNION ALL
    SELECT preference, if(is_constant OR found IS NOT NULL, kept, list_append(kept, variavel)), found
    FROM (
        SELECT *, list_filter(others, lambda o: o.r >= 0.95 AND list_contains(kept, o.name))[1] AS found
        FROM walk
        JOIN rivals ON preference = step + 1
    )
)
SELECT
    variavel,
    CASE WHEN is_constant THEN 'constante' WHEN twin IS NOT NULL THEN 'redundante' ELSE 'mantida' END AS motivo,
    twin.name AS par,
    twin.r AS correlacao
FROM walk
JOIN rivals ON preference = step
