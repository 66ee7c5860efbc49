-- uses: payment_verdicts
WITH RECURSIVE edges AS (
    SELECT DISTINCT user_id, driver_id FROM payment_history WHERE user_id IS NOT NULL AND driver_id IS NOT NULL
),
arcs AS (
    SELECT 'rider' AS node_type, user_id AS node_id, 'driver' AS to_type, driver_id AS to_id FROM edges
    UNION ALL SELECT 'driver', driver_id, 'rider', user_id FROM edges
),
nodes AS (
    SELECT *, CASE WHEN is_seed THEN 1 / count(*) FILTER (is_seed) OVER () ELSE 0 END AS base
    FROM (
        SELECT node_type, node_id, count(*) AS degree,
            node_type = 'rider' AND node_id IN (
                SELECT user_id FROM payment_history JOIN payment_verdicts USING (payment_id)
                WHERE is_fraud AND user_id IS NOT NULL
            ) AS is_seed
        FROM arcs
        GROUP BY node_type, node_id
    )
),
scores AS (
    SELECT 0 AS step, node_type, node_id, is_seed, degree, base AS risk FROM nodes
    UNION ALL
    SELECT step + 1, target.node_type, target.node_id, target.is_seed, target.degree,
        0.15 * target.base + 0.85 * sum(risk / scores.degree)
    FROM scores
    JOIN arcs USING (node_type, node_id)
    JOIN nodes AS target ON target.node_type = to_type AND target.node_id = to_id
    WHERE step < 20
    GROUP BY step, target.node_type, target.node_id, target.is_seed, target.degree, target.base
)
SELECT node_type, node_id, is_seed, risk FROM scores WHERE step = 20
