WITH moves AS (
    SELECT entity_id,
           new_state AS from_state,
           lead(new_state) OVER history AS to_state,
           date_diff('microsecond', created_at, lead(created_at) OVER history) / 3600e6 AS wait
    FROM (SELECT DISTINCT entity_id, new_state, created_at FROM state_transitions)
    WHERE new_state IS NOT NULL
    WINDOW history AS (PARTITION BY entity_id ORDER BY created_at, new_state)
)
SELECT from_state, to_state,
       count(*) AS moves,
       count(DISTINCT entity_id) AS entities,
       avg(wait) AS mean_hours,
       median(wait) AS median_hours,
       max(wait) AS max_hours
FROM moves
WHERE to_state IS NOT NULL
GROUP BY ALL
