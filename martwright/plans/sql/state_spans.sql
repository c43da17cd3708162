-- When each entity first and last entered each state, as local time text.
SELECT entity_id,
       new_state,
       strftime(min(created_at) + INTERVAL 330 MINUTE, '%Y-%m-%d %H:%M:%S') AS earliest,
       strftime(max(created_at) + INTERVAL 330 MINUTE, '%Y-%m-%d %H:%M:%S') AS latest
FROM state_transitions
GROUP BY entity_id, new_state
