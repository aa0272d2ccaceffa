SELECT message_id, tower_id, ts, signal_strength, latency_ms, connected_users, NOT valid AS replayed
FROM decoded_messages
WHERE tower_id IS NOT NULL AND signal_strength BETWEEN -140 AND 0 AND latency_ms > 0 AND connected_users >= 0
