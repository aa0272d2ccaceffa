SELECT message_id, tower_id, ts, signal_strength, connected_users::BIGINT AS connected_users,
    if(received_at >= TIMESTAMPTZ '2026-02-11 08:30:00+00', firmware, NULL) AS firmware,
    if(received_at >= TIMESTAMPTZ '2026-02-11 08:30:00+00', backhaul_mbps, NULL) AS backhaul_mbps
FROM valid_messages
WHERE tower_id IS NOT NULL
