SELECT time_bucket(INTERVAL 1 MINUTE, received_at) AS minute_start, count(*) AS messages,
    coalesce(sum(strlen(payload)), 0)::BIGINT AS payload_bytes, count(*) FILTER (malformed) AS malformed,
    count(*) FILTER (valid) AS valid_messages, count(DISTINCT tower_id) AS towers,
    count(*) / 60 AS messages_per_second
FROM decoded_messages
GROUP BY minute_start
