SELECT d.one AS tower_id,
    (row_number() OVER (PARTITION BY d.one ORDER BY d.distance_m, d.other))::INTEGER AS neighbour_no,
    d.other AS neighbour_id, t.radio AS neighbour_radio, d.distance_m
FROM tower_distances d
JOIN current_towers t ON t.tower_id = d.other
WHERE d.same_operator AND d.one <> d.other AND d.distance_m <= 2000
QUALIFY neighbour_no <= 3
