SELECT tower_id, operator, radio, if(isfinite(lat), lat, NULL) AS lat, if(isfinite(lon), lon, NULL) AS lon, area,
    1 + coalesce(list_position(['GSM', 'UMTS', 'LTE'], radio), 0) AS radio_score,
    list_position(['Vodafone', 'e&', 'Orange', 'WE'], operator) AS operator_rank,
    (25 * radio_score)::DOUBLE AS health_score
FROM tower_inventory
