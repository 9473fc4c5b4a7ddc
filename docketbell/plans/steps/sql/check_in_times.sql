SELECT hearing_id, start_at, start_at - INTERVAL 30 MINUTE AS check_in_at FROM hearings
