SELECT upload_id, outcome, CASE WHEN outcome IN ('ok', 'empty') THEN candidate END AS json_text
FROM replies
