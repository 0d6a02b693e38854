SELECT DISTINCT seq, item_id, behavior, make_timestamp(epoch_s * 1000000) AS ts, 'behavior' AS source
FROM user_behavior
