SELECT DISTINCT seq, user_id, item_id, behavior, make_timestamp(epoch_s * 1000000) AS ts
FROM user_behavior
