SELECT DISTINCT seq, user_id, item_id, category_id, behavior, epoch_s,
       make_timestamp(epoch_s * 1000000) AS ts
FROM user_behavior
WHERE behavior = 'pv'
