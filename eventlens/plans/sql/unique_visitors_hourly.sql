SELECT make_timestamp((epoch_s // 3600 + 1) * 3600 * 1000000) AS window_end, count(DISTINCT user_id) AS uv
FROM user_behavior WHERE behavior = 'pv' GROUP BY 1
