WITH pv AS (SELECT DISTINCT seq, item_id, epoch_s FROM user_behavior WHERE behavior = 'pv'),
w AS (SELECT (epoch_s // 300 + i) * 300 AS end_s, item_id FROM pv, range(1, 13) t(i))
SELECT make_timestamp(end_s * 1000000) AS window_end, item_id, count(*) AS cnt
FROM w GROUP BY end_s, item_id
