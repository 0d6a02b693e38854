WITH r AS (SELECT (epoch_s // 3600 + 1) * 3600 AS end_s, user_id, behavior FROM user_behavior
           WHERE behavior IN ('pv', 'cart', 'fav', 'buy'))
SELECT make_timestamp(end_s * 1000000) AS window_end,
       count(DISTINCT user_id) FILTER (WHERE behavior = 'pv') AS viewers,
       count(DISTINCT user_id) FILTER (WHERE behavior = 'cart') AS carters,
       count(DISTINCT user_id) FILTER (WHERE behavior = 'fav') AS favouriters,
       count(DISTINCT user_id) FILTER (WHERE behavior = 'buy') AS buyers
FROM r GROUP BY end_s
