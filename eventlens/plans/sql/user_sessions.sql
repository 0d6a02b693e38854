WITH b AS (SELECT DISTINCT seq, user_id, item_id, behavior, epoch_s FROM user_behavior),
g AS (SELECT *, epoch_s - lag(epoch_s) OVER (PARTITION BY user_id ORDER BY epoch_s, seq) AS idle FROM b),
s AS (SELECT *, count(*) FILTER (WHERE idle > 1800) OVER (PARTITION BY user_id ORDER BY epoch_s, seq) AS n FROM g)
SELECT user_id, make_timestamp(min(epoch_s) * 1000000) AS session_start, make_timestamp(max(epoch_s) * 1000000) AS session_end,
       count(*) AS events, count(DISTINCT item_id) AS items,
       count(*) FILTER (WHERE behavior = 'pv') AS views, count(*) FILTER (WHERE behavior = 'buy') AS buys
FROM s GROUP BY user_id, n
