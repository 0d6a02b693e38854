WITH r AS (SELECT DISTINCT seq, user_id, ip, login_state, epoch_s FROM login_events),
n AS (SELECT *, coalesce(login_state = 'fail', FALSE) AS f,
             row_number() OVER (PARTITION BY user_id ORDER BY epoch_s, seq) AS i FROM r),
ends AS (SELECT *, lag(i, 1, 0) OVER (PARTITION BY user_id ORDER BY i) AS last_end FROM n WHERE NOT f),
alerts AS (SELECT c.user_id, c.i FROM n a JOIN n b ON b.user_id = a.user_id AND b.i = a.i + 1
           JOIN n c ON c.user_id = a.user_id AND c.i = a.i + 2 WHERE a.f AND b.f AND c.f AND c.epoch_s - a.epoch_s < 5),
found AS (SELECT * FROM ends e WHERE login_state = 'success' AND EXISTS (
            SELECT 1 FROM alerts a WHERE a.user_id = e.user_id AND a.i > e.last_end AND a.i < e.i)),
buys AS (SELECT DISTINCT seq, user_id, epoch_s FROM user_behavior WHERE behavior = 'buy')
SELECT t.user_id, t.seq AS login_seq, make_timestamp(t.epoch_s * 1000000) AS login_ts, t.ip,
       t.i - t.last_end - 1 AS fail_count, count(b.seq) AS buys
FROM found t LEFT JOIN buys b ON b.user_id = t.user_id AND b.epoch_s BETWEEN t.epoch_s AND t.epoch_s + 86400
GROUP BY ALL
