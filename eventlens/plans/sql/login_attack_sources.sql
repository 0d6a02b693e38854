WITH r AS (SELECT DISTINCT seq, user_id, ip, login_state, epoch_s FROM login_events WHERE login_state = 'fail'),
c AS (SELECT (epoch_s // 3600 + 1) * 3600 AS end_s, ip, count(*) AS failures, count(DISTINCT user_id) AS accounts
      FROM r GROUP BY 1, 2),
k AS (SELECT *, row_number() OVER (PARTITION BY end_s ORDER BY failures DESC, ip) AS rank FROM c)
SELECT make_timestamp(end_s * 1000000) AS window_end, CAST(rank AS INTEGER) AS rank, ip, failures, accounts
FROM k WHERE rank <= 10
