WITH r AS (SELECT DISTINCT seq, user_id, login_state, epoch_s FROM login_events),
o AS (SELECT *, coalesce(login_state = 'fail', FALSE) AS f FROM r),
k AS (SELECT *, lag(f, 1) OVER w AS f1, lag(f, 2) OVER w AS f2, lag(epoch_s, 2) OVER w AS s2, lag(seq, 2) OVER w AS q2
      FROM o WINDOW w AS (PARTITION BY user_id ORDER BY epoch_s, seq))
SELECT user_id, q2 AS first_seq, seq AS last_seq, make_timestamp(s2 * 1000000) AS first_fail_ts,
       make_timestamp(epoch_s * 1000000) AS last_fail_ts, 3 AS fail_count
FROM k WHERE f AND f1 AND f2 AND epoch_s - s2 < 5
