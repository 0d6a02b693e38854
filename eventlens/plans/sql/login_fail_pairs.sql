WITH r AS (SELECT DISTINCT seq, user_id, login_state, epoch_s FROM login_events),
o AS (SELECT *, coalesce(login_state = 'fail', FALSE) AS f,
             lag(coalesce(login_state = 'fail', FALSE)) OVER w AS pf, lag(epoch_s) OVER w AS ps, lag(seq) OVER w AS pseq
      FROM r WINDOW w AS (PARTITION BY user_id ORDER BY epoch_s, seq))
SELECT user_id, pseq AS first_seq, seq AS last_seq, make_timestamp(ps * 1000000) AS first_fail_ts,
       make_timestamp(epoch_s * 1000000) AS last_fail_ts, 2 AS fail_count
FROM o WHERE f AND pf AND epoch_s - ps <= 2
