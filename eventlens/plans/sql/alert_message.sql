WITH RECURSIVE r AS (
  SELECT user_id, seq, epoch_s, coalesce(login_state = 'fail', FALSE) AS f,
         row_number() OVER (PARTITION BY user_id ORDER BY epoch_s, seq) AS i
  FROM (SELECT DISTINCT seq, user_id, login_state, epoch_s FROM login_events)),
scan AS (
  SELECT user_id, i, f AS st_open, epoch_s + 2 AS st_deadline, seq AS st_first_seq, epoch_s AS st_first_s,
         seq AS st_last_seq, epoch_s AS st_last_s, CASE WHEN f THEN 1 ELSE 0 END AS st_cnt,
         FALSE AS emit, NULL::BIGINT AS e_first_seq, NULL::BIGINT AS e_last_seq, NULL::BIGINT AS e_first_s,
         NULL::BIGINT AS e_last_s, NULL::INTEGER AS e_cnt
  FROM r WHERE i = 1
  UNION ALL
  SELECT user_id, i,
         CASE WHEN cont THEN f ELSE f END,
         CASE WHEN cont THEN p_deadline ELSE epoch_s + 2 END,
         CASE WHEN cont THEN p_first_seq ELSE seq END,
         CASE WHEN cont THEN p_first_s ELSE epoch_s END,
         CASE WHEN cont THEN seq ELSE seq END,
         CASE WHEN cont THEN epoch_s ELSE epoch_s END,
         CASE WHEN cont THEN p_cnt + 1 ELSE (CASE WHEN f THEN 1 ELSE 0 END) END,
         closing AND p_cnt >= 2,
         p_first_seq, p_last_seq, p_first_s, p_last_s, p_cnt
  FROM (
    SELECT n.user_id, n.i, n.f, n.seq, n.epoch_s,
           p.st_deadline AS p_deadline, p.st_first_seq AS p_first_seq, p.st_first_s AS p_first_s,
           p.st_last_seq AS p_last_seq, p.st_last_s AS p_last_s, p.st_cnt AS p_cnt,
           (p.st_open AND n.epoch_s <= p.st_deadline) AS cont,
           (p.st_open AND n.epoch_s > p.st_deadline) AS closing
    FROM scan p JOIN r n ON n.user_id = p.user_id AND n.i = p.i + 1)
),
last_state AS (
  SELECT s.* FROM scan s JOIN (SELECT user_id, max(i) AS i FROM r GROUP BY user_id) m USING (user_id, i)),
bursts AS (
  SELECT user_id, e_first_seq AS first_seq, e_last_seq AS last_seq, e_first_s AS first_s, e_last_s AS last_s, e_cnt AS cnt
  FROM scan WHERE emit
  UNION ALL
  SELECT user_id, st_first_seq, st_last_seq, st_first_s, st_last_s, st_cnt FROM last_state WHERE st_open AND st_cnt >= 2)
SELECT user_id, first_seq, CAST(cnt AS INTEGER) AS fail_count,
       'login fail in 2s for ' || cnt || ' times' AS message
FROM bursts
