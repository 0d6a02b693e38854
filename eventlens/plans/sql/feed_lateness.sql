WITH l AS (SELECT DISTINCT seq, line FROM access_log),
t AS (SELECT seq, line, CASE WHEN regexp_replace(line, ' +$', '') = '' THEN []::VARCHAR[]
                             ELSE string_split(regexp_replace(line, ' +$', ''), ' ') END AS tokens FROM l),
p AS (SELECT seq, line, tokens, len(tokens) AS n_tokens, tokens[4] AS time_text,
             CASE WHEN regexp_full_match(tokens[4], '[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}')
                  THEN try_strptime(tokens[4], '%d/%m/%Y:%H:%M:%S') END AS ts FROM t),
g AS (SELECT seq, tokens[1] AS ip, tokens[2] AS user_id, ts, tokens[6] AS method, tokens[7] AS url FROM p
      WHERE n_tokens >= 7 AND ts IS NOT NULL),
feeds AS (
  SELECT DISTINCT 'user_behavior' AS feed, seq, epoch_s * 1000 AS ms FROM user_behavior
  UNION ALL SELECT DISTINCT 'marketing_events' AS feed, seq, epoch_ms AS ms FROM marketing_events
  UNION ALL SELECT DISTINCT 'ad_clicks' AS feed, seq, epoch_s * 1000 AS ms FROM ad_clicks
  UNION ALL SELECT DISTINCT 'login_events' AS feed, seq, epoch_s * 1000 AS ms FROM login_events
  UNION ALL SELECT DISTINCT 'order_events' AS feed, seq, epoch_s * 1000 AS ms FROM order_events
  UNION ALL SELECT DISTINCT 'receipts' AS feed, seq, epoch_s * 1000 AS ms FROM receipts
  UNION ALL SELECT 'access_log', seq, epoch_ms(ts) FROM g),
late AS (SELECT feed, greatest(0, coalesce(
           max(ms) OVER (PARTITION BY feed ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - ms, 0)) AS ms FROM feeds)
SELECT feed, count(*) AS rows, count(*) FILTER (ms > 0) AS late_rows, quantile_disc(ms, 0.99) AS delay_99_ms,
       quantile_disc(ms, 0.999) AS delay_999_ms, max(ms) AS delay_all_ms
FROM late GROUP BY feed
