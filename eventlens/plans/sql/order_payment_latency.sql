WITH status AS (
WITH o AS (SELECT DISTINCT seq, order_id, event_type, tx_id, epoch_s FROM order_events),
c AS (SELECT * FROM o WHERE event_type = 'create'),
p AS (SELECT * FROM o WHERE event_type = 'pay'),
firstpay AS (
  SELECT c.seq AS create_seq, arg_min(p.seq, p.epoch_s * 4294967296 + p.seq) AS pay_seq
  FROM c JOIN p ON p.order_id = c.order_id AND (p.epoch_s > c.epoch_s OR (p.epoch_s = c.epoch_s AND p.seq > c.seq))
  GROUP BY c.seq)
SELECT c.order_id, c.seq AS create_seq, make_timestamp(c.epoch_s * 1000000) AS create_ts,
       make_timestamp((c.epoch_s + 900) * 1000000) AS deadline,
       CASE WHEN p.epoch_s - c.epoch_s < 900 THEN 'paid' ELSE 'timeout' END AS status,
       CASE WHEN p.epoch_s - c.epoch_s < 900 THEN p.seq END AS pay_seq,
       CASE WHEN p.epoch_s - c.epoch_s < 900 THEN make_timestamp(p.epoch_s * 1000000) END AS pay_ts,
       CASE WHEN p.epoch_s - c.epoch_s < 900 THEN p.tx_id END AS tx_id
FROM c LEFT JOIN firstpay f ON f.create_seq = c.seq LEFT JOIN p ON p.seq = f.pay_seq
),
d AS (SELECT CAST(create_ts AS DATE) AS day, CAST(epoch(pay_ts) - epoch(create_ts) AS BIGINT) AS delay_s FROM status WHERE status = 'paid')
SELECT day, count(*) AS paid, quantile_disc(delay_s, 0.5) AS p50_s, quantile_disc(delay_s, 0.9) AS p90_s,
       quantile_disc(delay_s, 0.99) AS p99_s
FROM d GROUP BY day
