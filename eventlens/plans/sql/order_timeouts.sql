WITH o AS (SELECT DISTINCT seq, order_id, event_type, tx_id, epoch_s FROM order_events),
c AS (SELECT * FROM o WHERE event_type = 'create'),
p AS (SELECT * FROM o WHERE event_type = 'pay'),
firstpay AS (
  SELECT c.seq AS create_seq, arg_min(p.seq, p.epoch_s * 4294967296 + p.seq) AS pay_seq
  FROM c JOIN p ON p.order_id = c.order_id AND (p.epoch_s > c.epoch_s OR (p.epoch_s = c.epoch_s AND p.seq > c.seq))
  GROUP BY c.seq)
, st AS (SELECT c.order_id, c.seq AS create_seq, c.epoch_s, p.epoch_s AS pay_s
  FROM c LEFT JOIN firstpay f ON f.create_seq = c.seq LEFT JOIN p ON p.seq = f.pay_seq)
SELECT order_id, create_seq, make_timestamp(epoch_s * 1000000) AS create_ts, make_timestamp((epoch_s + 900) * 1000000) AS deadline
FROM st WHERE pay_s IS NULL OR pay_s - epoch_s >= 900
