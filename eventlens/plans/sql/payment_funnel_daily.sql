WITH o AS (SELECT DISTINCT seq, order_id, event_type, tx_id, epoch_s FROM order_events),
c AS (SELECT * FROM o WHERE event_type = 'create'),
p AS (SELECT * FROM o WHERE event_type = 'pay'),
firstpay AS (
  SELECT c.seq AS create_seq, arg_min(p.seq, p.epoch_s * 4294967296 + p.seq) AS pay_seq
  FROM c JOIN p ON p.order_id = c.order_id AND (p.epoch_s > c.epoch_s OR (p.epoch_s = c.epoch_s AND p.seq > c.seq))
  GROUP BY c.seq)
, st AS (
  SELECT c.seq AS create_seq, c.epoch_s, CASE WHEN p.epoch_s - c.epoch_s < 900 THEN p.seq END AS pay_seq
  FROM c LEFT JOIN firstpay f ON f.create_seq = c.seq LEFT JOIN p ON p.seq = f.pay_seq),
vp AS (SELECT DISTINCT seq, tx_id, epoch_s FROM order_events WHERE event_type = 'pay' AND tx_id <> ''),
rc AS (SELECT DISTINCT seq, tx_id, epoch_s FROM receipts),
withr AS (SELECT DISTINCT vp.seq FROM vp JOIN rc ON vp.tx_id = rc.tx_id AND rc.epoch_s BETWEEN vp.epoch_s - 3 AND vp.epoch_s + 5)
SELECT CAST(make_timestamp(epoch_s * 1000000) AS DATE) AS day, count(*) AS creates,
       count(pay_seq) AS paid, count(*) - count(pay_seq) AS timeouts,
       count(*) FILTER (WHERE pay_seq IN (SELECT seq FROM withr)) AS receipted
FROM st GROUP BY 1
