WITH o AS (SELECT DISTINCT seq, order_id, event_type, tx_id, epoch_s FROM order_events),
c AS (SELECT * FROM o WHERE event_type = 'create'),
p AS (SELECT * FROM o WHERE event_type = 'pay'),
next_pay AS (
  SELECT c.seq AS create_seq, c.epoch_s AS create_s, arg_min(p, (p.epoch_s, p.seq)) AS pay
  FROM c JOIN p ON p.order_id = c.order_id AND (p.epoch_s, p.seq) > (c.epoch_s, c.seq) GROUP BY ALL),
paid AS (SELECT create_seq, pay.seq AS pay_seq FROM next_pay WHERE pay.epoch_s - create_s < 900)
SELECT p.seq AS pay_seq, p.order_id, p.tx_id, make_timestamp(p.epoch_s * 1000000) AS pay_ts,
       CASE WHEN count(c.seq) = 0 THEN 'no_create' WHEN count(paid.create_seq) > 0 THEN 'repeated' ELSE 'late' END AS reason,
       p.tx_id IN (SELECT tx_id FROM receipts) AS confirmed
FROM p LEFT JOIN c ON c.order_id = p.order_id AND (c.epoch_s, c.seq) < (p.epoch_s, p.seq)
LEFT JOIN paid ON paid.create_seq = c.seq
WHERE p.tx_id <> '' AND p.seq NOT IN (SELECT pay_seq FROM paid)
GROUP BY p.seq, p.order_id, p.tx_id, p.epoch_s
