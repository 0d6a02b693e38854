WITH p AS (SELECT DISTINCT seq, order_id, tx_id, epoch_s FROM order_events WHERE event_type = 'pay' AND tx_id <> ''),
r AS (SELECT DISTINCT seq, tx_id, pay_channel, epoch_s FROM receipts)
SELECT p.tx_id, p.seq AS pay_seq, r.seq AS receipt_seq, p.order_id, make_timestamp(p.epoch_s * 1000000) AS pay_ts,
       make_timestamp(r.epoch_s * 1000000) AS receipt_ts, r.pay_channel
FROM p JOIN r ON p.tx_id = r.tx_id AND r.epoch_s BETWEEN p.epoch_s - 3 AND p.epoch_s + 5
