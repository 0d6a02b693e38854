SELECT DISTINCT seq, order_id, tx_id, make_timestamp(epoch_s * 1000000) AS ts
FROM order_events WHERE event_type = 'pay' AND tx_id <> ''
