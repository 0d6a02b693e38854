WITH RECURSIVE ev AS (
  SELECT tx_id, side, seq, s, row_number() OVER (PARTITION BY tx_id ORDER BY s, side, seq) AS i
  FROM (SELECT DISTINCT tx_id, 0 AS side, seq, epoch_s AS s FROM order_events WHERE event_type = 'pay' AND tx_id <> ''
        UNION ALL
        SELECT DISTINCT tx_id, 1 AS side, seq, epoch_s AS s FROM receipts)),
scan AS (
  SELECT tx_id, i, side AS w_side, seq AS w_seq, s AS w_s, NULL::BIGINT AS partner FROM ev WHERE i = 1
  UNION ALL
  SELECT tx_id, i,
         CASE WHEN m THEN NULL ELSE side END, CASE WHEN m THEN NULL ELSE seq END, CASE WHEN m THEN NULL ELSE s END,
         CASE WHEN m THEN pw_seq END
  FROM (
    SELECT e.tx_id, e.i, e.side, e.seq, e.s, p.w_seq AS pw_seq,
           (p.w_seq IS NOT NULL AND e.s - p.w_s <= 5 AND p.w_side <> e.side) AS m
    FROM scan p JOIN ev e ON e.tx_id = p.tx_id AND e.i = p.i + 1)),
matched AS (
  SELECT e.tx_id, e.side, e.seq, e.s, q.side AS o_side, q.seq AS o_seq, q.s AS o_s
  FROM scan sc JOIN ev e ON e.tx_id = sc.tx_id AND e.i = sc.i
  JOIN ev q ON q.tx_id = sc.tx_id AND q.seq = sc.partner AND q.side <> e.side
  WHERE sc.partner IS NOT NULL),
inpair AS (SELECT tx_id, side, seq FROM matched UNION ALL SELECT tx_id, o_side, o_seq FROM matched)
SELECT 'matched' AS status, tx_id,
       CASE WHEN side = 0 THEN seq ELSE o_seq END AS pay_seq, CASE WHEN side = 1 THEN seq ELSE o_seq END AS receipt_seq,
       make_timestamp(CASE WHEN side = 0 THEN s ELSE o_s END * 1000000) AS pay_ts,
       make_timestamp(CASE WHEN side = 1 THEN s ELSE o_s END * 1000000) AS receipt_ts
FROM matched
UNION ALL
SELECT CASE WHEN side = 0 THEN 'unmatched_pay' ELSE 'unmatched_receipt' END, tx_id,
       CASE WHEN side = 0 THEN seq END, CASE WHEN side = 1 THEN seq END,
       CASE WHEN side = 0 THEN make_timestamp(s * 1000000) END, CASE WHEN side = 1 THEN make_timestamp(s * 1000000) END
FROM ev WHERE NOT EXISTS (SELECT 1 FROM inpair x WHERE x.tx_id = ev.tx_id AND x.side = ev.side AND x.seq = ev.seq)
