WITH pv AS (SELECT DISTINCT seq, item_id, epoch_s FROM user_behavior WHERE behavior = 'pv'),
w AS (SELECT (epoch_s // 300 + i) * 300 AS end_s, item_id FROM pv, range(1, 13) t(i)),
c AS (SELECT end_s, item_id, count(*) AS cnt FROM w GROUP BY end_s, item_id),
r AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY end_s ORDER BY cnt DESC, item_id) AS rank FROM c) WHERE rank <= 5),
ends AS (SELECT DISTINCT end_s FROM r),
ins AS (
  SELECT cur.end_s, TRUE AS is_insert, cur.item_id, cur.rank, cur.cnt FROM r cur
  WHERE NOT EXISTS (SELECT 1 FROM r p WHERE p.end_s = cur.end_s - 300 AND p.item_id = cur.item_id)),
ret AS (
  SELECT p.end_s + 300 AS end_s, FALSE AS is_insert, p.item_id, p.rank, p.cnt FROM r p
  WHERE p.end_s + 300 IN (SELECT end_s FROM ends)
    AND NOT EXISTS (SELECT 1 FROM r cur WHERE cur.end_s = p.end_s + 300 AND cur.item_id = p.item_id))
SELECT make_timestamp(end_s * 1000000) AS window_end, is_insert, item_id, CAST(rank AS INTEGER) AS rank, cnt
FROM (SELECT * FROM ins UNION ALL SELECT * FROM ret)
