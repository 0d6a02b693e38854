WITH pv AS (SELECT DISTINCT seq, item_id, epoch_s FROM user_behavior WHERE behavior = 'pv'),
w AS (SELECT (epoch_s // 300 + i) * 300 AS end_s, item_id FROM pv, range(1, 13) t(i)),
c AS (SELECT end_s, item_id, count(*) AS cnt FROM w GROUP BY end_s, item_id),
r AS (SELECT *, row_number() OVER (PARTITION BY end_s ORDER BY cnt DESC, item_id) AS rank FROM c)
SELECT make_timestamp(end_s * 1000000) AS window_end, CAST(rank AS INTEGER) AS rank, item_id, cnt
FROM r WHERE rank <= 5
