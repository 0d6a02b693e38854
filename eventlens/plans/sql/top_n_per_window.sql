WITH pv AS (SELECT DISTINCT seq, category_id, epoch_s FROM user_behavior WHERE behavior = 'pv'),
c AS (SELECT (epoch_s // 3600 + 1) * 3600 AS end_s, category_id, count(*) AS cnt FROM pv GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY end_s ORDER BY cnt DESC, category_id) AS rank FROM c)
SELECT make_timestamp(end_s * 1000000) AS window_end, CAST(rank AS INTEGER) AS rank, category_id, cnt
FROM r WHERE rank <= 3
