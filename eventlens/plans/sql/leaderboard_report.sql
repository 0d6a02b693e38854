WITH pv AS (SELECT DISTINCT seq, item_id, epoch_s FROM user_behavior WHERE behavior = 'pv'),
w AS (SELECT (epoch_s // 300 + i) * 300 AS end_s, item_id FROM pv, range(1, 13) t(i)),
c AS (SELECT end_s, item_id, count(*) AS cnt FROM w GROUP BY end_s, item_id),
r AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY end_s ORDER BY cnt DESC, item_id) AS rank FROM c) WHERE rank <= 5)
SELECT make_timestamp(end_s * 1000000) AS window_end, CAST(count(*) AS INTEGER) AS n_items,
       'window end: ' || strftime(make_timestamp(end_s * 1000000), '%Y-%m-%d %H:%M:%S') || chr(10) ||
       string_agg('No. ' || rank || ': item_id = ' || item_id || ' count = ' || cnt, chr(10) ORDER BY rank) AS report
FROM r GROUP BY end_s
