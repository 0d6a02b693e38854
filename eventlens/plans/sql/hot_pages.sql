WITH l AS (SELECT DISTINCT seq, line FROM access_log),
t AS (SELECT seq, line, CASE WHEN regexp_replace(line, ' +$', '') = '' THEN []::VARCHAR[]
                             ELSE string_split(regexp_replace(line, ' +$', ''), ' ') END AS tokens FROM l),
p AS (SELECT seq, line, tokens, len(tokens) AS n_tokens, tokens[4] AS time_text,
             CASE WHEN regexp_full_match(tokens[4], '[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}')
                  THEN try_strptime(tokens[4], '%d/%m/%Y:%H:%M:%S') END AS ts FROM t),
g AS (SELECT seq, tokens[1] AS ip, tokens[2] AS user_id, ts, tokens[6] AS method, tokens[7] AS url FROM p
      WHERE n_tokens >= 7 AND ts IS NOT NULL),
req AS (SELECT seq, ip, ts, url, epoch(ts)::BIGINT AS s FROM g
        WHERE method = 'GET' AND NOT regexp_matches(url, '\.(css|js|png|ico)$')),
m AS (SELECT *, max(s) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mx FROM req),
w AS (SELECT (s // 5 + i) * 5 AS end_s, url, mx FROM m, range(1, 121) t(i)),
c AS (SELECT end_s, url, count(*) AS cnt FROM w WHERE mx IS NULL OR mx <= end_s + 60 GROUP BY end_s, url),
r AS (SELECT *, row_number() OVER (PARTITION BY end_s ORDER BY cnt DESC, url) AS rank FROM c)
SELECT make_timestamp(end_s * 1000000) AS window_end, CAST(rank AS INTEGER) AS rank, url, cnt FROM r WHERE rank <= 3
