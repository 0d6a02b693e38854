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
v AS (SELECT ip, seq, s, string_split(url, '?')[1] AS page FROM req),
n AS (SELECT page AS to_page, lag(page) OVER w AS from_page, s - lag(s) OVER w AS idle FROM v WINDOW w AS (PARTITION BY ip ORDER BY s, seq)),
c AS (SELECT from_page, to_page, count(*) AS steps FROM n WHERE idle <= 1800 AND from_page <> to_page GROUP BY ALL)
SELECT from_page, (row_number() OVER (PARTITION BY from_page ORDER BY steps DESC, to_page))::INT AS rank, to_page, steps,
       steps / sum(steps) OVER (PARTITION BY from_page) AS share
FROM c QUALIFY rank <= 5
