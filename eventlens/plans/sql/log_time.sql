WITH l AS (SELECT DISTINCT seq, line FROM access_log),
t AS (SELECT seq, line, CASE WHEN regexp_replace(line, ' +$', '') = '' THEN []::VARCHAR[]
                             ELSE string_split(regexp_replace(line, ' +$', ''), ' ') END AS tokens FROM l),
p AS (SELECT seq, line, tokens, len(tokens) AS n_tokens, tokens[4] AS time_text,
             CASE WHEN regexp_full_match(tokens[4], '[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}')
                  THEN try_strptime(tokens[4], '%d/%m/%Y:%H:%M:%S') END AS ts FROM t)
SELECT seq, time_text, ts FROM p
