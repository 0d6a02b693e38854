SELECT DISTINCT seq, user_id, behavior, channel, epoch_ms, make_timestamp(epoch_ms * 1000) AS ts
FROM marketing_events WHERE behavior IS DISTINCT FROM 'UNINSTALL'
