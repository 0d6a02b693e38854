SELECT DISTINCT seq, epoch_ms, make_timestamp(epoch_ms * 1000) AS ts FROM marketing_events
