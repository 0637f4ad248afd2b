SELECT change_seq, "table", arrival_ts, as_fact, as_dim FROM {routed_changes} WHERE parsed AND op IS NOT NULL
