SELECT topic_partition, log_offset, arrival_ts, reason, line AS raw FROM {log_records} WHERE NOT valid
