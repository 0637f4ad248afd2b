SELECT dt, mid, hr, ts, topic_partition, log_offset FROM {first_entries}
