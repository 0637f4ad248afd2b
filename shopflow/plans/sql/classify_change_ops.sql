SELECT change_seq, "table", type, op FROM {change_records} WHERE parsed AND op IS NOT NULL
