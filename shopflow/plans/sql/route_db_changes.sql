SELECT destination, count(*) AS changes FROM (
    SELECT change_seq, 'reject' AS destination FROM {routed_changes} WHERE NOT parsed
    UNION ALL SELECT change_seq, 'dropped' FROM {routed_changes} WHERE parsed AND op IS NULL
    UNION ALL SELECT change_seq, 'reject' FROM {routed_changes} WHERE parsed AND op IS NOT NULL AND NOT has_data
    UNION ALL SELECT change_seq, 'DWD_' || upper("table") || '_' || op FROM {routed_changes} WHERE parsed AND op IS NOT NULL AND has_data AND as_fact
    UNION ALL SELECT change_seq, 'DIM:' || upper("table") FROM {routed_changes} WHERE parsed AND op IS NOT NULL AND has_data AND as_dim
    UNION ALL SELECT change_seq, 'unrouted' FROM {routed_changes} WHERE parsed AND op IS NOT NULL AND has_data AND NOT as_fact AND NOT as_dim
) GROUP BY destination
