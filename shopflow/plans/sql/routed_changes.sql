-- Changes with the route kinds that applied when they arrived.
SELECT c.*,
    EXISTS (SELECT 1 FROM table_routes r WHERE r.table_name = c."table" AND r.kind = 'fact'
            AND (r.added_at IS NULL OR r.added_at <= c.arrival_ts)) AS as_fact,
    EXISTS (SELECT 1 FROM table_routes r WHERE r.table_name = c."table" AND r.kind = 'dim'
            AND (r.added_at IS NULL OR r.added_at <= c.arrival_ts)) AS as_dim
FROM {change_records} c
