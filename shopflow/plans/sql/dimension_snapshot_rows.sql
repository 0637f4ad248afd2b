-- dimension_snapshot with the row data as JSON text in its original form (compare it as parsed JSON).
SELECT "table", id, op, change_seq, data FROM (
    SELECT *, row_number() OVER (PARTITION BY "table", id ORDER BY change_seq DESC) AS rn FROM {dimension_changes_rows}
) WHERE rn = 1
