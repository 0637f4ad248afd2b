SELECT count(*) AS total FROM {item_lines}
