SELECT * FROM {log_pages} WHERE last_page_id IS NULL
