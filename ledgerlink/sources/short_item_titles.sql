SELECT file_id, line_no, substr(title, 1, 35) || '...' AS short_title FROM report_items
