SELECT * FROM (${extract_text})
