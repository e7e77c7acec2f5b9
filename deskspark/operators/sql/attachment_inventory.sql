-- Stored files with size in KB to one decimal.
SELECT filename, size, round(size / 1024.0, 1) AS size_kb, modified_at FROM stored_files
