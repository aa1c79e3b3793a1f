SELECT file_name AS destination, line_count AS records, content_sha256 FROM named_file_export
UNION ALL
SELECT 'quarantine/' || status, count(*), NULL FROM frame_quarantine GROUP BY status
