SELECT 'web_logs' AS table_name, (SELECT count(*) FROM web_logs) AS total_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM web_logs)) AS distinct_rows,
       (SELECT count(*) FROM web_logs) - (SELECT count(*) FROM (SELECT DISTINCT * FROM web_logs)) AS repeated_rows
UNION ALL SELECT 'process_events', (SELECT count(*) FROM process_events), (SELECT count(*) FROM (SELECT DISTINCT * FROM process_events)),
       (SELECT count(*) FROM process_events) - (SELECT count(*) FROM (SELECT DISTINCT * FROM process_events))
UNION ALL SELECT 'file_events', (SELECT count(*) FROM file_events), (SELECT count(*) FROM (SELECT DISTINCT * FROM file_events)),
       (SELECT count(*) FROM file_events) - (SELECT count(*) FROM (SELECT DISTINCT * FROM file_events))
UNION ALL SELECT 'network_connections', (SELECT count(*) FROM network_connections), (SELECT count(*) FROM (SELECT DISTINCT * FROM network_connections)),
       (SELECT count(*) FROM network_connections) - (SELECT count(*) FROM (SELECT DISTINCT * FROM network_connections))
