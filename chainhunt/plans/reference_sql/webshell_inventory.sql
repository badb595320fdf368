SELECT hostname, file_path, count(*) AS creations, make_timestamp(min(epoch_us(timestamp))) AS first_seen,
       make_timestamp(max(epoch_us(timestamp))) AS last_seen,
       coalesce(list_sort(list(DISTINCT file_hash) FILTER (WHERE file_hash IS NOT NULL)), []) AS file_hashes
FROM file_events
WHERE action = 'create' AND (file_name LIKE '%spinstall%.aspx' OR file_name = 'xxx.aspx' OR file_hash IN (SELECT file_hash FROM ioc_hashes))
GROUP BY hostname, file_path
