WITH hits AS (
  SELECT *, (epoch_us(timestamp) // 60000000) * 60000000 AS ws FROM file_events
  WHERE action = 'create' AND (file_name LIKE '%spinstall%.aspx' OR file_name = 'xxx.aspx'
    OR file_hash IN (SELECT file_hash FROM ioc_hashes)) AND timestamp IS NOT NULL)
SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + 60000000) AS window_end, hostname,
       count(*) AS webshell_file_count,
       coalesce(list_sort(list(DISTINCT file_name) FILTER (WHERE file_name IS NOT NULL)), []) AS webshell_files,
       coalesce(list_sort(list(DISTINCT file_hash) FILTER (WHERE file_hash IS NOT NULL)), []) AS file_hashes
FROM hits GROUP BY ws, hostname
