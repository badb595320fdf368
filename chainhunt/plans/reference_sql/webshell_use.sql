WITH pages AS (
  SELECT hostname, lower(file_name) AS file_name, min(timestamp) AS dropped_at FROM file_events
  WHERE action = 'create' AND (file_name LIKE '%spinstall%.aspx' OR file_name = 'xxx.aspx' OR file_hash IN (SELECT file_hash FROM ioc_hashes))
    AND timestamp IS NOT NULL AND hostname IS NOT NULL AND file_name IS NOT NULL
  GROUP BY ALL)
SELECT p.hostname, p.file_name, make_timestamp(epoch_us(p.dropped_at)) AS dropped_at, count(w.timestamp) AS requests,
       coalesce(list_sort(list(DISTINCT w.source_ip) FILTER (WHERE w.source_ip IS NOT NULL)), []) AS sources,
       make_timestamp(epoch_us(min(w.timestamp))) AS first_request, make_timestamp(epoch_us(max(w.timestamp))) AS last_request
FROM pages p LEFT JOIN web_logs w ON w.destination_hostname = p.hostname AND w.timestamp >= p.dropped_at
  AND lower(regexp_extract(w.url_path, '[^/]*$')) = p.file_name
GROUP BY p.hostname, p.file_name, p.dropped_at
