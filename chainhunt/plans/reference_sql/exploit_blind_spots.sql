WITH missed AS (
  SELECT *, lower(url_path || coalesce(query_string, '')) AS text FROM web_logs
  WHERE upper(request_method) = 'POST' AND url_path <> '' AND NOT contains(lower(url_path), 'toolpane.aspx')),
actors AS (SELECT source_ip, min(threat_actor) AS threat_actor FROM threat_intel GROUP BY source_ip)
SELECT url_path, count(*) AS requests, count(a.source_ip) AS known_requests, count(DISTINCT destination_hostname) AS hosts,
       coalesce(list_sort(list(DISTINCT threat_actor) FILTER (WHERE threat_actor IS NOT NULL)), []) AS actors,
       make_timestamp(epoch_us(min(timestamp))) AS first_seen, make_timestamp(epoch_us(max(timestamp))) AS last_seen
FROM missed m LEFT JOIN actors a ON m.source_ip = a.source_ip
WHERE contains(text, '%54%6f%6f%6c%50%61%6e%65') OR regexp_matches(text, 'tool[^a-z]*pane')
GROUP BY url_path
