SELECT source_ip, count(*) AS exploit_requests, count(DISTINCT destination_hostname) AS hosts,
       make_timestamp(min(epoch_us(timestamp))) AS first_seen, make_timestamp(max(epoch_us(timestamp))) AS last_seen
FROM web_logs WHERE coalesce(upper(request_method) = 'POST' AND contains(lower(url_path), 'toolpane.aspx'), false) AND source_ip IS NOT NULL AND source_ip NOT IN (SELECT source_ip FROM threat_intel)
GROUP BY source_ip
