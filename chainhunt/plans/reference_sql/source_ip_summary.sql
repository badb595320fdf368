SELECT w.source_ip, count(*) AS requests, count(*) FILTER (WHERE coalesce(upper(request_method) = 'POST' AND contains(lower(url_path), 'toolpane.aspx'), false)) AS exploit_requests,
       count(DISTINCT w.destination_hostname) AS hosts, make_timestamp(min(epoch_us(w.timestamp))) AS first_seen,
       make_timestamp(max(epoch_us(w.timestamp))) AS last_seen, coalesce(any_value(l.threat_actor), 'Unknown') AS threat_actor
FROM web_logs w LEFT JOIN (SELECT source_ip, min(threat_actor) AS threat_actor FROM threat_intel GROUP BY source_ip) l ON w.source_ip = l.source_ip GROUP BY w.source_ip
