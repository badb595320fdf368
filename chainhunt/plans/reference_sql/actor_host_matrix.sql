SELECT coalesce(l.threat_actor, 'Unknown') AS threat_actor, w.destination_hostname AS hostname, count(*) AS exploit_requests,
       count(DISTINCT w.source_ip) AS sources, make_timestamp(min(epoch_us(w.timestamp))) AS first_seen,
       make_timestamp(max(epoch_us(w.timestamp))) AS last_seen
FROM web_logs w LEFT JOIN (SELECT source_ip, min(threat_actor) AS threat_actor FROM threat_intel GROUP BY source_ip) l ON w.source_ip = l.source_ip WHERE coalesce(upper(request_method) = 'POST' AND contains(lower(url_path), 'toolpane.aspx'), false) GROUP BY 1, 2
