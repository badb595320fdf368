SELECT l.source_ip, l.threat_actor, count(w.source_ip) AS requests,
       count(w.source_ip) FILTER (WHERE coalesce(upper(request_method) = 'POST' AND contains(lower(url_path), 'toolpane.aspx'), false)) AS exploit_requests,
       make_timestamp(min(epoch_us(w.timestamp))) AS first_seen, make_timestamp(max(epoch_us(w.timestamp))) AS last_seen
FROM (SELECT source_ip, min(threat_actor) AS threat_actor FROM threat_intel GROUP BY source_ip) l LEFT JOIN web_logs w ON w.source_ip = l.source_ip GROUP BY l.source_ip, l.threat_actor
