SELECT w.*, coalesce(l.threat_actor, 'Unknown') AS threat_actor
FROM web_logs w LEFT JOIN (SELECT source_ip, min(threat_actor) AS threat_actor FROM threat_intel GROUP BY source_ip) l ON w.source_ip = l.source_ip
