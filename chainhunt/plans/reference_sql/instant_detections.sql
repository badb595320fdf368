SELECT CAST(NULL AS TIMESTAMP) AS detection_time, w.destination_hostname AS hostname, w.source_ip,
       coalesce(l.threat_actor, 'Unknown') AS threat_actor,
       CASE WHEN l.threat_actor IS NOT NULL THEN 55 ELSE 25 END AS risk_score,
       w.url_path, w.query_string, w.referer,
       '{"webshells":[],"suspicious_paths":[],"c2_indicators":[],"key_theft":false}' AS ioc_context
FROM web_logs w LEFT JOIN (SELECT source_ip, min(threat_actor) AS threat_actor FROM threat_intel GROUP BY source_ip) l ON w.source_ip = l.source_ip WHERE coalesce(upper(request_method) = 'POST' AND contains(lower(url_path), 'toolpane.aspx'), false)
