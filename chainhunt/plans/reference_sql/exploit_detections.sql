WITH hits AS (
  SELECT w.*, coalesce(l.threat_actor, 'Unknown') AS actor,
         (epoch_us(w.timestamp) // 60000000) * 60000000 AS ws
  FROM web_logs w LEFT JOIN (SELECT source_ip, min(threat_actor) AS threat_actor FROM threat_intel GROUP BY source_ip) l ON w.source_ip = l.source_ip
  WHERE coalesce(upper(request_method) = 'POST' AND contains(lower(url_path), 'toolpane.aspx'), false) AND w.timestamp IS NOT NULL)
SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + 60000000) AS window_end,
       destination_hostname AS hostname, count(*) AS exploit_attempts,
       count(DISTINCT source_ip) AS unique_exploit_ips,
       coalesce(list_sort(list(DISTINCT source_ip) FILTER (WHERE source_ip IS NOT NULL)), []) AS exploit_source_ips,
       list_sort(list(DISTINCT actor)) AS threat_actors
FROM hits GROUP BY ws, destination_hostname
