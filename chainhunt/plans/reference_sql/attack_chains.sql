WITH hits AS (
  SELECT w.*, l.threat_actor AS known, (epoch_us(w.timestamp) // 60000000) * 60000000 AS ws
  FROM web_logs w LEFT JOIN (SELECT source_ip, min(threat_actor) AS threat_actor FROM threat_intel GROUP BY source_ip) l ON w.source_ip = l.source_ip
  WHERE coalesce(upper(request_method) = 'POST' AND contains(lower(url_path), 'toolpane.aspx'), false) AND w.timestamp IS NOT NULL),
g AS (
  SELECT ws, destination_hostname AS hostname, min(known) AS known, count(*) AS n,
         list_sort(list(DISTINCT source_ip) FILTER (WHERE source_ip IS NOT NULL)) AS srcs
  FROM hits GROUP BY ws, destination_hostname)
SELECT make_timestamp(ws + 60000000) AS window_time, hostname, coalesce(known, 'Unknown') AS threat_actor,
       CASE WHEN known IS NOT NULL THEN 55 ELSE 25 END AS risk_score, n AS exploit_count,
       CAST(0 AS BIGINT) AS webshell_count, CAST(0 AS BIGINT) AS key_theft_count, CAST(0 AS BIGINT) AS c2_count,
       CAST(NULL AS TIMESTAMP) AS detection_time, coalesce(array_to_string(srcs[1:2], ','), '') AS source_ips,
       '{"webshells":[],"suspicious_paths":[],"c2_indicators":[],"key_theft":false}' AS ioc_context
FROM g
