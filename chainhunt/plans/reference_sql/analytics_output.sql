WITH hits AS (
  SELECT w.*, l.threat_actor AS known, (epoch_us(w.timestamp) // 60000000) * 60000000 AS ws
  FROM web_logs w LEFT JOIN (SELECT source_ip, min(threat_actor) AS threat_actor FROM threat_intel GROUP BY source_ip) l ON w.source_ip = l.source_ip
  WHERE coalesce(upper(request_method) = 'POST' AND contains(lower(url_path), 'toolpane.aspx'), false) AND w.timestamp IS NOT NULL),
chains AS (
  SELECT ws + 60000000 AS window_us, destination_hostname AS hostname, min(known) AS threat_actor, 55 AS risk_score
  FROM hits GROUP BY ws, destination_hostname HAVING min(known) IS NOT NULL),
hourly AS (
  SELECT ((window_us - 1) // 3600000000) * 3600000000 + 3600000000 AS he, threat_actor, count(*) AS attack_count,
         count(DISTINCT hostname) AS unique_targets, max(risk_score) AS max_risk_score,
         list_sort(list(DISTINCT hostname) FILTER (WHERE hostname IS NOT NULL)) AS hosts
  FROM chains GROUP BY 1, 2)
SELECT make_timestamp(he) AS window_time, 'threat_actor_activity' AS analysis_type, threat_actor, hosts[1] AS hostname,
       'attack_count' AS metric_name, CAST(attack_count AS DOUBLE) AS metric_value,
       'Targets: ' || unique_targets || ', Max Risk: ' || max_risk_score AS details
FROM hourly
