WITH hits AS (
  SELECT w.*, l.threat_actor AS known, (epoch_us(w.timestamp) // 60000000) * 60000000 AS ws
  FROM web_logs w LEFT JOIN (SELECT source_ip, min(threat_actor) AS threat_actor FROM threat_intel GROUP BY source_ip) l ON w.source_ip = l.source_ip
  WHERE coalesce(upper(request_method) = 'POST' AND contains(lower(url_path), 'toolpane.aspx'), false) AND w.timestamp IS NOT NULL),
chains AS (
  SELECT ws + 60000000 AS window_us, destination_hostname AS hostname,
         coalesce(min(known), 'Unknown') AS threat_actor,
         CASE WHEN min(known) IS NOT NULL THEN 55 ELSE 25 END AS risk_score, count(*) AS exploit_count
  FROM hits GROUP BY ws, destination_hostname),
bucketed AS (SELECT *, ((window_us - 1) // 3600000000) * 3600000000 AS hs FROM chains WHERE threat_actor <> 'Unknown')
SELECT make_timestamp(hs) AS hour_start, make_timestamp(hs + 3600000000) AS hour_end, threat_actor,
       count(*) AS attack_count, count(DISTINCT hostname) AS unique_targets,
       CAST(sum(exploit_count) AS BIGINT) AS total_exploits, CAST(0 AS BIGINT) AS total_webshells,
       max(risk_score) AS max_risk_score,
       coalesce(list_sort(list(DISTINCT hostname) FILTER (WHERE hostname IS NOT NULL)), []) AS targeted_hosts
FROM bucketed GROUP BY hs, threat_actor
