WITH contacts AS (
  SELECT DISTINCT hostname, remote_address, epoch_us(timestamp) AS t FROM network_connections
  WHERE direction = 'outbound' AND timestamp IS NOT NULL AND hostname IS NOT NULL AND remote_address IS NOT NULL),
steps AS (SELECT *, (t - lag(t) OVER (PARTITION BY hostname, remote_address ORDER BY t)) / 1e6 AS step FROM contacts)
SELECT hostname, remote_address, count(*) AS contacts, make_timestamp(min(t)) AS first_contact, make_timestamp(max(t)) AS last_contact,
       avg(step) AS mean_interval, stddev_pop(step) / avg(step) AS jitter
FROM steps GROUP BY ALL HAVING count(*) >= 10
