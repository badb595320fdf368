WITH hits AS (
  SELECT *, (epoch_us(timestamp) // 60000000) * 60000000 AS ws FROM network_connections
  WHERE (ends_with(remote_address, '.ngrok-free.app') OR remote_port IN (4444, 8080, 8443, 9001)
     OR (protocol = 'tcp' AND direction = 'outbound' AND bytes_sent > 1000000)) AND timestamp IS NOT NULL)
SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + 60000000) AS window_end, hostname,
       count(*) AS c2_connections,
       coalesce(list_sort(list(DISTINCT remote_address) FILTER (WHERE remote_address IS NOT NULL)), []) AS c2_servers,
       CAST(sum(bytes_sent + bytes_received) AS BIGINT) AS total_bytes
FROM hits GROUP BY ws, hostname
