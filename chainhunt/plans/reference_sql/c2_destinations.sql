SELECT remote_address, count(*) AS connections, count(DISTINCT hostname) AS hosts,
       CAST(sum(bytes_sent) AS BIGINT) AS bytes_sent, CAST(sum(bytes_received) AS BIGINT) AS bytes_received,
       make_timestamp(min(epoch_us(timestamp))) AS first_seen, make_timestamp(max(epoch_us(timestamp))) AS last_seen
FROM network_connections
WHERE ends_with(remote_address, '.ngrok-free.app') OR remote_port IN (4444, 8080, 8443, 9001)
   OR (protocol = 'tcp' AND direction = 'outbound' AND bytes_sent > 1000000)
GROUP BY remote_address
