SELECT * FROM network_connections
WHERE ends_with(remote_address, '.ngrok-free.app') OR remote_port IN (4444, 8080, 8443, 9001)
   OR (protocol = 'tcp' AND direction = 'outbound' AND bytes_sent > 1000000)
