WITH hits AS (
  SELECT *, (epoch_us(timestamp) // 60000000) * 60000000 AS ws FROM process_events
  WHERE (contains(command_line, 'MachineKey') OR contains(command_line, 'ValidationKey') OR contains(command_line, 'DecryptionKey')
     OR (process_name = 'powershell.exe' AND command_line LIKE '%aspnet_regiis%')) AND timestamp IS NOT NULL)
SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + 60000000) AS window_end, hostname,
       count(*) AS key_theft_attempts,
       coalesce(list_sort(list(DISTINCT process_name) FILTER (WHERE process_name IS NOT NULL)), []) AS suspicious_processes,
       coalesce(list_sort(list(DISTINCT command_line) FILTER (WHERE command_line IS NOT NULL)), []) AS suspicious_commands
FROM hits GROUP BY ws, hostname
