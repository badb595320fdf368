SELECT make_timestamp((epoch_us(timestamp) // 60000000) * 60000000 + 60000000) AS window_time, hostname, count(*) AS events,
       coalesce(list_sort(list(DISTINCT command_line) FILTER (WHERE command_line IS NOT NULL)), []) AS evidence
FROM process_events
WHERE parent_process_name = 'w3wp.exe' AND process_name IN ('cmd.exe', 'powershell.exe') AND timestamp IS NOT NULL
GROUP BY 1, hostname
