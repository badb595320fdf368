SELECT make_timestamp((epoch_us(timestamp) // 60000000) * 60000000 + 60000000) AS window_time,
       count(*) AS total_events, count(*) FILTER (WHERE coalesce(upper(request_method) = 'POST' AND contains(lower(url_path), 'toolpane.aspx'), false)) AS exploit_events,
       count(*) - count(*) FILTER (WHERE coalesce(upper(request_method) = 'POST' AND contains(lower(url_path), 'toolpane.aspx'), false)) AS normal_events
FROM web_logs WHERE timestamp IS NOT NULL GROUP BY 1
