SELECT *, coalesce(upper(request_method) = 'POST' AND contains(lower(url_path), 'toolpane.aspx'), false) AS is_exploit FROM web_logs
