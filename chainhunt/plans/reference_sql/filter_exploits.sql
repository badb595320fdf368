SELECT * FROM web_logs WHERE coalesce(upper(request_method) = 'POST' AND contains(lower(url_path), 'toolpane.aspx'), false)
