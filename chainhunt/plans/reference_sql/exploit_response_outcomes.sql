SELECT destination_hostname AS hostname, count(*) AS attempts,
       count(*) FILTER (WHERE response_code BETWEEN 200 AND 299) AS succeeded,
       count(*) FILTER (WHERE response_code BETWEEN 300 AND 399) AS redirected,
       count(*) FILTER (WHERE response_code BETWEEN 400 AND 499) AS denied,
       count(*) FILTER (WHERE response_code BETWEEN 500 AND 599) AS failed,
       count(*) FILTER (WHERE response_code IS NULL OR response_code < 200 OR response_code > 599) AS other
FROM web_logs WHERE coalesce(upper(request_method) = 'POST' AND contains(lower(url_path), 'toolpane.aspx'), false) GROUP BY destination_hostname
