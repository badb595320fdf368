SELECT hostname, source_ip, requests, CAST(position AS INTEGER) AS position FROM (
  SELECT destination_hostname AS hostname, source_ip, count(*) AS requests,
         row_number() OVER (PARTITION BY destination_hostname ORDER BY count(*) DESC, source_ip ASC) AS position
  FROM web_logs WHERE destination_hostname IS NOT NULL AND source_ip IS NOT NULL
  GROUP BY destination_hostname, source_ip) WHERE position <= 5
