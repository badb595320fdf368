SELECT source_ip, min(threat_actor) AS threat_actor FROM threat_intel GROUP BY source_ip
