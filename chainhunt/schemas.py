"""Declared schemas of the log streams, the topic records and the sinks."""

from pyspark.sql import types as T


_TYPES = {
    "STRING": T.StringType(),
    "INT": T.IntegerType(),
    "BIGINT": T.LongType(),
    "DOUBLE": T.DoubleType(),
    "BOOLEAN": T.BooleanType(),
    "TIMESTAMP": T.TimestampType(),
    "DATE": T.DateType(),
}


def _struct(columns: str) -> T.StructType:
    """Build a nullable struct from 'name TYPE, ...' with flat column types."""
    fields = []
    for part in columns.split(","):
        name, type_name = part.split()
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


WEB_LOGS = _struct(
    "timestamp TIMESTAMP, source_ip STRING, destination_ip STRING, "
    "destination_hostname STRING, url_path STRING, query_string STRING, "
    "request_method STRING, referer STRING, user_agent STRING, "
    "response_code INT, response_size BIGINT, request_body STRING"
)

PROCESS_EVENTS = _struct(
    "timestamp TIMESTAMP, hostname STRING, process_id INT, process_name STRING, "
    "process_path STRING, command_line STRING, parent_process_id INT, "
    "parent_process_name STRING, user_name STRING, process_hash STRING"
)

FILE_EVENTS = _struct(
    "timestamp TIMESTAMP, hostname STRING, file_path STRING, file_name STRING, "
    "file_hash STRING, file_size BIGINT, action STRING, process_name STRING, "
    "process_id INT"
)

NETWORK_CONNECTIONS = _struct(
    "timestamp TIMESTAMP, hostname STRING, process_name STRING, process_id INT, "
    "local_address STRING, local_port INT, remote_address STRING, remote_port INT, "
    "protocol STRING, direction STRING, bytes_sent BIGINT, bytes_received BIGINT"
)

# Union of the three detection shapes written to and read from the chain
# topic: per request, per window, and per window with activity bounds.
ATTACK_CHAIN_RECORD = _struct(
    "window_time TIMESTAMP, detection_time TIMESTAMP, hostname STRING, "
    "source_ip STRING, threat_actor STRING, risk_score INT, url_path STRING, "
    "query_string STRING, referer STRING, exploit_count BIGINT, "
    "webshell_count BIGINT, key_theft_count BIGINT, c2_count BIGINT, "
    "source_ips STRING, earliest_activity TIMESTAMP, latest_activity TIMESTAMP, "
    "total_events BIGINT, affected_processes STRING, ioc_context STRING"
)

LOG_MESSAGES = _struct(
    "topic STRING, msg_partition INT, msg_offset BIGINT, msg_time TIMESTAMP, "
    "msg_key STRING, value STRING"
)

THREAT_INTEL = _struct("source_ip STRING, threat_actor STRING")
IOC_HASHES = _struct("file_hash STRING, webshell_name STRING")
REQUEST_MODEL = _struct("feature STRING, weight DOUBLE")

# Topic name -> schema of its records.
TOPIC_SCHEMAS = {
    "web-logs": WEB_LOGS,
    "process-events": PROCESS_EVENTS,
    "file-events": FILE_EVENTS,
    "network-connections": NETWORK_CONNECTIONS,
    "attack-chains": ATTACK_CHAIN_RECORD,
}

# Typed table name -> topic it arrives on.
TABLE_TOPICS = {
    "web_logs": "web-logs",
    "process_events": "process-events",
    "file_events": "file-events",
    "network_connections": "network-connections",
}

# Per-request detection (instant detection sink).
INSTANT_DETECTION = _struct(
    "detection_time TIMESTAMP, hostname STRING, source_ip STRING, "
    "threat_actor STRING, risk_score INT, url_path STRING, query_string STRING, "
    "referer STRING, ioc_context STRING"
)

# Per-window attack chain (chain sink).
ATTACK_CHAIN = _struct(
    "window_time TIMESTAMP, hostname STRING, threat_actor STRING, risk_score INT, "
    "exploit_count BIGINT, webshell_count BIGINT, key_theft_count BIGINT, "
    "c2_count BIGINT, detection_time TIMESTAMP, source_ips STRING, ioc_context STRING"
)

# Analytics metric row.
ANALYTICS_METRIC = _struct(
    "window_time TIMESTAMP, analysis_type STRING, threat_actor STRING, "
    "hostname STRING, metric_name STRING, metric_value DOUBLE, details STRING"
)

# Prioritised alert.
CRITICAL_ALERT = _struct(
    "detection_window TIMESTAMP, hostname STRING, threat_actor STRING, "
    "risk_score INT, priority STRING, chain_status STRING, alert_title STRING, "
    "exploit_attempts BIGINT, webshells_deployed BIGINT, key_theft_attempts BIGINT, "
    "c2_connections BIGINT, ioc_details STRING, alert_generated_at TIMESTAMP"
)


def column_names(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields]
