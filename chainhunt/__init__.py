"""chainhunt: detect and analyse tool-pane exploitation in security logs with Spark.

Web, process, file and network events are flagged for exploit attempts,
webshell drops, machine-key theft and command-and-control traffic,
attributed to known actors, correlated per host and time window into
risk-scored attack chains, and turned into prioritised alerts and hourly
actor reports. Every operator is a DataFrame -> DataFrame function built
from native Spark expressions, so the same logic serves batch hunts over
stored logs and Structured Streaming jobs over live topics.
"""

__version__ = "0.1.0"
