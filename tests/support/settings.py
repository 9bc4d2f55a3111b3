"""Spark session configuration for tests."""

# Disable automatic broadcast joins and AQE partition coalescing so small tables are planned like large ones.
CLUSTER_LIKE_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
