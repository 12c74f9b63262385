"""sensorlake: device-telemetry analytics on Apache Spark.

Raw MQTT sensor messages are routed, validated and risk-scored, refined
through bronze, silver and gold tables, summarised into sliding-window
features per device, scored by a class-weighted random-forest anomaly
model, merged into a predictions table and served as dashboard views.

Every transformation is a ``DataFrame -> DataFrame`` function built from
Spark SQL built-ins, so the same code runs in batch jobs and in Structured
Streaming queries.
"""

__version__ = "0.1.0"
