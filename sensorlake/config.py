"""Default settings of the pipeline, gathered in one frozen object."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class PipelineConfig:
    """Pipeline settings; ``DEFAULTS`` holds the production values."""

    # Topic routing: MQTT filter of the messages that carry telemetry.
    topic_filter: str = "sensors/#"
    # Risk score: min(1, max(0, temperature - threshold) / temperature_scale
    #                  + vibration / vibration_scale).
    risk_temperature_threshold: float = 80.0
    risk_temperature_scale: float = 40.0
    risk_vibration_scale: float = 10.0
    # Lineage tag written on every enriched record.
    ingest_source: str = "eks-iot-processor"
    # Silver physical ranges.
    temperature_min: float = -50.0
    temperature_max: float = 200.0
    # Gold windows.
    window_duration: str = "5 minutes"
    window_slide: str = "1 minute"
    watermark_delay: str = "10 minutes"
    # Training.
    label_threshold: float = 0.7
    train_window_days: int = 7
    split_seed: int = 42
    test_fraction: float = 0.2
    num_trees_grid: tuple = (50, 100)
    max_depth_grid: tuple = (5, 10)
    cv_folds: int = 3
    cv_parallelism: int = 2
    forest_seed: int = 42
    model_name: str = "fleet.gold.anomaly_forest"
    env: str = "dev"
    signature_rows: int = 500
    # Dashboards.
    hourly_days: int = 7
    recent_days: int = 1
    top_devices: int = 50
    recent_rows: int = 500


DEFAULTS = PipelineConfig()

# The four features the model reads, in vector order. risk_max_5m is left
# out because the label is derived from it.
FEATURE_COLUMNS = ("temp_avg_5m", "temp_std_5m", "vib_avg_5m", "pressure_avg_5m")

# The eight columns of a gold window row, in table order.
GOLD_COLUMNS = (
    "device_id",
    "temp_avg_5m",
    "temp_std_5m",
    "vib_avg_5m",
    "pressure_avg_5m",
    "risk_max_5m",
    "window_start",
    "window_end",
)

PREDICTION_KEY = ("device_id", "window_start", "window_end")

PREDICTION_COLUMNS = (
    "device_id",
    "window_start",
    "window_end",
    "temp_avg_5m",
    "temp_std_5m",
    "vib_avg_5m",
    "pressure_avg_5m",
    "risk_max_5m",
    "is_anomaly",
    "anomaly_score",
    "scored_at",
)
