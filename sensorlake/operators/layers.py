"""Medallion layers: typed bronze records, range-checked silver, gold window features."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.config import DEFAULTS
from sensorlake.functions.json_rules import STRICT_JSON_OPTIONS, accept_repeated_keys, json_skeleton, strict_json_shape
from sensorlake.functions.measures import parse_event_time

ENRICHED_FIELDS = (
    ("device_id", "string"),
    ("event_time", "string"),
    ("temperature", "double"),
    ("vibration", "double"),
    ("pressure", "double"),
    ("risk_score", "double"),
    ("ingest_source", "string"),
)

BRONZE_COLUMNS = (
    "record_id",
    "device_id",
    "event_time",
    "temperature",
    "vibration",
    "pressure",
    "risk_score",
    "ingest_source",
    "event_time_ts",
    "ingest_ts",
)

# Text fields are read as variants so that a value of another JSON type (a
# number where a string belongs) can be told apart and set to null.
# Every field is read as a variant: the last of a repeated key wins, any JSON
# value fits (so only broken syntax flags a record) and each value's JSON type
# decides whether it is kept.
_FIELDS_AS_VARIANTS = ", ".join(f"{n} variant" for n, _ in ENRICHED_FIELDS) + ", _corrupt_record string"
_NUMBER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"


def bronze_events(
    records: DataFrame,
    ingest_ts: Column | None = None,
    value: str = "record_value",
    keep: tuple = ("record_id",),
) -> DataFrame:
    """Parse enriched stream records into the typed bronze layout.

    A record that is not exactly one JSON object gives nulls in all seven
    fields; within an object, a field that is absent, null or of the wrong
    JSON type is null. ``event_time_ts`` is ``event_time`` read as an
    ISO-8601 date-time (UTC when no offset is given); ``ingest_ts`` is the
    processing time, one value for the whole run unless given. ``keep``
    names the record columns carried in front of the parsed fields.
    """
    accept_repeated_keys(records.sparkSession)
    text = F.col(value).cast("string")
    keep = list(keep)
    # Parse once per record in a projection; emit the typed row through
    # ``inline`` so later filters (silver's checks) cannot be pushed below
    # it and re-run the parse.
    staged = records.select(
        *keep,
        text.alias("_text"),
        F.from_json(text, _FIELDS_AS_VARIANTS, STRICT_JSON_OPTIONS).alias("_v"),
        json_skeleton(text).alias("_skel"),
    )
    parsed_ok = F.col("_v").isNotNull() & F.col("_v")["_corrupt_record"].isNull()
    checked = staged.select(
        *keep,
        *[F.col("_v")[n].alias(f"_v_{n}") for n, _ in ENRICHED_FIELDS],
        *[F.schema_of_variant(F.col("_v")[n]).alias(f"_t_{n}") for n, _ in ENRICHED_FIELDS],
        (
            parsed_ok
            & F.coalesce(strict_json_shape(F.col("_text"), F.col("_skel")), F.lit(False))
            & F.col("_skel").startswith("{")
        ).alias("_object"),
    )

    def field(name, kind):
        v, t = F.col(f"_v_{name}"), F.col(f"_t_{name}")
        if kind == "string":
            return F.when(F.col("_object") & (t == "STRING"), F.variant_get(v, "$", "string"))
        return F.when(F.col("_object") & t.rlike(_NUMBER_TYPES), F.try_variant_get(v, "$", "double"))

    fields = [field(n, t).alias(n) for n, t in ENRICHED_FIELDS]
    parsed = checked.select(*keep, F.inline(F.array(F.struct(*fields))))
    return parsed.select(
        *keep,
        *[n for n, _ in ENRICHED_FIELDS],
        parse_event_time(F.col("event_time")).alias("event_time_ts"),
        (ingest_ts if ingest_ts is not None else F.current_timestamp()).alias("ingest_ts"),
    )


def silver_condition(
    temperature_min: float = DEFAULTS.temperature_min,
    temperature_max: float = DEFAULTS.temperature_max,
) -> Column:
    """Identified device, valid event time, measures within physical ranges.

    Nulls fail. NaN orders above every number, so a NaN temperature fails the
    upper bound while a NaN vibration or pressure passes ``>= 0``.
    """
    cond = (
        F.col("device_id").isNotNull()
        & F.col("event_time_ts").isNotNull()
        & F.col("temperature").between(F.lit(temperature_min), F.lit(temperature_max))
        & (F.col("vibration") >= F.lit(0.0))
        & (F.col("pressure") >= F.lit(0.0))
    )
    return F.coalesce(cond, F.lit(False))


# Silver checks in the order they are reported, with the reason a row fails.
SILVER_CHECKS = (
    "missing_device_id",
    "bad_event_time",
    "temperature_out_of_range",
    "bad_vibration",
    "bad_pressure",
)


def silver_failure(
    temperature_min: float = DEFAULTS.temperature_min,
    temperature_max: float = DEFAULTS.temperature_max,
) -> Column:
    """The first silver check a bronze row fails, or null when it passes."""
    temperature_ok = F.coalesce(
        F.col("temperature").between(F.lit(temperature_min), F.lit(temperature_max)), F.lit(False)
    )
    return (
        F.when(F.col("device_id").isNull(), F.lit("missing_device_id"))
        .when(F.col("event_time_ts").isNull(), F.lit("bad_event_time"))
        .when(~temperature_ok, F.lit("temperature_out_of_range"))
        .when(~F.coalesce(F.col("vibration") >= F.lit(0.0), F.lit(False)), F.lit("bad_vibration"))
        .when(~F.coalesce(F.col("pressure") >= F.lit(0.0), F.lit(False)), F.lit("bad_pressure"))
    )


def silver_rejects_daily(bronze: DataFrame, arrival: str = "broker_ts") -> DataFrame:
    """Per UTC day of arrival and failed check: bronze rows silver drops,
    all bronze rows of the day, and the share dropped.

    One aggregate over (day, outcome) with partial aggregation; the day total
    is a window sum over that small result.
    """
    from pyspark.sql import Window

    day = F.date_from_unix_date(F.floor(F.unix_seconds(F.col(arrival)) / 86400).cast("int"))
    per_outcome = bronze.groupBy(day.alias("day"), silver_failure().alias("failed_check")).agg(
        F.count(F.lit(1)).alias("dropped")
    )
    return (
        per_outcome.withColumn("records", F.sum("dropped").over(Window.partitionBy("day")))
        .filter(F.col("failed_check").isNotNull())
        .select(
            "day",
            "failed_check",
            "dropped",
            "records",
            (F.col("dropped") / F.col("records")).alias("drop_rate"),
        )
        .orderBy("day", "failed_check")
    )


def silver_clean(bronze: DataFrame) -> DataFrame:
    """Bronze rows that pass every silver check, unchanged."""
    return bronze.filter(silver_condition())


def window_measures() -> list[Column]:
    """The aggregates of one device and window."""
    return [
        F.avg("temperature").alias("temp_avg_5m"),
        F.stddev_samp("temperature").alias("temp_std_5m"),
        F.avg("vibration").alias("vib_avg_5m"),
        F.avg("pressure").alias("pressure_avg_5m"),
        F.max("risk_score").alias("risk_max_5m"),
    ]


def device_window_features(
    silver: DataFrame,
    window_duration: str = DEFAULTS.window_duration,
    slide: str | None = DEFAULTS.window_slide,
) -> DataFrame:
    """Per device and time window: temperature mean and sample deviation,
    vibration and pressure means, peak risk.

    Windows cover ``[start, start + window_duration)`` and start every
    ``slide`` on UTC boundaries (tumbling when ``slide`` is None or equals
    the duration). Partial aggregates are combined map-side, so the shuffle
    carries one row per device, window and task, and a device that sends a
    large share of all readings spreads over its many windows.
    """
    if slide is None or slide == window_duration:
        w = F.window("event_time_ts", window_duration)
    else:
        w = F.window("event_time_ts", window_duration, slide)
    return (
        silver.groupBy("device_id", w.alias("w"))
        .agg(*window_measures())
        .select(
            "device_id",
            "temp_avg_5m",
            "temp_std_5m",
            "vib_avg_5m",
            "pressure_avg_5m",
            "risk_max_5m",
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
        )
    )
