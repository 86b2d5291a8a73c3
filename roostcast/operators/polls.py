"""Poll outcomes, readings and service health metrics derived from recorded weather service responses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roostcast.functions.clock import HOUR, floor_time
from roostcast.functions.json_sql import NUMBER, TEXT, Field, decode_object
from roostcast.operators.percentiles import compute_exact_percentiles
from roostcast.schemas import MEASURES, SERVICE_FIELDS

# A poll is one request plus up to three retries, triggered by no response or one of these status codes.
MAX_ATTEMPTS = 4
RETRY_STATUSES = (500, 502, 503, 504)

# Required fields of the "current" object in a response body.
CURRENT_WEATHER_FIELDS = (
    Field("observed_at", TEXT, ["time"]),
    *(Field(measure, NUMBER, [name]) for measure, name in SERVICE_FIELDS.items()),
)


def resolve_polls(responses: DataFrame) -> DataFrame:
    """Return one row per poll, taken from its first terminal (non-retryable) attempt.

    ``outcome`` is 'ok', 'bad_payload', 'http_error' or, if no attempt was terminal, 'exhausted'. The measures and
    ``observed_at`` are valid only for 'ok'. Response bodies can be large, so they are parsed before the shuffle.
    """
    is_terminal = F.expr(
        f"attempt BETWEEN 1 AND {MAX_ATTEMPTS} AND http_status NOT IN {RETRY_STATUSES}"
    )
    annotated = responses.withColumns(
        {
            "deciding_attempt": F.when(is_terminal, F.col("attempt")),
            "http_status": F.when(is_terminal, F.col("http_status")),
        }
    )
    body_sql = decode_object(
        "IF(http_status < 400, response_body, NULL)",
        CURRENT_WEATHER_FIELDS,
        within="current",
        with_faults=True,
    )
    attempts = annotated.selectExpr("*", body_sql).selectExpr(
        "poll_id",
        "struct(deciding_attempt IS NULL, attempt) AS precedence",
        "deciding_attempt",
        "http_status",
        """CASE WHEN deciding_attempt IS NULL THEN 'exhausted'
                WHEN http_status >= 400 THEN 'http_error'
                WHEN NOT body.missing_field THEN 'ok'
                ELSE 'bad_payload' END AS outcome""",
        "city",
        "requested_at",
        *(f"body.{field.column}" for field in CURRENT_WEATHER_FIELDS),
    )
    attempt_struct = F.struct(*attempts.drop("poll_id", "precedence").columns)
    return (
        attempts.groupBy("poll_id")
        .agg(F.min_by(attempt_struct, "precedence").alias("poll"))
        .select("poll_id", "poll.*")
    )


def poll_outcomes(responses: DataFrame) -> DataFrame:
    """Return each poll's outcome and whether it succeeded without a retry."""
    return resolve_polls(responses).selectExpr(
        "poll_id",
        "deciding_attempt",
        "http_status",
        "outcome",
        "outcome = 'ok' AND deciding_attempt = 1 AS ok_without_retry",
    )


def flatten_polls(responses: DataFrame, stations: DataFrame) -> DataFrame:
    """Flatten each poll into one reading, with a rejection ``reason`` if it cannot be published.

    Coordinates come from ``stations`` because the service returns those of its nearest grid point.
    """
    station_lookup = stations.selectExpr(
        "city", "lat AS latitude", "lon AS longitude", "true AS listed"
    )
    return (
        resolve_polls(responses)
        .join(station_lookup, "city", "left")
        .selectExpr(
            "poll_id",
            "http_status",
            "CASE WHEN outcome != 'ok' THEN outcome WHEN listed IS NULL THEN 'unlisted_city' END AS reason",
            "city",
            "latitude",
            "longitude",
            *MEASURES,
            "observed_at",
            "requested_at AS record_ts",
        )
    )


def summarize_service_health(responses: DataFrame) -> DataFrame:
    """Aggregate the service's calls, polls, retries, failures and latency per hour."""
    hour_start = floor_time("requested_at", HOUR).alias("hour_start")
    calls = responses.select(
        hour_start, "poll_id", "attempt", "http_status", "elapsed_ms"
    ).distinct()
    hourly_metrics = calls.groupBy("hour_start").agg(
        F.count("*").alias("calls"),
        F.count_distinct("poll_id").alias("polls"),
        F.expr("count_if(attempt > 1)").alias("retries"),
        F.expr("count_if(http_status IS NULL)").alias("no_answer"),
        F.expr("count_if(http_status BETWEEN 400 AND 499)").alias("client_errors"),
        F.expr("count_if(http_status >= 500)").alias("server_errors"),
        F.avg("elapsed_ms").alias("avg_ms"),
    )
    p95_latency = compute_exact_percentiles(
        calls, ["hour_start"], "elapsed_ms", {"p95_ms": 95}, bucket_width=1024
    )
    return hourly_metrics.join(
        p95_latency.select("hour_start", "p95_ms"), "hour_start", "left"
    )
