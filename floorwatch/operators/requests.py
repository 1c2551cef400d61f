"""Batch evaluation of a service request log, with each result as of the request's arrival time.

Joining requests to all earlier outliers would be close to a cross join. Instead, requests and
outliers are unioned and ordered by time, and the results are derived from a running count.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floorwatch.functions.clock import parse_range_micros, utc_date
from floorwatch.functions.documents import first_validation_error, parse_json_object
from floorwatch.functions.values import is_finite
from floorwatch.operators.ordering import with_running_totals, with_range_id
from floorwatch.operators.readings import filter_outliers
from floorwatch.schemas import FEATURES, READING_KEY
from floorwatch.sources.scratch import materialize

DEFAULT_LIMIT = 10
NUM_SALT_BUCKETS = 256


def parse_limit(argument: Column) -> Column:
    """Parse a request's limit, returning the default if missing and null if not 1-4 digits."""
    digits = F.regexp_extract(argument, r"\A[0-9]{1,4}\z", 0)
    return F.when(argument.isNull(), DEFAULT_LIMIT).otherwise(digits.try_cast("int"))


def validate_bodies(requests: DataFrame) -> DataFrame:
    """Validate each prediction body, adding an `error` if invalid and its features otherwise."""
    document = F.col("_document")
    parsed = parse_json_object(
        F.col("body"), dict.fromkeys(FEATURES, "double"), single_quotes=False
    )
    checks = {name: is_finite(document[name]) for name in FEATURES}
    return (
        requests.withColumn("_document", parsed)
        .withColumn("error", first_validation_error(document, checks))
        .withColumns(
            {name: F.when(F.col("error").isNull(), document[name]) for name in FEATURES}
        )
        .drop("_document")
    )


def get_route_requests(requests: DataFrame, route: str, payload_col: str) -> DataFrame:
    """Return the id, timestamp and payload of each request to `route`, deduplicated."""
    route_requests = requests.filter(F.col("route") == route)
    return route_requests.select("request_id", "received_at", payload_col).distinct()


def outliers_count_requests(requests: DataFrame, readings: DataFrame) -> DataFrame:
    """Count outliers in each request's time range, bounds inclusive; null for an invalid range."""
    route_requests = get_route_requests(requests, "outliers_count", "argument")
    age = _descending_time_key("received_at")
    range_micros = parse_range_micros(F.col("argument"))
    # A request's count is the difference between the running counts at its two range bounds.
    bounds = F.array(
        F.struct(age.alias("age"), F.lit(-1).alias("sign")),
        F.struct(
            (age + F.zeroifnull(range_micros) + 1).alias("age"), F.lit(1).alias("sign")
        ),
    )
    outliers = (
        filter_outliers(readings)
        .groupBy(_descending_time_key("record_time").alias("age"))
        .agg(F.count("*").alias("outliers"))
    )
    count = F.sum(F.col("sign") * F.col("outliers_so_far"))
    return (
        _count_newer_outliers(
            outliers, route_requests.select("request_id", "argument", F.inline(bounds))
        )
        .filter("outliers = 0")
        .groupBy("request_id", "argument")
        .agg(F.when(range_micros.isNotNull(), count).alias("outliers_count"))
        .withColumnRenamed("argument", "time_range")
    )


def latest_anomalies_requests(requests: DataFrame, readings: DataFrame) -> DataFrame:
    """Return the latest outliers as of each request, up to its limit; none for an invalid limit."""
    route_requests = get_route_requests(
        requests, "latest_anomalies", "argument"
    ).select(
        "request_id",
        _descending_time_key("received_at").alias("age"),
        parse_limit(F.col("argument")).alias("wanted"),
    )
    outliers = filter_outliers(readings).select(
        *READING_KEY,
        _descending_time_key("record_time").alias("age"),
        F.lit(1).alias("outliers")
    )
    merged_df = materialize(
        _count_newer_outliers(outliers, route_requests, "station_id"), "ranked-outliers"
    )
    ranked_df = merged_df.filter("outliers > 0").selectExpr(
        *READING_KEY, "outliers_so_far AS rank"
    )
    lookups = (
        merged_df.filter("wanted > 0")
        .withColumn("position", F.explode(F.sequence(F.lit(1), "wanted")))
        .select(
            "request_id",
            "position",
            (F.col("outliers_so_far") + F.col("position")).alias("rank"),
            F.pmod(F.hash("request_id"), F.lit(NUM_SALT_BUCKETS)).alias("salt"),
        )
    )
    # Salt the join to avoid skew, since many requests may match the same few outliers.
    # Each outlier is replicated only to the salt buckets that reference it.
    salted_df = lookups.select("rank", "salt").distinct().join(ranked_df, "rank")
    return lookups.join(salted_df, ["rank", "salt"]).select(
        "request_id", "position", *READING_KEY
    )


def request_outcomes(requests: DataFrame) -> DataFrame:
    """Count requests per UTC day, route and outcome ('ok' or the error type)."""
    route = F.col("route")
    argument = F.col("argument")
    error = (
        F.when(route == "predict", F.col("error"))
        .when(
            (route == "outliers_count") & parse_range_micros(argument).isNull(),
            "invalid_range",
        )
        .when(
            (route == "latest_anomalies") & parse_limit(argument).isNull(),
            "invalid_limit",
        )
    )
    return (
        validate_bodies(requests)
        .groupBy(
            utc_date("received_at").alias("received_date"),
            "route",
            F.coalesce(error, F.lit("ok")).alias("outcome"),
        )
        .agg(F.count_distinct("request_id").alias("requests"))
    )


def _descending_time_key(time_col: str) -> Column:
    """Return a sort key that orders later timestamps first."""
    return -F.unix_micros(time_col)


def _count_newer_outliers(
    outliers: DataFrame, probes: DataFrame, *tiebreakers: str
) -> DataFrame:
    """Union outliers with probe rows and add a running outlier count ordered by `age`.

    On a probe row, `outliers` is 0 and `outliers_so_far` is the number of newer outliers.
    """
    merged_df = outliers.withColumn("request_id", F.lit(0)).unionByName(
        probes.withColumns(
            {"outliers": F.lit(0)} | dict.fromkeys(tiebreakers, F.lit(""))
        ),
        allowMissingColumns=True,
    )
    # Materialize the union: it is much smaller than the readings and is scanned several times.
    merged_df = materialize(merged_df, "outliers-and-requests")
    order = ["age", "outliers", *tiebreakers, "request_id"]
    return with_running_totals(with_range_id(merged_df, order), ["outliers"], order)
