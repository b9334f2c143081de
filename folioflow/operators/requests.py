"""Advice requests: effective risk class and the reason a request is served or not."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.keys import time_then_int_nulls_last
from ..functions.rules import is_valid_horizon
from .clients import first_profiles

INVALID = "invalid_request"
NO_RECOMMENDATIONS = "no_recommendations"
NO_MATCH = "no_match_for_risk"
OK = "ok"
STATUSES = (INVALID, NO_RECOMMENDATIONS, NO_MATCH, OK)


def resolve_requests(requests: DataFrame, profiles: DataFrame) -> DataFrame:
    """Each request with its client's first profile and its effective risk class.

    An explicit risk wins, 0 included; otherwise the profile, NULL for an
    unknown client.
    """
    prof = first_profiles(profiles).select("client_id", F.col("risk_profile").alias("profile"))
    return (requests.join(prof, "client_id", "left")
            .select("request_id", "client_id", "profile",
                    F.coalesce("risk", "profile").alias("resolved_risk"),
                    "amount", "months"))


def client_facts(profiles: DataFrame, holdings: DataFrame | None,
                 recommendations: DataFrame) -> DataFrame:
    """Per client id: known, first profile, holds lots, has recommendations.

    The three inputs are projected to one shape and reduced in a single hash
    aggregation that combines map-side, so large accounts shrink before the
    shuffle.  Without ``holdings``, no client counts as holding lots.  The first profile is ``min_by`` over the packed (load time,
    class with NULL last) key, which only profile rows carry.
    """
    no, yes = F.lit(False), F.lit(True)
    none_int = F.lit(None).cast("int")
    none_key = F.lit(None).cast("decimal(38,0)")
    order = time_then_int_nulls_last(F.col("loaded_at"), F.col("risk_profile"))
    flags = (profiles.select("client_id", yes.alias("known"), no.alias("holds"),
                             no.alias("recommended"), F.col("risk_profile").alias("p"),
                             order.alias("k"))
             .unionByName(recommendations.select("client_id", no.alias("known"), no.alias("holds"),
                                                 yes.alias("recommended"), none_int.alias("p"),
                                                 none_key.alias("k"))))
    if holdings is not None:
        flags = flags.unionByName(holdings.select(
            "client_id", no.alias("known"), yes.alias("holds"), no.alias("recommended"),
            none_int.alias("p"), none_key.alias("k")))
    return (flags.where(F.col("client_id").isNotNull()).groupBy("client_id")
            .agg(F.bool_or("known").alias("known"), F.min_by("p", "k").alias("profile"),
                 F.bool_or("holds").alias("holds"),
                 F.bool_or("recommended").alias("recommended")))


def risk_classes(recommendations: DataFrame) -> DataFrame:
    """Distinct (client_id, class) pairs offered by the recommendations."""
    return (recommendations.where(F.col("volatility").isNotNull())
            .select("client_id", F.col("volatility").alias("resolved_risk"))
            .distinct().withColumn("class_match", F.lit(True)))


def status_from_facts(requests: DataFrame, facts: DataFrame, classes: DataFrame) -> DataFrame:
    """Request status from precomputed ``client_facts`` and ``risk_classes``.

    Works on a static or a streaming ``requests`` DataFrame.
    """
    resolved = (requests.join(facts, "client_id", "left")
                .withColumn("resolved_risk", F.coalesce("risk", "profile")))
    joined = resolved.join(classes, ["client_id", "resolved_risk"], "left")
    status = (F.when(~F.coalesce(F.col("known"), F.lit(False))
                     | F.col("amount").isNull() | (F.col("amount") < 0)
                     | ~F.coalesce(is_valid_horizon(F.col("months")), F.lit(False)),
                     F.lit(INVALID))
              .when(~F.coalesce(F.col("recommended"), F.lit(False)), F.lit(NO_RECOMMENDATIONS))
              .when(F.col("class_match").isNull(), F.lit(NO_MATCH))
              .otherwise(F.lit(OK)))
    return joined.select(
        "request_id", "client_id", F.col("resolved_risk").cast("int").alias("resolved_risk"),
        status.alias("status"),
        F.coalesce(F.col("holds"), F.lit(False)).alias("has_holdings"),
        "amount", "months")


def request_status(requests: DataFrame, profiles: DataFrame, holdings: DataFrame | None,
                   recommendations: DataFrame) -> DataFrame:
    """Every request with its resolved risk, status and whether the client holds lots.

    Status is the first of: ``invalid_request`` (unknown client, missing or
    negative amount, horizon other than 1, 3 or 6), ``no_recommendations``,
    ``no_match_for_risk`` (no recommendation whose class equals the resolved
    risk; NULL never matches), ``ok``.  Carries ``amount`` and ``months`` on.
    """
    return status_from_facts(requests, client_facts(profiles, holdings, recommendations),
                             risk_classes(recommendations))


def ok_requests(status: DataFrame) -> DataFrame:
    """The requests that get advice: request_id, client_id, resolved_risk, amount, months."""
    return (status.where(F.col("status") == OK)
            .select("request_id", "client_id", "resolved_risk", "amount", "months"))


def status_summary(status: DataFrame) -> DataFrame:
    """Requests per status, and how many of them come from clients holding lots."""
    return status.groupBy("status").agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.count(F.when(F.col("has_holdings"), 1)).alias("n_with_holdings"))


def risk_options(recommendations: DataFrame) -> DataFrame:
    """Distinct non-NULL recommendation classes ascending, then class 0 last.

    The distinct classes are a handful of values, so numbering them with an
    unpartitioned window moves only that handful to one task.
    """
    from pyspark.sql import Window

    classes = (recommendations.where(F.col("volatility").isNotNull())
               .select(F.col("volatility").alias("risk")).distinct()
               .withColumn("_last", F.lit(0)))
    offered = classes.unionByName(
        recommendations.sparkSession.range(1).select(
            F.lit(0).cast("int").alias("risk"), F.lit(1).alias("_last")))
    w = Window.orderBy("_last", "risk")
    return offered.select(F.row_number().over(w).cast("bigint").alias("position"), "risk")


def outdated_risk(requests: DataFrame, profiles: DataFrame) -> DataFrame:
    """Requests advised at a stored risk class that the client no longer had when it asked.

    A request without a risk takes the client's first profile.  The valid one is the
    last loaded up to the request; of several loaded at once, the lowest.
    """
    loads = profiles.groupBy("client_id", "loaded_at").agg(F.min("risk_profile").alias("risk_profile"))
    first = first_profiles(profiles).select("client_id", F.col("risk_profile").alias("used_profile"))
    return (requests.where(F.col("risk").isNull()).select("request_id", "client_id", "submitted_at")
            .join(loads, "client_id").where(F.col("loaded_at") <= F.col("submitted_at"))
            .groupBy("request_id", "client_id", "submitted_at")
            .agg(F.max_by("risk_profile", "loaded_at").alias("valid_profile"), F.max("loaded_at").alias("valid_since"))
            .join(first, "client_id").where(~F.col("used_profile").eqNullSafe(F.col("valid_profile")))
            .select("request_id", "client_id", "submitted_at", "used_profile", "valid_profile", "valid_since"))
