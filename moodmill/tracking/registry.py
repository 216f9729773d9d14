"""The model registry: numbered versions per model name, and aliases that point at them."""

from __future__ import annotations

import hashlib
import json
import logging
import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat, explode, lit, when

from moodmill.functions import strict_json
from moodmill.operators import layout, skew
from moodmill.sources import folders
from moodmill.sources.outputs import OutputTable
from moodmill.sources.tables import SCHEMAS

log = logging.getLogger(__name__)

DEFAULT_ALIAS = "staging"

_VERSION_COLUMNS = (
    "registration_id",
    "model_name",
    "model_version",
    "model_uri",
    "model_alias",
)
_ALIAS_KEY = ("model_name", "model_alias")
_MODEL_REF_PATTERN = re.compile(
    r"models:/(?P<name>.+)(?:@(?P<alias>[^/@]+)|/(?P<version>latest|\d+))"
)


def validate_registrations(
    registrations_df: DataFrame, runs_df: DataFrame
) -> DataFrame:
    """Add each registration's ``model_uri`` and rejection ``reason`` (null if valid)."""
    info = col("_info")
    reason = (
        when(col("model_info").isNull(), "missing_info")
        .when(~col("is_object"), "not_a_json_object")
        .when(col("run_id").isNull(), "no_run_id")
        .when(col("model_path").isNull(), "no_model_path")
        .when(col("is_known").isNull(), "unknown_run")
    )
    parsed_df = registrations_df.withColumn(
        "_info",
        strict_json.parse_object_fields(col("model_info"), "run_id", "model_path"),
    )
    parsed_df = parsed_df.select(
        *registrations_df.columns,
        info.isNotNull().alias("is_object"),
        strict_json.as_string(info["run_id"]).alias("run_id"),
        strict_json.as_string(info["model_path"]).alias("model_path"),
    )
    # Salt the join to handle skew: most registrations may have a null or identical run_id.
    known_runs_df = runs_df.select("run_id", lit(True).alias("is_known"))
    uri = concat(lit("runs:/"), "run_id", lit("/"), "model_path")
    return (
        skew.salted_join(parsed_df, known_runs_df, "run_id", "registration_id", "left")
        .select(
            *registrations_df.columns, uri.alias("model_uri"), reason.alias("reason")
        )
        .fillna({"model_alias": DEFAULT_ALIAS})
    )


def assign_versions(
    validated_df: DataFrame, existing_df: DataFrame | None = None
) -> DataFrame:
    """Assign version numbers to valid registrations in request order.

    Registrations already in ``existing_df`` are skipped. Numbering continues from each model's latest version.
    """
    valid_df = validated_df.filter(col("reason").isNull()).drop("model_info", "reason")
    if existing_df is None:
        valid_df = valid_df.withColumn("last_version", lit(0))
    else:
        last_versions_df = existing_df.groupBy("model_name").agg(
            F.max("model_version").alias("last_version")
        )
        valid_df = (
            valid_df.join(existing_df, "registration_id", "left_anti")
            .join(layout.broadcast_if_small(last_versions_df), "model_name", "left")
            .fillna({"last_version": 0})
        )
    numbered_df = layout.with_row_number(
        valid_df, "model_name", ("requested_at", "registration_id"), "number"
    )
    version = (col("last_version") + col("number") + 1).cast("int")
    return numbered_df.withColumn("model_version", version).select(*_VERSION_COLUMNS)


def latest_version_per_alias(versions_df: DataFrame) -> DataFrame:
    """Return the latest registered version for each model name and alias."""
    return layout.latest_per_key(versions_df, _ALIAS_KEY, ["model_version"])


def resolve_references(versions_df: DataFrame) -> DataFrame:
    """Resolve each ``model_ref`` (every alias and each model's ``latest``) to a version and URI."""
    ref_prefix = concat(lit("models:/"), "model_name")
    refs = array(
        concat(ref_prefix, lit("@"), "model_alias"), concat(ref_prefix, lit("/latest"))
    )
    candidates_df = versions_df.select(
        "model_name", explode(refs).alias("model_ref"), "model_version", "model_uri"
    )
    return layout.latest_per_key(
        candidates_df, ["model_name", "model_ref"], ["model_version"]
    )
