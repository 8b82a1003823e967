"""Declared schemas of the stored tables and a lazy loader.

Schemas are always declared, never inferred, so a malformed file fails loudly
instead of silently changing column types, and Parquet column pruning and
predicate pushdown apply from the first operator.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

POSTBACK_COLUMNS = (
    "_id STRING, partnerValid BOOLEAN, valid BOOLEAN, capValid BOOLEAN, goal STRING, cid STRING, "
    "country STRING, state STRING, city STRING, offer STRING, partner STRING, advertiser STRING, "
    "time STRING, errors ARRAY<STRING>, payout DOUBLE, revenue DOUBLE, payoutBackup DOUBLE, "
    "revenueBackup DOUBLE, currency STRING, offerName STRING, advertiserName STRING"
)

SCHEMAS: dict[str, str] = {
    "postbacks": POSTBACK_COLUMNS + ", date DATE, ingest_seq BIGINT",
    "postback_pages": (
        "page_id BIGINT, fetch_id BIGINT, date DATE, skip INT, page_limit INT, probed_total BIGINT, "
        "fetched_at TIMESTAMP, body STRING"
    ),
    "game_configs": (
        "id STRING, offer_id STRING, offer_name STRING, game_type STRING, campaign_status STRING, "
        "payable_goals ARRAY<STRUCT<name: STRING, bid: DOUBLE>>, "
        "expected_funnel ARRAY<STRUCT<goal: STRING, pct: DOUBLE, time_val: DOUBLE, time_unit: STRING, "
        "payout: DOUBLE>>, "
        "publisher_kpi STRUCT<retention: ARRAY<STRUCT<dn: INT, val: DOUBLE>>, "
        "roas: ARRAY<STRUCT<dn: INT, val: DOUBLE>>>, "
        "client_kpi STRUCT<retention: ARRAY<STRUCT<dn: INT, val: DOUBLE>>, "
        "roas: ARRAY<STRUCT<dn: INT, val: DOUBLE>>>, "
        "expected_margin DOUBLE, platform STRING, notes STRING, client_notes STRING, "
        "tracking_links ARRAY<STRUCT<label: STRING, url: STRING>>, "
        "assets ARRAY<STRUCT<type: STRING, url: STRING>>, "
        "play_store STRUCT<package_name: STRING, play_store_url: STRING, app_store_url: STRING, "
        "icon_url: STRING>, configured_at STRING, updated_at STRING"
    ),
    "publishers": (
        "id STRING, publisher_id STRING, partner_name STRING, enabled BOOLEAN, game_name STRING, "
        "game_id STRING, game_type STRING, expected_margin DOUBLE"
    ),
    "manual_overrides": (
        "id STRING, date DATE, publisher_id STRING, publisher_name STRING, offer_id STRING, "
        "offer_name STRING, revenue_override DOUBLE, cost_override DOUBLE, reason STRING, notes STRING, "
        "created_at STRING, updated_at STRING, created_by STRING"
    ),
    "publisher_structures": (
        "id STRING, publisher_id STRING, offer_id STRING, offer_name STRING, version INT, status STRING, "
        "reward_steps ARRAY<STRUCT<description: STRING, goal: STRING, expected_percent: DOUBLE, "
        "time_minutes: DOUBLE, payout: DOUBLE>>, tracking_link STRING, preview_url STRING, "
        "iap_events ARRAY<STRING>, created_at STRING, live_at STRING, paused_at STRING, created_by STRING"
    ),
    "structure_commands": (
        "command_id BIGINT, structure_id STRING, command STRING, issued_at TIMESTAMP, issued_by STRING"
    ),
    "structure_clones": (
        "clone_id BIGINT, source_id STRING, target_publisher_id STRING, target_offer_id STRING, "
        "target_offer_name STRING, requested_at TIMESTAMP, requested_by STRING"
    ),
    "override_edits": (
        "edit_id BIGINT, op STRING, override_id STRING, date STRING, publisher_id STRING, offer_id STRING, "
        "revenue_override STRING, cost_override STRING, reason STRING, notes STRING, edited_at TIMESTAMP, edited_by STRING"
    ),
    "sheet_uploads": (
        "upload_id BIGINT, kind STRING, publisher_id STRING, offer_id STRING, file_name STRING, "
        "uploaded_at TIMESTAMP, uploaded_by STRING, content STRING"
    ),
    "sync_history": (
        "id STRING, started_at STRING, finished_at STRING, status STRING, date_from DATE, date_to DATE, "
        "rows_synced BIGINT, error STRING"
    ),
    "config_changes": (
        "change_id BIGINT, entity STRING, op STRING, entity_key STRING, payload STRING, "
        "changed_at TIMESTAMP, changed_by STRING"
    ),
}

DAILY_SUMMARY_SCHEMA = (
    "date DATE, partner STRING, offerName STRING, goal STRING, payout DECIMAL(18,4), "
    "conversions BIGINT, valid_conversions BIGINT, unique_installs BIGINT"
)


def schema_of(name: str) -> StructType:
    return StructType.fromDDL(SCHEMAS[name])


def table_path(root: str, name: str) -> str:
    """A table is either ``<root>/<name>.parquet`` (file or folder) or ``<root>/<name>``."""
    single = os.path.join(root, f"{name}.parquet")
    if "://" in root or os.path.exists(single):
        return single
    return os.path.join(root, name)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.schema(schema_of(name)).parquet(table_path(root, name))


@dataclass
class Tables:
    """Lazy handles on the stored tables under one root folder."""

    spark: SparkSession
    root: str
    _cache: dict[str, DataFrame] = field(default_factory=dict)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]
