"""Standard runs of the raw-data and catalogue operators over a folder of stored tables."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campaign_lens.operators import browse, catalogue, traffic
from campaign_lens.operators.config_edits import edited_tables
from campaign_lens.operators.restatement import config_change_impact
from campaign_lens.operators.slices import Slice
from campaign_lens.operators.summary import build_daily_summary
from campaign_lens.plans.context import RunContext
from campaign_lens.session import new_work_dir


def data_coverage_status(spark: SparkSession, root: str) -> DataFrame:
    return browse.data_coverage(RunContext(spark, root).tables.postbacks)


def missing_sync_days_check(spark: SparkSession, root: str) -> DataFrame:
    """Gaps between a week before the first stored day and a week after the last."""
    ctx = RunContext(spark, root)
    bounds = ctx.tables.postbacks.agg(F.min("date").alias("lo"), F.max("date").alias("hi")).collect()[0]
    lo = (bounds["lo"] or ctx.as_of) - timedelta(days=7)
    hi = (bounds["hi"] or ctx.as_of) + timedelta(days=7)
    return browse.missing_days(ctx.tables.postbacks, lo, hi)


def conform_postbacks_run(spark: SparkSession, root: str) -> DataFrame:
    """Conform every stored row, write usable and quarantined rows apart, and read both back."""
    ctx = RunContext(spark, root)
    work = new_work_dir(spark, "conformed")
    conformed = browse.conform_postbacks(ctx.tables.postbacks)
    browse.write_conformed(conformed, f"{work}/rows", f"{work}/quarantine")
    back = spark.read.parquet(f"{work}/rows").unionByName(spark.read.parquet(f"{work}/quarantine"))
    return back.select(*conformed.columns)


def raw_search_first_page(spark: SparkSession, root: str) -> DataFrame:
    """First page of all current rows of configured offers, newest first."""
    ctx = RunContext(spark, root)
    return browse.raw_search_page(ctx.tables.postbacks, ctx.tables.game_configs, browse.RawSearch())


def raw_export_csv_run(spark: SparkSession, root: str) -> DataFrame:
    """Export all stored days of configured offers to one CSV file; returns the exported rows."""
    ctx = RunContext(spark, root)
    export = browse.raw_export(ctx.tables.postbacks, ctx.tables.game_configs, browse.RawSearch())
    return browse.write_export_csv(export, new_work_dir(spark, "raw-export"))


def filter_options_run(spark: SparkSession, root: str) -> DataFrame:
    ctx = RunContext(spark, root)
    slc = ctx.week_slice()
    return browse.filter_options(build_daily_summary(ctx.tables.postbacks), slc.from_date, slc.to_date)


def approx_daily_unique_installs_run(spark: SparkSession, root: str) -> DataFrame:
    return browse.approx_daily_unique_installs(RunContext(spark, root).tables.postbacks)


def approx_funnel_reach_run(spark: SparkSession, root: str) -> DataFrame:
    return browse.approx_funnel_reach(RunContext(spark, root).tables.postbacks)


def publisher_allowlist_audit_run(spark: SparkSession, root: str) -> DataFrame:
    ctx = RunContext(spark, root)
    return browse.publisher_allowlist_audit(ctx.tables.postbacks, ctx.tables.publishers)


def sync_run_log_run(spark: SparkSession, root: str) -> DataFrame:
    return browse.sync_run_log(RunContext(spark, root).tables.sync_history)


def offer_discovery_run(spark: SparkSession, root: str) -> DataFrame:
    return catalogue.offer_discovery(RunContext(spark, root).tables.postbacks)


def offers_map_run(spark: SparkSession, root: str) -> DataFrame:
    ctx = RunContext(spark, root)
    return catalogue.offers_map(ctx.tables.postbacks, ctx.tables.game_configs)


def seed_pending_configs_run(spark: SparkSession, root: str) -> DataFrame:
    """Stubs for unknown offers, appended to a copy of the config table in the work folder."""
    ctx = RunContext(spark, root)
    stubs = catalogue.seed_pending_configs(ctx.tables.postbacks, ctx.tables.game_configs)
    table = new_work_dir(spark, "configs")
    ctx.tables.game_configs.write.mode("overwrite").parquet(table)
    catalogue.append_stubs(stubs, table)
    return stubs


def config_coverage_run(spark: SparkSession, root: str) -> DataFrame:
    ctx = RunContext(spark, root)
    return catalogue.config_coverage(ctx.tables.postbacks, ctx.tables.game_configs)


def entity_labels_run(spark: SparkSession, root: str) -> DataFrame:
    ctx = RunContext(spark, root)
    return catalogue.entity_labels(ctx.tables.postbacks, ctx.tables.publishers, ctx.tables.game_configs)


def config_change_rejects_run(spark: SparkSession, root: str) -> DataFrame:
    t = RunContext(spark, root).tables
    return catalogue.config_change_rejects(t.game_configs, t.publishers, t.config_changes)


def apply_config_changes_run(spark: SparkSession, root: str) -> DataFrame:
    """Apply the batch of edits; write both new tables and the rejected edits; return the catalogue with what changed."""
    t = RunContext(spark, root).tables
    work = new_work_dir(spark, "config-changes")
    for name, table in zip(("game_configs", "publishers", "rejected"), edited_tables(t.game_configs, t.publishers, t.config_changes)):
        table.write.parquet(f"{work}/{name}")
    return catalogue.apply_config_changes(t.game_configs, t.publishers, t.config_changes)


def config_change_impact_run(spark: SparkSession, root: str) -> DataFrame:
    """What the batch of edits does to the revenue and cost of every offer over all stored days."""
    ctx = RunContext(spark, root).with_stored_summary()
    t = ctx.tables
    configs, _, _ = edited_tables(t.game_configs, t.publishers, t.config_changes)
    return config_change_impact(ctx.summary, t.game_configs, configs, t.manual_overrides)


def load_configs_if_absent_run(spark: SparkSession, root: str) -> DataFrame:
    """Load create payloads into the catalogue without reset, write it, return the counts."""
    t = RunContext(spark, root).tables
    counts, table = catalogue.load_configs_if_absent(t.game_configs, t.config_changes, reset=False)
    table.write.mode("overwrite").parquet(new_work_dir(spark, "loaded-configs"))
    return counts


def rejection_reasons_run(spark: SparkSession, root: str) -> DataFrame:
    """Reasons of all rejected conversions over all stored days."""
    return traffic.rejection_reasons(RunContext(spark, root).tables.postbacks)


def unpaid_traffic_run(spark: SparkSession, root: str) -> DataFrame:
    t = RunContext(spark, root).tables
    return traffic.unpaid_traffic(t.postbacks, t.game_configs)


def slice_for(ctx: RunContext) -> Slice:
    return ctx.week_slice()
