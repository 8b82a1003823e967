"""Standard runs of the structure, sheet-import and override-ledger jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from campaign_lens.operators import exports, override_edits, overrides, sheets, structures
from campaign_lens.operators.forecast import structure_margin_forecast
from campaign_lens.operators.payout_audit import structure_payout_audit
from campaign_lens.plans.context import RunContext
from campaign_lens.session import new_work_dir, staged


def structure_catalogue_run(spark: SparkSession, root: str) -> DataFrame:
    return structures.structure_catalogue(RunContext(spark, root).tables.publisher_structures)


def structure_stats_by_publisher_run(spark: SparkSession, root: str) -> DataFrame:
    t = RunContext(spark, root).tables
    return structures.structure_stats_by_publisher(t.publisher_structures, t.publishers)


def structure_version_diff_run(spark: SparkSession, root: str) -> DataFrame:
    return structures.structure_version_diff(RunContext(spark, root).tables.publisher_structures)


def structure_lifecycle_run(spark: SparkSession, root: str) -> DataFrame:
    """Replay the command log; write the rejected commands; return the final statuses."""
    t = RunContext(spark, root).tables
    final, rejected = structures.structure_lifecycle(t.publisher_structures, t.structure_commands)
    rejected.write.mode("overwrite").parquet(new_work_dir(spark, "lifecycle-rejects"))
    return final


def apply_structure_commands_run(spark: SparkSession, root: str) -> DataFrame:
    """Replay the command log; write the new structure table and the rejected commands; return the table."""
    t = RunContext(spark, root).tables
    table, rejected = structures.apply_structure_commands(t.publisher_structures, t.structure_commands)
    work = new_work_dir(spark, "structure-commands")
    table.write.parquet(f"{work}/structures")
    rejected.write.parquet(f"{work}/rejected")
    return spark.read.schema(table.schema).parquet(f"{work}/structures")


def apply_override_edits_run(spark: SparkSession, root: str) -> DataFrame:
    """Replay the edit log over the override ledger; write the new ledger and the rejected edits."""
    t = RunContext(spark, root).tables
    ledger, rejected = override_edits.apply_override_edits(t.manual_overrides, t.override_edits)
    work = new_work_dir(spark, "override-edits")
    ledger.write.parquet(f"{work}/ledger")
    rejected.write.parquet(f"{work}/rejected")
    return spark.read.schema(ledger.schema).parquet(f"{work}/ledger").select(*override_edits.RESULT_COLUMNS)


def structure_payout_audit_run(spark: SparkSession, root: str) -> DataFrame:
    t = RunContext(spark, root).tables
    return structure_payout_audit(t.postbacks, t.publisher_structures)


def structure_margin_forecast_run(spark: SparkSession, root: str) -> DataFrame:
    t = RunContext(spark, root).tables
    return structure_margin_forecast(t.postbacks, t.publisher_structures, t.game_configs)


def export_reward_sheets_run(spark: SparkSession, root: str) -> DataFrame:
    """Every structure's reward sheet, also written as one CSV file each."""
    sheets_of = exports.reward_sheets(RunContext(spark, root).tables.publisher_structures)
    exports.write_reward_sheets(sheets_of, f"{new_work_dir(spark, 'reward-sheets')}/csv")
    return sheets_of


def export_override_ledger_run(spark: SparkSession, root: str) -> DataFrame:
    """The override ledger as the numbered records of one CSV file, which is written too."""
    work = new_work_dir(spark, "ledger-export")
    records = exports.ledger_records(RunContext(spark, root).tables.manual_overrides, f"{work}/sorted")
    exports.write_ledger_csv(records, f"{work}/csv")
    return records


def import_reward_sheets_run(spark: SparkSession, root: str) -> DataFrame:
    """Parse reward sheets; write the rejected files with their row errors; return the steps."""
    t = RunContext(spark, root).tables
    steps, rejected = sheets.import_reward_sheets(t.sheet_uploads)
    rejected.write.mode("overwrite").parquet(new_work_dir(spark, "reward-rejects"))
    return steps


def import_funnel_sheets_run(spark: SparkSession, root: str) -> DataFrame:
    return sheets.import_funnel_sheets(RunContext(spark, root).tables.sheet_uploads)


def import_override_sheets_run(spark: SparkSession, root: str) -> DataFrame:
    """Parse override sheets; write skipped-row counts per upload; return the kept rows."""
    t = RunContext(spark, root).tables
    rows, skipped = sheets.import_override_sheets(t.sheet_uploads)
    skipped.write.mode("overwrite").parquet(new_work_dir(spark, "override-skips"))
    return rows


def upsert_overrides_run(spark: SparkSession, root: str) -> DataFrame:
    """Upsert imported overrides; write the new ledger and the rejected rows; return the key table."""
    t = RunContext(spark, root).tables
    result, ledger, rejected = overrides.upsert_overrides(t.manual_overrides, t.sheet_uploads)
    work = new_work_dir(spark, "override-upsert")
    ledger.write.mode("overwrite").parquet(f"{work}/ledger")
    rejected.write.mode("overwrite").parquet(f"{work}/rejected")
    return result


def _extended_structures(structures_now: DataFrame, new: DataFrame, purpose: str) -> str:
    """A copy of the structure table with new rows appended; columns that they lack are null.  Returns its folder."""
    table = f"{new_work_dir(new.sparkSession, purpose)}/structures"
    both = structures_now.unionByName(new.select(*[c for c in new.columns if c in structures_now.columns]), allowMissingColumns=True)
    both.write.parquet(table)
    return table


def create_structure_versions_run(spark: SparkSession, root: str) -> DataFrame:
    """New pending versions from accepted reward sheets, appended to a copy of the structure table."""
    t = RunContext(spark, root).tables
    steps, _ = sheets.import_reward_sheets(t.sheet_uploads)
    created = staged(structures.create_structure_versions(t.publisher_structures, steps, t.sheet_uploads), "new-versions")
    _extended_structures(t.publisher_structures, created, "created-structures")
    return created.select("upload_id", "publisher_id", "offer_id", "version", "status", "step_count", "total_payout")


def clone_structures_run(spark: SparkSession, root: str) -> DataFrame:
    """Copies of structures for other pairs, appended to a copy of the structure table; rejected requests are written."""
    t = RunContext(spark, root).tables
    copies, rejected = structures.clone_structures(t.publisher_structures, t.structure_clones)
    copies = staged(copies, "structure-copies")
    _extended_structures(t.publisher_structures, copies, "cloned-structures")
    rejected.write.parquet(f"{new_work_dir(spark, 'clone-rejects')}/rows")
    return copies.select(
        "clone_id", "publisher_id", "offer_id", "offer_name", "version", "status", "reward_steps", "tracking_link", "preview_url", "iap_events",
        "created_by",
    )


def override_ledger_search_run(spark: SparkSession, root: str) -> DataFrame:
    """The whole override ledger, newest first."""
    return overrides.override_ledger_search(RunContext(spark, root).tables.manual_overrides)


def override_ledger_metrics_run(spark: SparkSession, root: str) -> DataFrame:
    return overrides.override_ledger_metrics(RunContext(spark, root).tables.manual_overrides)
