"""Versioned reward structures per (publisher, offer): catalogue, per-publisher
stats, version diffs, new versions from sheets, and the lifecycle replay."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campaign_lens.functions.text import blank_as_null
from campaign_lens.functions.timefmt import utc_text
from campaign_lens.operators.pricing import dimension_join

PAIR = ("publisher_id", "offer_id")


def structure_catalogue(structures: DataFrame) -> DataFrame:
    """Per pair: sorted versions and the current one (highest live, else highest)."""
    steps_payout = F.aggregate(
        F.coalesce(F.col("reward_steps"), F.array()), F.lit(0.0), lambda acc, s: acc + F.coalesce(s["payout"], F.lit(0.0))
    )
    current = F.struct(
        F.col("version").alias("version"),
        F.col("status").alias("status"),
        F.coalesce(F.size("reward_steps"), F.lit(0)).alias("step_count"),
        steps_payout.alias("total_payout"),
        F.coalesce(F.size("iap_events"), F.lit(0)).alias("iap_count"),
    )
    agg = structures.groupBy(*PAIR).agg(
        F.array_sort(F.collect_list("version")).alias("versions"),
        F.max_by(current, F.struct((F.col("status") == "live").alias("l"), F.col("version"))).alias("c"),
    )
    return agg.select(
        *PAIR,
        "versions",
        F.col("c.version").alias("current_version"),
        F.col("c.status").alias("current_status"),
        F.greatest(F.col("c.step_count"), F.lit(0)).cast("int").alias("step_count"),
        F.col("c.total_payout").alias("total_payout"),
        F.greatest(F.col("c.iap_count"), F.lit(0)).cast("int").alias("iap_count"),
    )


def structure_stats_by_publisher(structures: DataFrame, publishers: DataFrame) -> DataFrame:
    """Per publisher: distinct live games and pending, paused and total structure counts."""
    s = structures.withColumn("publisher_id", F.trim("publisher_id"))
    stats = s.groupBy("publisher_id").agg(
        F.count_distinct(F.when(F.col("status") == "live", F.col("offer_id"))).alias("live_games"),
        F.count_if(F.col("status") == "pending").alias("pending"),
        F.count_if(F.col("status") == "paused").alias("paused"),
        F.count(F.lit(1)).alias("total"),
    )
    names = publishers.groupBy(F.trim("publisher_id").alias("publisher_id")).agg(
        F.min(F.trim("partner_name")).alias("name")
    )
    joined = names.join(stats, on="publisher_id", how="full_outer")
    zero = F.lit(0).cast("bigint")
    return joined.select(
        "publisher_id",
        "name",
        *[F.coalesce(F.col(c), zero).cast("bigint").alias(c) for c in ("live_games", "pending", "paused", "total")],
    ).orderBy(F.col("total").desc(), F.col("name").asc_nulls_last(), "publisher_id")


def structure_version_diff(structures: DataFrame) -> DataFrame:
    """Consecutive versions of each pair compared step by step, matched by goal."""
    w = Window.partitionBy(*PAIR).orderBy("version")
    pairs = structures.select(*PAIR, F.col("version").alias("to_version"), F.lag("version").over(w).alias("from_version")).where(
        F.col("from_version").isNotNull()
    )
    steps = structures.select(*PAIR, "version", F.posexplode("reward_steps").alias("pos", "s")).where(F.col("s.goal").isNotNull())
    first = steps.groupBy(*PAIR, "version", F.col("s.goal").alias("goal")).agg(
        F.min_by(
            F.struct(
                F.col("s.description").alias("description"),
                F.col("s.expected_percent").alias("expected_percent"),
                F.col("s.time_minutes").alias("time_minutes"),
                F.col("s.payout").alias("payout"),
            ),
            F.col("pos"),
        ).alias("v")
    )
    new = pairs.join(first.withColumnRenamed("version", "to_version").withColumnRenamed("v", "new"), on=[*PAIR, "to_version"])
    old = pairs.join(first.withColumnRenamed("version", "from_version").withColumnRenamed("v", "old"), on=[*PAIR, "from_version"])
    both = new.join(old, on=[*PAIR, "from_version", "to_version", "goal"], how="full_outer")
    change = (
        F.when(F.col("old").isNull(), "added")
        .when(F.col("new").isNull(), "removed")
        .when(F.col("new").eqNullSafe(F.col("old")), "same")
        .otherwise("changed")
    )
    return both.select(*PAIR, "from_version", "to_version", "goal", change.alias("change"))


def _numbered(requests: DataFrame, structures: DataFrame, order: list[str]) -> DataFrame:
    """``requests`` with the ``version`` that each gets: they continue from their pair's highest one in ``order``."""
    top = structures.groupBy(*PAIR).agg(F.max("version").alias("_top"))
    place = F.row_number().over(Window.partitionBy(*PAIR).orderBy(*order))
    joined = dimension_join(requests, top, on=list(PAIR), how="left")
    return joined.withColumn("version", (F.coalesce("_top", F.lit(0)) + place).cast("int")).drop("_top")


def create_structure_versions(structures: DataFrame, steps: DataFrame, uploads: DataFrame) -> DataFrame:
    """New pending versions from accepted reward sheets, numbered after each pair's highest version.

    Columns of the structure table, with ``upload_id``, ``step_count`` and ``total_payout``; a new
    version takes its offer's name from the pair's latest one.
    """
    accepted = uploads.join(steps.select("upload_id").distinct(), on="upload_id", how="left_semi").where(
        F.col("publisher_id").isNotNull() & F.col("offer_id").isNotNull()
    )
    names = structures.groupBy(*PAIR).agg(F.max_by("offer_name", "version").alias("offer_name"))
    numbered = dimension_join(_numbered(accepted, structures, ["uploaded_at", "upload_id"]), names, on=list(PAIR), how="left")
    per_upload = steps.groupBy("upload_id").agg(
        F.array_sort(
            F.collect_list(
                F.struct("step", "description", "goal", "expected_percent", "time_minutes", "payout")
            )
        ).alias("_steps")
    )
    out = numbered.join(per_upload, on="upload_id")
    return out.select(
        "upload_id",
        F.concat(F.lit("st-upload-"), F.col("upload_id").cast("string")).alias("id"),
        *PAIR,
        "offer_name",
        "version",
        F.lit("pending").alias("status"),
        F.transform("_steps", lambda s: s.dropFields("step")).alias("reward_steps"),
        F.array().cast("array<string>").alias("iap_events"),
        utc_text("uploaded_at").alias("created_at"),
        F.col("uploaded_by").alias("created_by"),
        F.size("_steps").cast("int").alias("step_count"),
        F.aggregate("_steps", F.lit(0.0), lambda acc, s: acc + F.coalesce(s["payout"], F.lit(0.0))).alias("total_payout"),
    )


def clone_structures(structures: DataFrame, clones: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(copies, rejected)`` of requests to copy a structure to a (publisher, offer) pair.

    A copy is pending and numbered after the target pair's highest version; it keeps the source's
    steps, links and events.  Copies have the columns of the structure table and ``clone_id``.
    """
    asked = clones.select(
        "clone_id", F.trim("source_id").alias("source_id"), blank_as_null("target_publisher_id").alias("publisher_id"),
        blank_as_null("target_offer_id").alias("offer_id"), blank_as_null("target_offer_name").alias("_name"), "requested_at", "requested_by",
    )
    kept = ("offer_name", "reward_steps", "tracking_link", "preview_url", "iap_events")
    sources = structures.select(F.col("id").alias("source_id"), *kept, F.lit(True).alias("_known"))
    joined = asked.join(sources, on="source_id", how="left")
    reason = (
        F.when(F.col("_known").isNull(), "unknown_source")
        .when(F.col("publisher_id").isNull(), "missing_publisher_id")
        .when(F.col("offer_id").isNull(), "missing_offer_id")
    )
    checked = joined.withColumn("reason", reason)
    copies = _numbered(checked.where("reason is null"), structures, ["requested_at", "clone_id"]).withColumns({
        "id": F.concat(F.lit("st-clone-"), F.col("clone_id").cast("string")),
        "offer_name": F.coalesce("_name", "offer_name"),
        "status": F.lit("pending"),
        "created_at": utc_text("requested_at"),
        "created_by": F.col("requested_by"),
        "live_at": F.lit(None).cast("string"),
        "paused_at": F.lit(None).cast("string"),
    })
    rejected = checked.where("reason is not null").select("clone_id", "source_id", "publisher_id", "offer_id", "reason")
    return copies.select("clone_id", *structures.columns), rejected


REPLAY_SCHEMA = (
    "id string, status string, live_changes int, live_at timestamp, paused_at timestamp, "
    "command_id bigint, command string, reason string"
)


def _replayed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Apply commands to the structures of their pair; rows come sorted by pair, structures first, then commands in order.

    Only the structures of the current pair are held: each as its status, the times it went
    live and was paused, and how often it went live.  Rejected commands follow as they come.
    """
    columns = [field.split()[0] for field in REPLAY_SCHEMA.split(", ")]
    pair, held = None, {}

    def states() -> list[tuple]:
        return [(i, s["status"], s["lives"], s["live_at"], s["paused_at"], None, None, None) for i, s in held.items()]

    for batch in batches:
        out = []
        for row in batch.itertuples(index=False):
            if (row.publisher_id, row.offer_id) != pair:
                out += states()
                pair, held = (row.publisher_id, row.offer_id), {}
            if not row.is_command:
                held[row.id] = {"status": row.status, "lives": 0, "live_at": None, "paused_at": None}
                continue
            target, reason = held[row.id], None
            if target["status"] == "deleted":
                reason = "not_found"
            elif row.command == "make_live":
                if target["status"] != "live":
                    for other in held.values():
                        if other["status"] == "live":
                            other.update(status="paused", paused_at=row.issued_at)
                    target.update(status="live", live_at=row.issued_at, lives=target["lives"] + 1)
            elif row.command == "pause":
                if target["status"] != "paused":
                    target.update(status="paused", paused_at=row.issued_at)
            elif row.command == "delete":
                if target["status"] == "live":
                    reason = "live"
                else:
                    target["status"] = "deleted"
            else:
                reason = "unknown_command"
            if reason:
                out.append((row.id, None, None, None, None, row.command_id, row.command, reason))
        yield pd.DataFrame(out, columns=columns)
    yield pd.DataFrame(states(), columns=columns)


def replay_commands(structures: DataFrame, commands: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(states, rejected)`` after replaying the command log.

    ``states`` has one row per structure: final ``status`` (or 'deleted'), ``live_changes`` and
    the last ``live_at`` and ``paused_at`` that a command set.  What a command does depends on all
    before it in its pair, so the log is sorted by pair and time and read as a stream; a pair with
    a long log takes time in one task, but no memory.  Commands for unknown structures are
    rejected before.
    """
    log = commands.dropDuplicates(["command_id"]).withColumn("command", F.lower(F.trim("command")))
    known = structures.select("id", *PAIR)
    log = log.withColumnRenamed("structure_id", "id")
    unknown = log.join(known, on="id", how="left_anti").select("command_id", "id", "command", F.lit("not_found").alias("reason"))
    routed = log.join(known, on="id").select(*PAIR, "id", F.lit(True).alias("is_command"), "issued_at", "command_id", "command")
    rows = structures.select(*PAIR, "id", F.lit(False).alias("is_command"), "status").unionByName(routed, allowMissingColumns=True)
    ordered = rows.repartition(*PAIR).sortWithinPartitions(*PAIR, "is_command", "issued_at", "command_id")
    replayed = ordered.mapInPandas(_replayed, REPLAY_SCHEMA)
    states = replayed.where("reason is null").select("id", "status", "live_changes", "live_at", "paused_at")
    rejected = replayed.where("reason is not null").select("command_id", "id", "command", "reason")
    return states, rejected.unionByName(unknown)


def structure_lifecycle(structures: DataFrame, commands: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(final, rejected)``: each structure's status after the command log, and the commands that were refused."""
    states, rejected = replay_commands(structures, commands)
    final = structures.select("id", *PAIR, "version").join(states, on="id")
    return final.select("id", *PAIR, "version", "status", "live_changes"), rejected


def apply_structure_commands(structures: DataFrame, commands: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(table, rejected)``: the structure table after the command log, every column kept, and the refused commands.

    Deleted structures are gone.  ``live_at`` and ``paused_at`` show when the last command that
    made a structure live or paused it was issued; commands that change nothing leave them alone.
    """
    states, rejected = replay_commands(structures, commands)
    changed = states.select(
        "id", F.col("status").alias("_status"), utc_text("live_at").alias("_live_at"), utc_text("paused_at").alias("_paused_at")
    )
    table = structures.join(changed, on="id").where(F.col("_status") != "deleted")
    table = table.withColumns({
        "status": F.col("_status"),
        "live_at": F.coalesce("_live_at", "live_at"),
        "paused_at": F.coalesce("_paused_at", "paused_at"),
    })
    return table.select(*structures.columns), rejected
