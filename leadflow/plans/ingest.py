"""Lead ingest jobs: incremental load, forced full refresh, dry run, state transitions.

``run_ingest`` is the one plan behind them.  It writes the fact rows first (the
rows stay cached for the watermark and audit figures) and a new version of the sync
state last, so a failure before that leaves the old watermarks in force and a rerun
reloads the same increment (at-least-once; the current-version view absorbs the
repeats).  A run into the folder of an earlier run goes on from the state it saved there.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.config import DEFAULT_OVERLAP_MINUTES, EMPTY_FIRST_RUN_ERROR, FACT_TABLE
from leadflow.operators import ingest as I
from leadflow.operators import sync as S
from leadflow.operators.versions import latest_versions, merge_into_snapshot
from leadflow.schemas import FACT_SCHEMA
from leadflow.session import keep_on_disk, materialize, new_work_dir, use_utc
from leadflow.sinks.tables import append, overwrite_partitions
from leadflow.sinks.versions import read_last_version, write_new_version
from leadflow.sources.pages import epoch_instant, scan_lead_pages
from leadflow.sources.tables import deal_pages, read_table

# Error recorded for a tenant whose batch failed the tenant isolation check.
TENANT_CHECK_ERROR = "Tenant check failed: the batch holds records of another tenant."


def default_load_time(spark: SparkSession, tables_dir: str) -> datetime:
    """The latest landing time: a reproducible 'now' for runs over landed pages."""
    return read_table(spark, tables_dir, "lead_pages").agg(F.max("landed_at")).first()[0]


def _check_overlap(overlap_minutes: int) -> None:
    if overlap_minutes is None or int(overlap_minutes) < 0:
        raise ValueError(f"overlap_minutes must be a non-negative integer, got {overlap_minutes!r}")


@dataclass
class IngestRun:
    batch: DataFrame
    flags: DataFrame
    rows: DataFrame
    state_before: DataFrame
    committed: DataFrame
    errors: DataFrame
    empties: DataFrame
    state_after: DataFrame
    audit: DataFrame


def run_ingest(
    spark: SparkSession,
    tables_dir: str,
    loaded_at: datetime | str | None = None,
    overlap_minutes: int = DEFAULT_OVERLAP_MINUTES,
    full_refresh: bool = False,
    out_dir: str | None = None,
    write: bool = True,
    tenant_ids: DataFrame | None = None,
) -> IngestRun:
    """Plan (and unless write=False, execute) one lead load over every tenant."""
    use_utc(spark)
    _check_overlap(overlap_minutes)
    loaded_at = loaded_at or default_load_time(spark, tables_dir)
    pages = read_table(spark, tables_dir, "lead_pages")
    tenants = read_table(spark, tables_dir, "tenants")
    if tenant_ids is not None:
        tenants = tenants.join(tenant_ids.select(F.col("client_id").alias("id")), "id", "left_semi")
    settings = read_table(spark, tables_dir, "tenant_settings")
    saved = read_last_version(spark, f"{out_dir}/sync_state") if out_dir else None
    state = S.current_state(read_table(spark, tables_dir, "sync_state") if saved is None else saved)

    records = I.tenant_records(scan_lead_pages(deal_pages(pages)), tenants, settings)
    state = materialize(state)
    # Record counts per landing folder from the page table alone: size(leads), no explode.
    from leadflow.operators.tenants import attach_tenant

    per_folder = pages.groupBy("client_slug").agg(F.sum(F.coalesce(F.size("leads"), F.lit(0))).alias("records"))
    folders = materialize(
        attach_tenant(per_folder, tenants).select("client_slug", "tenant_id", "tenant_enabled", "records")
    )
    batch = keep_on_disk(I.select_batches(records, state, overlap_minutes, full_refresh))
    # One pass over the batch gives both the per-folder counts and the tenant refusal flags.
    batch_counts = materialize(
        batch.groupBy("client_slug", "tenant_id").agg(
            F.count("*").alias("batch"), F.max(I.tenant_mismatch()).alias("refused")
        )
    )
    flags = batch_counts.groupBy("tenant_id").agg(F.max("refused").alias("refused"))
    batch_counts = batch_counts.drop("refused")
    good = batch.join(flags.where(~F.col("refused")).select("tenant_id"), "tenant_id", "left_semi")
    if full_refresh:
        good = I.newest_record_per_lead(good.where(F.col("id") > 0))
    rows = I.fact_rows(good, loaded_at)

    # This run's rows, kept for the caller; lost blocks are recomputed from the
    # (deterministic) plan.
    written = keep_on_disk(rows)
    if write:
        out_dir = out_dir or new_work_dir(spark, "ingest")
        fact_path = f"{out_dir}/{FACT_TABLE}"
        try:
            if full_refresh:
                overwrite_partitions(written, fact_path, ["client_id"])
            else:
                append(written, fact_path, ["client_id"])
        except Exception as error:
            stopped = flags.select(F.col("tenant_id").alias("client_id"))
            write_new_version(S.record_errors(state, stopped, str(error)), f"{out_dir}/sync_state")
            raise
    written_counts = materialize(
        written.groupBy("client_id", "client_slug").agg(
            F.count("*").alias("loaded"), F.max("updated_at").alias("max_updated")
        )
    )
    batch.unpersist()

    # Every tenant with rows succeeded; its watermark moves only if a row has an update time.
    loaded = written_counts.groupBy("client_id").agg(F.max("max_updated").alias("max_updated"))
    committed = S.commit_watermarks(state, loaded.where("max_updated IS NOT NULL"), loaded_at, full_refresh)
    failed = flags.where(F.col("refused")).select(F.col("tenant_id").alias("client_id"))
    errors = S.record_errors(state, failed, TENANT_CHECK_ERROR)

    # Tenants without any landed page count as well: nothing new is their usual case.
    enabled = tenants.where("id is not null and is_enabled").select(F.col("id").alias("client_id")).distinct()
    with_rows = written_counts.select("client_id").distinct()
    empty = enabled.join(failed, "client_id", "left_anti").join(with_rows, "client_id", "left_anti")
    empties = S.record_empty(state, empty, loaded_at, EMPTY_FIRST_RUN_ERROR)
    after = _final_state(state, loaded, failed, empty, loaded_at, full_refresh)
    audit = _audit(folders, batch_counts, flags, written_counts)
    if write:
        write_new_version(after, f"{out_dir}/sync_state")
        append(audit.withColumn("run_at", F.lit(loaded_at).cast("timestamp")), f"{out_dir}/audit_stage_counts")
    return IngestRun(batch, flags, written, state, committed, errors, empties, after, audit)


def _final_state(state, loaded, failed, empty, loaded_at, full_refresh) -> DataFrame:
    """All three transitions applied; they touch disjoint tenants."""
    s1 = S.commit_watermarks(state, loaded, loaded_at, full_refresh)
    s2 = S.record_errors(s1, failed, TENANT_CHECK_ERROR)
    return S.record_empty(s2, empty, loaded_at, EMPTY_FIRST_RUN_ERROR)


def _audit(folders: DataFrame, batch_counts: DataFrame, flags: DataFrame, written_counts: DataFrame) -> DataFrame:
    """Rows per page folder at each stage: extracted, stamped, flattened, loaded.

    Works on per-folder summaries only; extracted is the folder's batch, or all
    its records when its tenant is unknown or disabled.
    """
    runnable = F.coalesce(F.col("tenant_id").isNotNull() & F.col("tenant_enabled"), F.lit(False))
    f = folders.groupBy("client_slug").agg(
        F.sum(F.when(~runnable, F.col("records"))).alias("unrunnable"),
    )
    b = batch_counts.join(flags, "tenant_id", "left").groupBy("client_slug").agg(
        F.sum("batch").alias("extracted"),
        F.sum(F.when(~F.coalesce(F.col("refused"), F.lit(False)), F.col("batch"))).alias("stamped"),
    )
    loaded = written_counts.groupBy("client_slug").agg(F.sum("loaded").alias("loaded"))
    per = f.join(b, "client_slug", "left").join(loaded, "client_slug", "left").select(
        "client_slug",
        F.coalesce("extracted", "unrunnable", F.lit(0)).alias("extracted"),
        F.coalesce("stamped", F.lit(0)).alias("stamped"),
        F.coalesce("loaded", F.lit(0)).alias("loaded"),
    )
    stages = F.array(
        *[
            F.struct(F.lit(s).alias("stage"), F.col(c).cast("bigint").alias("rows"))
            for s, c in [("extracted", "extracted"), ("stamped", "stamped"), ("flattened", "stamped"), ("loaded", "loaded")]
        ]
    )
    return per.select("client_slug", F.inline(stages))


def ingest_leads(spark, tables_dir, loaded_at=None, overlap_minutes=DEFAULT_OVERLAP_MINUTES, out_dir=None) -> DataFrame:
    """Load every tenant's increment into the fact log; returns the rows written."""
    return run_ingest(spark, tables_dir, loaded_at, overlap_minutes, False, out_dir).rows


def refresh_tenant_leads(spark, tables_dir, loaded_at=None, out_dir=None) -> DataFrame:
    """Forced full refresh: each accepted tenant's fact partition holds the newest record per lead."""
    return run_ingest(spark, tables_dir, loaded_at, DEFAULT_OVERLAP_MINUTES, True, out_dir).rows


def commit_watermark(spark, tables_dir, loaded_at=None, overlap_minutes=DEFAULT_OVERLAP_MINUTES, full_refresh=False, out_dir=None) -> DataFrame:
    return run_ingest(spark, tables_dir, loaded_at, overlap_minutes, full_refresh, out_dir).committed


def record_sync_error(spark, tables_dir, error_text: str = TENANT_CHECK_ERROR, loaded_at=None, overlap_minutes=DEFAULT_OVERLAP_MINUTES) -> DataFrame:
    """Sync state after recording the failure of every tenant refused by the isolation check."""
    run = run_ingest(spark, tables_dir, loaded_at, overlap_minutes, False, write=False)
    failed = run.flags.where(F.col("refused")).select(F.col("tenant_id").alias("client_id"))
    return S.record_errors(run.state_before, failed, error_text)


def record_empty_increment(spark, tables_dir, loaded_at=None, overlap_minutes=DEFAULT_OVERLAP_MINUTES) -> DataFrame:
    return run_ingest(spark, tables_dir, loaded_at, overlap_minutes, False, write=False).empties


def audit_stage_counts(spark, tables_dir, loaded_at=None, overlap_minutes=DEFAULT_OVERLAP_MINUTES, out_dir=None) -> DataFrame:
    """Per page folder and stage, the rows counted; also appended with the run time to an audit table."""
    return run_ingest(spark, tables_dir, loaded_at, overlap_minutes, False, out_dir).audit


def load_plan(spark, tables_dir, loaded_at=None, overlap_minutes=DEFAULT_OVERLAP_MINUTES, full_refresh=False) -> DataFrame:
    """Dry run: per page folder, the rows a load would write and its action; writes nothing."""
    run = run_ingest(spark, tables_dir, loaded_at, overlap_minutes, full_refresh, write=False)
    tenants = read_table(spark, tables_dir, "tenants")
    from leadflow.operators.tenants import tenant_by_slug

    t = tenant_by_slug(tenants).where(F.col("tenant_enabled"))
    folders = read_table(spark, tables_dir, "lead_pages").select("client_slug").distinct()
    f = folders.join(t, folders["client_slug"] == t["tenant_slug"], "left")
    counts = run.rows.groupBy("client_id").agg(F.count("*").alias("n"))
    j = f.join(run.flags, "tenant_id", "left").join(counts, f["tenant_id"] == counts["client_id"], "left")
    refused = F.col("tenant_id").isNull() | F.coalesce(F.col("refused"), F.lit(False))
    rows = F.when(refused, F.lit(0)).otherwise(F.coalesce("n", F.lit(0))).cast("bigint")
    action = (
        F.when(refused, F.lit("refused"))
        .when(rows == 0, F.lit("skip"))
        .otherwise(F.lit("replace" if full_refresh else "append"))
    )
    return j.select(
        f["client_slug"], F.col("tenant_id").alias("client_id"), F.lit(FACT_TABLE).alias("target"),
        rows.alias("rows"), action.alias("action"),
    )


def plan_increment(spark, tables_dir, full_refresh: bool = False, overlap_minutes: int = DEFAULT_OVERLAP_MINUTES) -> DataFrame:
    """Each landing tenant's extraction mode and lower time bound."""
    use_utc(spark)
    _check_overlap(overlap_minutes)
    from leadflow.operators.tenants import tenant_by_slug

    t = tenant_by_slug(read_table(spark, tables_dir, "tenants"))
    folders = read_table(spark, tables_dir, "lead_pages").select("client_slug").distinct()
    tids = folders.join(t, folders["client_slug"] == t["tenant_slug"]).select(F.col("tenant_id").alias("client_id")).distinct()
    wm = S.lead_watermarks(read_table(spark, tables_dir, "sync_state"))
    j = tids.join(wm, "client_id", "left")
    mode = (
        F.lit("full_refresh") if full_refresh else F.when(F.col("watermark").isNull(), F.lit("full")).otherwise(F.lit("incremental"))
    )
    j = j.withColumn("mode", mode)
    lower = F.when(
        F.col("mode") == "incremental", F.col("watermark") - F.make_dt_interval(mins=F.lit(int(overlap_minutes)))
    )
    return j.select("client_id", "mode", "watermark", lower.alias("lower_bound"))


def sync_health(spark, tables_dir, as_of: datetime | str | None = None, stale_hours: int = 24) -> DataFrame:
    """Every tenant's lead sync status: error, never, stale or ok, with the watermark lag."""
    use_utc(spark)
    tenants = read_table(spark, tables_dir, "tenants")
    state = S.current_state(read_table(spark, tables_dir, "sync_state")).where(F.col("entity") == "leads")
    if as_of is None:
        as_of = default_load_time(spark, tables_dir)
    j = tenants.join(state, tenants["id"] == state["client_id"], "left")
    lag = F.floor(
        (F.unix_micros(F.lit(as_of).cast("timestamp")) - F.unix_micros("watermark_updated_at")) / F.lit(60_000_000)
    ).cast("bigint")
    status = (
        F.when(F.col("last_error").isNotNull() & (F.trim("last_error") != ""), F.lit("error"))
        .when(F.col("watermark_updated_at").isNull(), F.lit("never"))
        .when(lag > 60 * stale_hours, F.lit("stale"))
        .otherwise(F.lit("ok"))
    )
    return j.select(
        F.col("id").alias("client_id"), F.trim(tenants["client_slug"]).alias("client_slug"), "is_enabled",
        F.col("watermark_updated_at").alias("watermark"), "last_success_at", lag.alias("lag_minutes"), status.alias("status"),
    )


def replay_increments(spark, tables_dir, overlap_minutes: int = DEFAULT_OVERLAP_MINUTES) -> DataFrame:
    """Replay all landings per tenant through the watermark-and-overlap rule.

    The watermark before a page is the running maximum of valid updated_at over
    the tenant's earlier pages (a skipped record is always below it, so it never
    moves it).  That prefix maximum is computed at page level in two steps so
    no tenant's pages need one task: per (tenant, landing day) bucket maxima and
    a window over buckets, then a window over pages within each bucket.
    """
    use_utc(spark)
    _check_overlap(overlap_minutes)
    from leadflow.operators.tenants import tenant_by_slug

    pages = read_table(spark, tables_dir, "lead_pages")
    t = tenant_by_slug(read_table(spark, tables_dir, "tenants")).select("tenant_slug", F.col("tenant_id").alias("client_id"))
    p = pages.join(t, pages["client_slug"] == t["tenant_slug"])
    # Only the id and updated_at arrays of the records are read (nested-column pruning).
    recs = F.coalesce(F.arrays_zip(F.col("leads")["id"].alias("id"), F.col("leads")["updated_at"].alias("updated_at")), F.array())
    valid = F.filter(recs, lambda r: r["id"] > 0)
    p = p.select(
        "client_id", "page_id", "landed_at", F.to_date("landed_at").alias("bucket"),
        valid.alias("v"),
        F.size(F.filter(recs, lambda r: r["id"].isNull() | (r["id"] <= 0))).alias("invalid"),
    ).withColumn("page_max", F.array_max(F.transform("v", lambda r: r["updated_at"])))
    from pyspark.sql import Window

    b = p.groupBy("client_id", "bucket").agg(F.max("page_max").alias("bucket_max"))
    wb = Window.partitionBy("client_id").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    b = b.withColumn("before_bucket", F.max("bucket_max").over(wb))
    wp = Window.partitionBy("client_id", "bucket").orderBy("landed_at", "page_id").rowsBetween(Window.unboundedPreceding, -1)
    p = p.join(b.select("client_id", "bucket", "before_bucket"), ["client_id", "bucket"])
    p = p.withColumn("w", F.greatest("before_bucket", F.max("page_max").over(wp)))
    lower = F.col("w") - F.lit(int(overlap_minutes) * 60)
    loaded_n = F.when(F.col("w").isNull(), F.size("v")).otherwise(
        F.size(F.filter("v", lambda r: r["updated_at"] >= lower))
    )
    p = p.withColumns({"loaded": loaded_n, "skipped": F.size("v") - loaded_n})
    return p.groupBy("client_id").agg(
        F.count("*").alias("pages"),
        F.sum("loaded").cast("bigint").alias("loaded"),
        F.sum("skipped").cast("bigint").alias("skipped"),
        F.sum("invalid").cast("bigint").alias("invalid"),
        epoch_instant(F.max("page_max")).alias("final_watermark"),
    )


def latest_lead_version(spark, tables_dir, out_dir: str | None = None) -> DataFrame:
    """Compact the fact log to its current versions and store the snapshot at a new location."""
    use_utc(spark)
    snap = latest_versions(read_table(spark, tables_dir, "lead_facts"))
    path = f"{out_dir or new_work_dir(spark, 'snapshot')}/current_leads"
    snap.write.mode("errorifexists").partitionBy("client_id").parquet(path)
    return spark.read.schema(snap.schema).parquet(path).select(*[F.col(c).cast(t).alias(c) for c, t in FACT_SCHEMA])


def merge_current_leads(spark, tables_dir, loaded_at=None, overlap_minutes=DEFAULT_OVERLAP_MINUTES, out_dir=None) -> DataFrame:
    """Upsert the new ingest batch into the current-lead snapshot; touched tenants are rewritten."""
    use_utc(spark)
    out_dir = out_dir or new_work_dir(spark, "merge")
    snapshot = latest_versions(read_table(spark, tables_dir, "lead_facts"))
    batch = run_ingest(spark, tables_dir, loaded_at, overlap_minutes, False, out_dir).rows
    touched = batch.select("client_id").distinct()
    merged = merge_into_snapshot(snapshot.join(touched, "client_id", "left_semi"), batch)
    path = f"{out_dir}/current_leads"
    snapshot.write.mode("errorifexists").partitionBy("client_id").parquet(path)
    overwrite_partitions(merged, path, ["client_id"])
    return spark.read.schema(snapshot.schema).parquet(path).select(*[F.col(c).cast(t).alias(c) for c, t in FACT_SCHEMA])


def nightly_sync(
    spark: SparkSession,
    tables_dir: str,
    loaded_at: datetime | str | None = None,
    overlap_minutes: int = DEFAULT_OVERLAP_MINUTES,
    full_refresh: bool = False,
    out_dir: str | None = None,
) -> DataFrame:
    """The scheduled run over all tenants: resolve, refresh dictionaries, then load leads.

    Tenants that cannot run (no integration, blank domain, disabled) are
    skipped.  Dictionaries are written before leads; lead rows, then state, are
    written as ``run_ingest`` does, so a restart resumes from the committed
    watermarks.  One row per registry tenant with its outcome.
    """
    from leadflow.operators.tenants import resolve_tenants
    from leadflow.plans.dimensions import refresh_dimensions

    use_utc(spark)
    out_dir = out_dir or new_work_dir(spark, "nightly")
    loaded_at = loaded_at or default_load_time(spark, tables_dir)
    resolved = resolve_tenants(read_table(spark, tables_dir, "tenants"), read_table(spark, tables_dir, "crm_integrations"))
    resolved = resolved.persist()
    runnable = resolved.where(F.col("status") == "ok").select("client_id")
    dims = refresh_dimensions(spark, tables_dir, out_dir, run_at=loaded_at, tenant_ids=runnable)
    run = run_ingest(spark, tables_dir, loaded_at, overlap_minutes, full_refresh, out_dir, tenant_ids=runnable)
    rows = run.rows.groupBy("client_id").agg(F.count("*").alias("rows"))
    refused = run.flags.where(F.col("refused")).select(F.col("tenant_id").alias("client_id"), F.lit(True).alias("refused"))
    wm = S.lead_watermarks(run.state_before)
    j = (
        resolved.select("client_id", "status")
        .join(dims, "client_id", "left")
        .join(rows, "client_id", "left")
        .join(refused, "client_id", "left")
        .join(wm, "client_id", "left")
    )
    ok = F.col("status") == "ok"
    n = F.coalesce("rows", F.lit(0)).cast("bigint")
    mode = F.lit("full_refresh") if full_refresh else F.when(F.col("watermark").isNull(), F.lit("full")).otherwise(
        F.lit("incremental")
    )
    outcome = (
        F.when(~ok, F.lit("skipped"))
        .when(F.coalesce("refused", F.lit(False)), F.lit("refused"))
        .when(n == 0, F.lit("empty"))
        .otherwise(F.lit("loaded"))
    )
    return j.select(
        "client_id", "status",
        F.when(ok, F.col("reasons_action")).alias("reasons_action"),
        F.when(ok, F.col("statuses_action")).alias("statuses_action"),
        F.when(ok, mode).alias("mode"),
        F.when(ok, n).otherwise(F.lit(0).cast("bigint")).alias("rows"),
        outcome.alias("outcome"),
    )
