"""Run-history jobs: run identifiers, history events, open runs, retention,
log digests and per-dataset health.

Run ids carry their dataset: '<dataset_id>', '<dataset_id>_<suffix>' or
'<dataset_id>_<iso time>_manual'.  Per-dataset facts are computed with keyed
partial aggregates and joined back, never with a window over a whole dataset.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagecraft.functions.text import identifier_problem
from stagecraft.functions.values import iso_text, nan_to_default, to_number
from stagecraft.jobs.common import LARGEST_STAGED_DATASET_SQL, first_segment, largest_staged_dataset
from stagecraft.operators.ranking import with_global_index
from stagecraft.sinks.platform import STAGING_STORES, change_table, drop_tables, platform_folder, remove_rows
from stagecraft.sinks.versioned import read_current, write_version
from stagecraft.tables import read_table

MANUAL_SUFFIX = "_manual"
STAGING_DAG = "staging_dag"
PROCESS_DAG = "process_dag"
OPEN_STATES = ["running", "queued"]
# Run-engine states with a unified status of their own; all others are queued.
UNIFIED_STATES = {"queued": "QUEUED", "running": "RUNNING", "success": "SUCCESS", "failed": "FAILED"}
# A dataset id at the start of a run id: a lower-case uuid followed by the end or '_'.
UUID_PREFIX = r"^([0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12})(?:_|\z)"


def runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct runs: a (dag_id, dag_run_id) pair identifies one."""
    return read_table(spark, base_dir, "dag_runs").dropDuplicates(["dag_id", "dag_run_id"])


def user_status(state):
    """User-facing status of a run state: 'failed' shows as 'error'."""
    return F.when(state == "failed", F.lit("error")).otherwise(state)


def parse_run_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run ids split into dataset id, manual flag and suffix."""
    r = runs(spark, base_dir)
    rid = F.col("dag_run_id")
    after = F.when(rid.contains("_"), F.substr(rid, F.instr(rid, "_") + 1))
    suffix = F.regexp_replace(after, "_manual\\z", "")
    return r.select("dag_id", "dag_run_id", first_segment(rid).alias("dataset_id"),
                    rid.endswith(MANUAL_SUFFIX).alias("manual"),
                    F.when(suffix != "", suffix).alias("suffix"))


PARSE_RUN_IDS_SQL = """
WITH r AS (SELECT DISTINCT dag_id, dag_run_id FROM dag_runs),
s AS (SELECT *, CASE WHEN contains(dag_run_id, '_') THEN regexp_replace(substr(dag_run_id, instr(dag_run_id, '_') + 1), '_manual$', '') END AS sfx FROM r)
SELECT dag_id, dag_run_id, split_part(dag_run_id, '_', 1) AS dataset_id, ends_with(dag_run_id, '_manual') AS manual,
  nullif(sfx, '') AS suffix FROM s
"""


def duration_text(seconds):
    """Clock text HH:mm:ss.SSS of a duration (whole milliseconds, wrapping at
    24 hours); null for null, zero or NaN."""
    ms = (seconds * F.lit(1000)).cast("long")
    day = ms % F.lit(86_400_000)

    def two(v):
        return F.lpad(v.cast("string"), 2, "0")

    text = F.concat(two(F.floor(day / 3_600_000)), F.lit(":"), two(F.floor(day / 60_000) % 60), F.lit(":"),
                    two(F.floor(day / 1000) % 60), F.lit("."), F.lpad((day % 1000).cast("string"), 3, "0"))
    return F.when(seconds.isNotNull() & ~F.isnan(seconds) & (seconds != 0), text)


def run_event_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs as history events: manual or scheduled, user status, duration text."""
    r = runs(spark, base_dir)
    return r.select("dag_id", "dag_run_id",
                    F.when(F.col("dag_run_id").contains(MANUAL_SUFFIX), F.lit("manual")).otherwise(F.lit("scheduled")).alias("event_type"),
                    user_status(F.col("state")).alias("status"), "start_date", "end_date",
                    duration_text(F.col("duration")).alias("duration_text"))


RUN_EVENT_FEED_SQL = """
WITH r AS (SELECT DISTINCT ON (dag_id, dag_run_id) * FROM dag_runs),
m AS (SELECT *, CAST(trunc(duration * 1000) AS BIGINT) % 86400000 AS d FROM r)
SELECT dag_id, dag_run_id, CASE WHEN contains(dag_run_id, '_manual') THEN 'manual' ELSE 'scheduled' END AS event_type,
  CASE WHEN state = 'failed' THEN 'error' ELSE state END AS status, start_date, end_date,
  CASE WHEN duration IS NULL OR isnan(duration) OR duration = 0 THEN NULL ELSE
    lpad(CAST(d // 3600000 AS VARCHAR), 2, '0') || ':' || lpad(CAST((d // 60000) % 60 AS VARCHAR), 2, '0') || ':' ||
    lpad(CAST((d // 1000) % 60 AS VARCHAR), 2, '0') || '.' || lpad(CAST(d % 1000 AS VARCHAR), 3, '0') END AS duration_text
FROM m
"""


def unify_run_states(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run states mapped onto the four unified statuses (unknown is queued)."""
    r = runs(spark, base_dir)
    mapping = F.create_map(*[F.lit(x) for kv in UNIFIED_STATES.items() for x in kv])
    return r.select("dag_id", "dag_run_id",
                    F.coalesce(F.try_element_at(mapping, F.col("state")), F.lit("QUEUED")).alias("status"))


UNIFY_RUN_STATES_SQL = """
SELECT DISTINCT dag_id, dag_run_id, CASE state WHEN 'queued' THEN 'QUEUED' WHEN 'running' THEN 'RUNNING'
  WHEN 'success' THEN 'SUCCESS' WHEN 'failed' THEN 'FAILED' ELSE 'QUEUED' END AS status FROM dag_runs
"""


def open_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs still open per dataset, as staging, manual or scheduled runs."""
    r = runs(spark, base_dir).where(F.col("state").isin(OPEN_STATES))
    r = r.withColumn("dataset_id", first_segment(F.col("dag_run_id")))
    live = read_table(spark, base_dir, "datasets").select("dataset_id")
    kind = (F.when(F.col("dag_id") == STAGING_DAG, F.lit("staging"))
            .when(F.col("dag_run_id").endswith(MANUAL_SUFFIX), F.lit("manual"))
            .otherwise(F.lit("scheduled")))
    return r.join(live, "dataset_id", "left_semi").select("dag_id", "dag_run_id", "dataset_id", "state", kind.alias("kind"))


OPEN_RUNS_SQL = """
SELECT DISTINCT dag_id, dag_run_id, split_part(dag_run_id, '_', 1) AS dataset_id, state,
  CASE WHEN dag_id = 'staging_dag' THEN 'staging' WHEN ends_with(dag_run_id, '_manual') THEN 'manual' ELSE 'scheduled' END AS kind
FROM dag_runs WHERE state IN ('running', 'queued') AND split_part(dag_run_id, '_', 1) IN (SELECT dataset_id FROM datasets)
"""


def retention_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run history without the runs of datasets no longer in the catalog."""
    r = runs(spark, base_dir)
    named = F.regexp_extract("dag_run_id", UUID_PREFIX, 1)
    r = r.withColumn("_ds", F.when(named != "", named))
    gone = (r.select("_ds").where(F.col("_ds").isNotNull()).distinct()
            .join(read_table(spark, base_dir, "datasets").select(F.col("dataset_id").alias("_ds")), "_ds", "left_anti"))
    return r.join(gone, "_ds", "left_anti").select("dag_id", "dag_run_id", "state", "start_date")


RETENTION_RUNS_SQL = """
WITH r AS (SELECT DISTINCT ON (dag_id, dag_run_id) *,
  nullif(regexp_extract(dag_run_id, '^([0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12})(_|$)', 1), '') AS ds FROM dag_runs)
SELECT dag_id, dag_run_id, state, start_date FROM r WHERE ds IS NULL OR ds IN (SELECT dataset_id FROM datasets)
"""


def dataset_runs(spark: SparkSession, base_dir: str, dag_id: str = PROCESS_DAG,
                 dataset_id: str | None = None) -> DataFrame:
    """Runs of one dataset in one DAG, newest start first (runs without a start
    first), with their 1-based rank."""
    dataset_id = dataset_id or largest_staged_dataset(spark, base_dir)
    r = runs(spark, base_dir).where((F.col("dag_id") == dag_id)
                                    & F.col("dag_run_id").startswith(dataset_id)
                                    & (F.length("dag_run_id") > len(dataset_id)))
    ranked = with_global_index(r, [F.col("start_date").desc_nulls_first(), F.col("dag_run_id").asc()], "_i")
    return ranked.select((F.col("_i") + 1).cast("int").alias("rank"), "dag_run_id", "state",
                         "start_date", "end_date", "duration")


DATASET_RUNS_SQL = f"""
WITH r AS (SELECT DISTINCT ON (dag_id, dag_run_id) * FROM dag_runs
           WHERE dag_id = 'process_dag' AND starts_with(dag_run_id, {LARGEST_STAGED_DATASET_SQL})
             AND length(dag_run_id) > length({LARGEST_STAGED_DATASET_SQL}))
SELECT CAST(row_number() OVER (ORDER BY start_date DESC NULLS FIRST, dag_run_id ASC) AS INTEGER) AS rank,
  dag_run_id, state, start_date, end_date, duration FROM r
"""


def stringify_temporals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run timestamps as ISO text for JSON previews; other columns untouched."""
    r = read_table(spark, base_dir, "dag_runs")
    return r.select("dag_id", "dag_run_id", "state", iso_text(F.col("start_date")).alias("start_text"),
                    iso_text(F.col("end_date")).alias("end_text"))


_ISO_SQL = ("CASE WHEN {c} IS NULL THEN NULL WHEN microsecond({c}) % 1000000 = 0 THEN strftime({c}, '%Y-%m-%dT%H:%M:%S') "
            "ELSE strftime({c}, '%Y-%m-%dT%H:%M:%S.%f') END")
STRINGIFY_TEMPORALS_SQL = (f"SELECT dag_id, dag_run_id, state, {_ISO_SQL.format(c='start_date')} AS start_text, "
                           f"{_ISO_SQL.format(c='end_date')} AS end_text FROM dag_runs")


def fill_null_defaults(spark: SparkSession, base_dir: str, default: float = 0.0) -> DataFrame:
    """Run durations with null and NaN replaced by a default."""
    r = read_table(spark, base_dir, "dag_runs")
    return r.select("dag_id", "dag_run_id", nan_to_default(F.col("duration"), default).alias("duration_filled"))


FILL_NULL_DEFAULTS_SQL = ("SELECT dag_id, dag_run_id, CASE WHEN duration IS NULL OR isnan(duration) THEN 0.0 "
                          "ELSE duration END AS duration_filled FROM dag_runs")


def retrieval_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Time from a dataset's creation to the end of its first successful staging run."""
    r = read_table(spark, base_dir, "dag_runs").where(
        (F.col("dag_id") == STAGING_DAG) & (F.col("state") == "success") & F.col("end_date").isNotNull())
    first = (r.groupBy(first_segment(F.col("dag_run_id")).alias("dataset_id"))
             .agg(F.min("end_date").alias("success_at")))
    d = read_table(spark, base_dir, "datasets").select("dataset_id", "created_at")
    j = d.join(first, "dataset_id")
    secs = (F.unix_micros("success_at") - F.unix_micros("created_at")) / F.lit(1_000_000.0)
    return j.select("dataset_id", "success_at", secs.alias("retrieve_seconds"))


RETRIEVAL_TIME_SQL = """
WITH f AS (SELECT split_part(dag_run_id, '_', 1) AS dataset_id, min(end_date) AS success_at FROM dag_runs
           WHERE dag_id = 'staging_dag' AND state = 'success' AND end_date IS NOT NULL GROUP BY 1)
SELECT d.dataset_id, f.success_at, (epoch_us(f.success_at) - epoch_us(d.created_at)) / 1000000.0 AS retrieve_seconds
FROM datasets d JOIN f USING (dataset_id)
"""


def failed_run_log_digest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per run, one text digest of the log lines of its failed task attempts."""
    logs = read_table(spark, base_dir, "task_logs")
    attempt = ["dag_run_id", "task_id", "try_number"]
    failed = logs.where(F.col("task_state") == "failed").select(*attempt).distinct()
    line = F.concat(F.lit("["), iso_text(F.col("logged_at")), F.lit("+00:00] "), F.col("event"))
    blocks = (logs.join(failed, attempt, "left_semi").dropDuplicates()
              .groupBy(*attempt)
              .agg(F.array_sort(F.collect_list(F.struct("logged_at", "event", line.alias("line")))).alias("lines")))
    header = F.concat(F.lit("--- Logs for task: "), F.col("task_id"), F.lit(" (try: "),
                      F.col("try_number").cast("string"), F.lit(") ---"))
    blocks = blocks.select("dag_run_id", "task_id", "try_number",
                           F.concat_ws("\n", header, F.array_join(F.transform("lines", lambda x: x["line"]), "\n")).alias("block"))
    per_run = blocks.groupBy("dag_run_id").agg(
        F.array_sort(F.collect_list(F.struct("task_id", "try_number", "block"))).alias("b"))
    return per_run.select("dag_run_id", F.size("b").cast("int").alias("failed_attempts"),
                          F.array_join(F.transform("b", lambda x: x["block"]), "\n\n").alias("digest"))


def dataset_health_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per dataset: run counts, failures, open runs, last status, last success,
    staged rows and rows with unusable coordinates."""
    d = read_table(spark, base_dir, "datasets").select("dataset_id")
    r = read_table(spark, base_dir, "dag_runs").dropDuplicates()
    run_stats = r.groupBy(first_segment(F.col("dag_run_id")).alias("dataset_id")).agg(
        F.count(F.lit(1)).alias("runs"),
        F.sum(F.when(F.col("state") == "failed", 1).otherwise(0)).cast("long").alias("failed"),
        F.sum(F.when(F.col("state").isin(OPEN_STATES), 1).otherwise(0)).cast("long").alias("open"),
        F.max(F.when(F.col("start_date").isNotNull(),
                     F.struct("start_date", "dag_run_id", "state"))).alias("_last"),
        F.max(F.when(F.col("state") == "success", F.col("end_date"))).alias("last_success_end"),
    )
    s = read_table(spark, base_dir, "staged_rows")
    bad = to_number(F.col("x_text")).isNull() | to_number(F.col("y_text")).isNull()
    staged_stats = s.groupBy("dataset_id").agg(
        F.count(F.lit(1)).alias("staged_rows_count"),
        F.sum(F.when(bad, 1).otherwise(0)).cast("long").alias("bad_coordinates"))
    j = d.join(run_stats, "dataset_id", "left").join(staged_stats, "dataset_id", "left")
    z = F.lit(0).cast("long")
    return j.select("dataset_id", F.coalesce("runs", z).alias("runs"), F.coalesce("failed", z).alias("failed"),
                    F.coalesce("open", z).alias("open"), F.col("_last.state").alias("last_state"),
                    "last_success_end", F.coalesce("staged_rows_count", z).alias("staged_rows_count"),
                    F.coalesce("bad_coordinates", z).alias("bad_coordinates"))


_NUM_OK = ("regexp_matches(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'), "
           "'^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?$')")
DATASET_HEALTH_REPORT_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM dag_runs),
rs AS (SELECT split_part(dag_run_id, '_', 1) AS dataset_id, count(*) AS runs,
         sum(CASE WHEN state = 'failed' THEN 1 ELSE 0 END) AS failed,
         sum(CASE WHEN state IN ('running','queued') THEN 1 ELSE 0 END) AS open,
         (arg_max({{'s': state}}, (start_date, dag_run_id)) FILTER (WHERE start_date IS NOT NULL)).s AS last_state,
         max(end_date) FILTER (WHERE state = 'success') AS last_success_end
       FROM r GROUP BY 1),
ss AS (SELECT dataset_id, count(*) AS n,
         sum(CASE WHEN coalesce({_NUM_OK.format(c='x_text')}, false) AND coalesce({_NUM_OK.format(c='y_text')}, false)
             THEN 0 ELSE 1 END) AS bad FROM staged_rows GROUP BY 1)
SELECT d.dataset_id, coalesce(rs.runs, 0) AS runs, coalesce(rs.failed, 0) AS failed, coalesce(rs.open, 0) AS open,
  rs.last_state, rs.last_success_end, coalesce(ss.n, 0) AS staged_rows_count, coalesce(ss.bad, 0) AS bad_coordinates
FROM datasets d LEFT JOIN rs USING (dataset_id) LEFT JOIN ss USING (dataset_id)
"""


_LOG_ISO = _ISO_SQL.format(c="logged_at")
FAILED_RUN_LOG_DIGEST_SQL = f"""
WITH l AS (SELECT DISTINCT * FROM task_logs),
fa AS (SELECT dag_run_id, task_id, try_number FROM l GROUP BY ALL HAVING bool_or(coalesce(task_state = 'failed', false))),
b AS (SELECT l.dag_run_id, l.task_id, l.try_number,
        '--- Logs for task: ' || l.task_id || ' (try: ' || CAST(l.try_number AS VARCHAR) || ') ---' || chr(10) ||
        string_agg('[' || {_LOG_ISO} || '+00:00] ' || l.event, chr(10) ORDER BY l.logged_at, l.event) AS block
      FROM l JOIN fa USING (dag_run_id, task_id, try_number) GROUP BY l.dag_run_id, l.task_id, l.try_number)
SELECT dag_run_id, CAST(count(*) AS INTEGER) AS failed_attempts,
  string_agg(block, chr(10) || chr(10) ORDER BY task_id, try_number) AS digest
FROM b GROUP BY dag_run_id
"""


def run_dataset_ids(runs: DataFrame) -> DataFrame:
    """``runs`` once for every dataset id that its ``dag_run_id`` may begin with.

    A run id is the dataset id, perhaps followed by '_' and more; ids may hold
    '_', so every such prefix is tried.
    """
    parts = F.split("dag_run_id", "_")
    prefixes = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "_"))
    return runs.select("*", F.explode(prefixes).alias("dataset_id"))


def clean_failed_imports(spark: SparkSession, base_dir: str, warehouse: str | None = None) -> DataFrame:
    """Datasets whose first import failed, removed with their staging table and access rules.

    A dataset that was ever retrieved keeps everything.  The others leave the
    catalog, the rules, the table inventory and the staging stores; a staging
    table whose name is not a valid identifier is left, and reported by
    ``table_dropped``.
    """
    datasets, rules, inventory = (read_table(spark, base_dir, t) for t in ("datasets", "access_rules", "table_inventory"))
    latest = (run_dataset_ids(read_table(spark, base_dir, "dag_runs").where("dag_id = 'staging_dag' AND dag_run_id IS NOT NULL")
                              .select(F.struct("logical_date", "dag_run_id", "state").alias("run"), "dag_run_id"))
              .groupBy("dataset_id").agg(F.max("run").alias("run")).where("run.state = 'failed'").select("dataset_id"))
    held = (inventory.where("schema_name = 'staging'")
            .select(F.col("table_name").alias("staging_table_name"), F.lit(True).alias("_held")).distinct())
    counts = rules.groupBy("dataset_id").agg(F.count(F.lit(1)).alias("rules_removed"))
    valid = identifier_problem(F.col("staging_table_name")).isNull()
    failed = (datasets.where("last_retrieval_at IS NULL").select("dataset_id", "staging_table_name")
              .join(latest, "dataset_id", "left_semi").join(held, "staging_table_name", "left").join(counts, "dataset_id", "left")
              .select("dataset_id", "staging_table_name", F.coalesce(F.col("_held") & valid, F.lit(False)).alias("table_dropped"),
                      F.coalesce("rules_removed", F.lit(0)).cast("long").alias("rules_removed")))
    root = os.path.join(platform_folder(spark, base_dir, warehouse), "failed_imports")
    write_version(failed, root)
    removed = read_current(spark, root)
    dropped = removed.where("table_dropped")
    drop_tables(spark, base_dir, dropped.select(F.lit("staging").alias("schema_name"), F.col("staging_table_name").alias("table_name")),
                dropped, STAGING_STORES, warehouse)
    for name in ("access_rules", "datasets"):
        change_table(spark, base_dir, name, remove_rows(removed.select("dataset_id")), warehouse)
    return removed


CLEAN_FAILED_IMPORTS_SQL = r"""
WITH r AS (SELECT d.dataset_id, arg_max(r.state, (r.logical_date, r.dag_run_id)) AS state
           FROM datasets d JOIN dag_runs r ON r.dag_id = 'staging_dag'
             AND (r.dag_run_id = d.dataset_id OR starts_with(r.dag_run_id, d.dataset_id || '_'))
           WHERE d.last_retrieval_at IS NULL GROUP BY d.dataset_id)
SELECT dataset_id, staging_table_name,
  coalesce(regexp_matches(staging_table_name, '^[a-z][a-z0-9_]*\n?$') AND length(staging_table_name) <= 63
    AND staging_table_name IN (SELECT table_name FROM table_inventory WHERE schema_name = 'staging'), false) AS table_dropped,
  (SELECT count(*) FROM access_rules a WHERE a.dataset_id = d.dataset_id) AS rules_removed
FROM datasets d JOIN r USING (dataset_id) WHERE r.state = 'failed'
"""
