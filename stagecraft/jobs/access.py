"""Catalog access, visibility, sharing-rule and group jobs."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from stagecraft.functions.text import ilike_unescaped, role_name
from stagecraft.functions.values import strip_ws
from stagecraft.operators.access import (DATA, METADATA, READ, WRITE, access_levels, level_expr,
                                         rank_expr, rule_summary)
from stagecraft.operators.joins import bounded_broadcast
from stagecraft.operators.ranking import with_global_index
from stagecraft.session import default_output
from stagecraft.sinks.platform import change_table, set_columns
from stagecraft.sinks.versioned import read_current, write_version
from stagecraft.tables import read_table

# Default subject of the per-user jobs: a user, the groups they act for, admin flag.
DEFAULT_USER = "data.steward"
DEFAULT_GROUPS = ["grp:hydro", "EXT_partner_beta", "gn_all", "*"]
DEFAULT_SEARCH = "eau"
# Role that makes a console user an administrator.
SUPERUSER_ROLE = "ROLE_SUPERUSER"
# Catalog page size.
PAGE_SIZE = 100
# Name filter of console groups and its relabelling capture group.
DEFAULT_GROUP_FILTER = r"^(?:grp[_:]|GRP_)(.+)$"
# Default group owning new metadata of users without a membership.
DEFAULT_METADATA_GROUP = "sample"
SYSTEM_GROUP_MAX_ID = 2
EVERYONE = "*"


def _t(spark, base_dir, name):
    return read_table(spark, base_dir, name)


def _sql_list(values):
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


# --- access levels ------------------------------------------------------------
def effective_access(spark: SparkSession, base_dir: str, username: str = DEFAULT_USER,
                     groups: list[str] | None = None, admin: bool = False) -> DataFrame:
    """One user's access level on every dataset: ADMIN, OWNER, WRITE, READ or null."""
    groups = DEFAULT_GROUPS if groups is None else groups
    d = _t(spark, base_dir, "datasets").select("dataset_id", "owner")
    return access_levels(d, _t(spark, base_dir, "access_rules"), username, groups, admin).select(
        "dataset_id", "access_level")


_ACCESS_CTE = f"""
r AS (SELECT dataset_id, bool_or(coalesce(rule_value = 'WRITE', false)) AS has_write
      FROM access_rules WHERE rule_type = 'METADATA' AND group_or_role IN ({_sql_list(DEFAULT_GROUPS)})
      GROUP BY dataset_id),
a AS (SELECT d.*, CASE WHEN d.owner = '{DEFAULT_USER}' THEN 'OWNER' WHEN r.has_write THEN 'WRITE'
        WHEN r.dataset_id IS NOT NULL THEN 'READ' END AS access_level
      FROM datasets d LEFT JOIN r USING (dataset_id))
"""
EFFECTIVE_ACCESS_SQL = f"WITH {_ACCESS_CTE} SELECT dataset_id, access_level FROM a"


def visible_datasets(spark: SparkSession, base_dir: str, username: str = DEFAULT_USER,
                     groups: list[str] | None = None, admin: bool = False) -> DataFrame:
    """Datasets a user may see: owned, shared with one of their groups, or all for an admin."""
    groups = DEFAULT_GROUPS if groups is None else groups
    d = _t(spark, base_dir, "datasets").select("dataset_id", "owner", "title")
    levels = access_levels(d, _t(spark, base_dir, "access_rules"), username, groups, admin)
    return levels.where(F.col("access_level").isNotNull()).select("dataset_id", "owner", "title")


VISIBLE_DATASETS_SQL = f"WITH {_ACCESS_CTE} SELECT dataset_id, owner, title FROM a WHERE access_level IS NOT NULL"


def _user_groups(spark, base_dir) -> DataFrame:
    """(username, group name) of console ROLE groups whose upper-cased name is
    one of the user's roles."""
    people = _t(spark, base_dir, "people").select("username", F.explode("roles").alias("role")).distinct()
    groups = (_t(spark, base_dir, "console_groups").where(F.col("kind") == "ROLE")
              .select(F.upper("name").alias("role"), F.col("name").alias("group_name")))
    return people.join(bounded_broadcast(groups), "role").select("username", "group_name").distinct()


def access_audit(spark: SparkSession, base_dir: str, required: str = WRITE) -> DataFrame:
    """For every distinct rule-change request, whether its requester held the
    required access level on the dataset."""
    # Requests with one id are copies: deduplicate the three needed columns only.
    req = _t(spark, base_dir, "rule_requests").select("request_id", "dataset_id", "requested_by").dropDuplicates()
    people = _t(spark, base_dir, "people").select(
        F.col("username").alias("requested_by"),
        F.coalesce(F.array_contains("roles", SUPERUSER_ROLE), F.lit(False)).alias("_admin"))
    ds = _t(spark, base_dir, "datasets").select("dataset_id", "owner", F.lit(True).alias("_listed"))
    rules = (_t(spark, base_dir, "access_rules").where(F.col("rule_type") == METADATA)
             .select("dataset_id", F.col("group_or_role").alias("group_name"), "rule_value"))
    # Each request fans out only to its requester's own groups, then meets the
    # rules of its dataset on the full (dataset, group) key.
    req_groups = req.join(_user_groups(spark, base_dir).withColumnRenamed("username", "requested_by"), "requested_by")
    matched = req_groups.join(rules, ["dataset_id", "group_name"])
    summary = rule_summary(matched, ["request_id"])
    j = (req.join(people, "requested_by", "left")
         .join(ds, "dataset_id", "left")
         .join(summary, "request_id", "left"))
    known = F.col("_admin").isNotNull() & F.col("_listed").isNotNull()
    level = F.when(known, level_expr(F.col("_admin"), F.col("owner") == F.col("requested_by"),
                                     F.col("_has_write"), F.col("_has_rule")))
    allowed = F.coalesce(rank_expr(level) >= F.lit({"ADMIN": 4, "OWNER": 3, "WRITE": 2, "READ": 1}[required]),
                         F.lit(False))
    return j.select("request_id", "dataset_id", "requested_by", level.alias("access"), allowed.alias("allowed"))


ACCESS_AUDIT_SQL = """
WITH req AS (SELECT DISTINCT request_id, dataset_id, requested_by FROM rule_requests),
ug AS (SELECT DISTINCT p.username, g.name AS group_name
       FROM (SELECT username, unnest(roles) AS role FROM people) p
       JOIN console_groups g ON g.kind = 'ROLE' AND upper(g.name) = p.role),
m AS (SELECT req.request_id, bool_or(coalesce(r.rule_value = 'WRITE', false)) AS has_write
      FROM req JOIN ug ON ug.username = req.requested_by
      JOIN access_rules r ON r.rule_type = 'METADATA' AND r.dataset_id = req.dataset_id AND r.group_or_role = ug.group_name
      GROUP BY req.request_id),
x AS (SELECT req.*, CASE WHEN p.username IS NULL OR d.dataset_id IS NULL THEN NULL
        WHEN list_contains(p.roles, 'ROLE_SUPERUSER') THEN 'ADMIN'
        WHEN d.owner = req.requested_by THEN 'OWNER' WHEN m.has_write THEN 'WRITE'
        WHEN m.request_id IS NOT NULL THEN 'READ' END AS access
      FROM req LEFT JOIN people p ON p.username = req.requested_by
      LEFT JOIN datasets d ON d.dataset_id = req.dataset_id LEFT JOIN m ON m.request_id = req.request_id)
SELECT request_id, dataset_id, requested_by, access, coalesce(access IN ('ADMIN','OWNER','WRITE'), false) AS allowed FROM x
"""


def title_search(spark: SparkSession, base_dir: str, search: str = DEFAULT_SEARCH) -> DataFrame:
    """Datasets whose title matches '%search%' ignoring case; '%' and '_' in
    the search keep their wildcard meaning."""
    d = _t(spark, base_dir, "datasets").select("dataset_id", "title")
    if not search:
        return d
    return d.where(ilike_unescaped(F.col("title"), f"%{search}%"))


TITLE_SEARCH_SQL = f"SELECT dataset_id, title FROM datasets WHERE title ILIKE '%{DEFAULT_SEARCH}%' ESCAPE '\\'"


# --- existence and pages ----------------------------------------------------------
def _existence(spark, base_dir) -> DataFrame:
    """Datasets with the first reason their data still exists, or null."""
    d = _t(spark, base_dir, "datasets")
    inv = _t(spark, base_dir, "table_inventory").select("schema_name", "table_name").distinct()
    staging = (inv.where(F.col("schema_name") == "staging")
               .select(F.col("table_name").alias("staging_table_name"), F.lit(True).alias("_staging")))
    final = inv.select(F.col("schema_name").alias("_schema"), F.col("table_name").alias("final_table_name"),
                       F.lit(True).alias("_final"))
    j = (d.withColumn("_schema", F.lower("organization"))
         .join(staging, "staging_table_name", "left")
         .join(final, ["_schema", "final_table_name"], "left"))
    reason = (F.when(F.col("source_import_type").isin("empty", "prefilled"), F.lit("no_table_needed"))
              .when(F.col("_staging"), F.lit("staging"))
              .when(F.col("_final"), F.lit("final")))
    return j.withColumn("reason", reason).drop("_staging", "_final", "_schema")


def existing_datasets_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalog entries whose data still exists, with the first reason why."""
    return _existence(spark, base_dir).where(F.col("reason").isNotNull()).select("dataset_id", "reason")


_EXISTS_CTE = """
e AS (SELECT d.*, CASE WHEN d.source_import_type IN ('empty','prefilled') THEN 'no_table_needed'
        WHEN EXISTS (SELECT 1 FROM table_inventory t WHERE t.schema_name = 'staging' AND t.table_name = d.staging_table_name) THEN 'staging'
        WHEN EXISTS (SELECT 1 FROM table_inventory t WHERE t.schema_name = lower(d.organization) AND t.table_name = d.final_table_name) THEN 'final'
      END AS reason FROM datasets d)
"""
EXISTING_DATASETS_FILTER_SQL = f"WITH {_EXISTS_CTE} SELECT dataset_id, reason FROM e WHERE reason IS NOT NULL"


def _sort_key(datasets: DataFrame) -> DataFrame:
    return datasets.select(F.unix_micros("created_at").alias("created"), "dataset_id")


def _comes_before(row: Row, itself: bool = False) -> Column:
    """Datasets listed before the one with this sort key: newer ones, then smaller ids, undated ones last."""
    created = F.unix_micros("created_at")
    smaller = F.col("dataset_id") <= row["dataset_id"] if itself else F.col("dataset_id") < row["dataset_id"]
    newer = created.isNotNull() if row["created"] is None else F.coalesce(created > row["created"], F.lit(False))
    return newer | (created.eqNullSafe(F.lit(row["created"])) & smaller)


def catalog_page(spark: SparkSession, base_dir: str, offset: int = 0) -> DataFrame:
    """One page of 100 existing datasets, newest first, with the raw offset at
    which the next page starts."""
    order = [F.col("created_at").desc(), F.col("dataset_id").asc()]
    e = _existence(spark, base_dir).select("dataset_id", "created_at", "reason")
    existing = e.where(F.col("reason").isNotNull())
    if offset:
        first = _sort_key(e.orderBy(*order).offset(offset).limit(1)).first()
        existing = existing.where(~_comes_before(first) if first else F.lit(False))
    # Only datasets up to the end of the page are sorted and numbered, not the whole catalog.
    after = _sort_key(existing.orderBy(*order).offset(PAGE_SIZE).limit(1)).first()
    indexed = with_global_index(e.where(_comes_before(after, itself=True)) if after else e, order, "raw_index")
    # Top-(page+1) of the existing rows from the offset: a bounded top-k.
    head = (indexed.where(F.col("reason").isNotNull() & (F.col("raw_index") >= offset))
            .orderBy("raw_index").limit(PAGE_SIZE + 1))
    w = Window.orderBy("raw_index")
    ranked = head.withColumn("_k", F.row_number().over(w))
    nxt = F.max(F.when(F.col("_k") == PAGE_SIZE + 1, F.col("raw_index"))).over(Window.partitionBy(F.lit(1)))
    return (ranked.withColumn("next_offset", nxt)
            .where(F.col("_k") <= PAGE_SIZE)
            .select("dataset_id", "raw_index", "created_at",
                    F.col("next_offset").isNotNull().alias("has_more"), "next_offset"))


CATALOG_PAGE_SQL = f"""
WITH {_EXISTS_CTE},
i AS (SELECT *, row_number() OVER (ORDER BY created_at DESC, dataset_id ASC) - 1 AS raw_index FROM e),
k AS (SELECT *, row_number() OVER (ORDER BY raw_index) AS kk FROM i WHERE reason IS NOT NULL AND raw_index >= 0)
SELECT dataset_id, raw_index, created_at,
  (SELECT count(*) FROM k WHERE kk = 101) > 0 AS has_more,
  (SELECT max(raw_index) FROM k WHERE kk = 101) AS next_offset
FROM k WHERE kk <= 100
"""


def has_rules_flag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each dataset carries at least one sharing rule, and how many."""
    d = _t(spark, base_dir, "datasets").select("dataset_id")
    counts = _t(spark, base_dir, "access_rules").groupBy("dataset_id").agg(F.count(F.lit(1)).alias("rule_count"))
    j = d.join(counts, "dataset_id", "left").fillna(0, subset=["rule_count"])
    return j.select("dataset_id", (F.col("rule_count") > 0).alias("has_rules"), "rule_count")


HAS_RULES_FLAG_SQL = """
SELECT d.dataset_id, coalesce(c.n, 0) > 0 AS has_rules, coalesce(c.n, 0) AS rule_count
FROM datasets d LEFT JOIN (SELECT dataset_id, count(*) AS n FROM access_rules GROUP BY dataset_id) c USING (dataset_id)
"""


def _display_names(spark, base_dir) -> DataFrame:
    p = _t(spark, base_dir, "people")
    full = strip_ws(F.concat(strip_ws(F.coalesce("first_name", F.lit(""))), F.lit(" "),
                             strip_ws(F.coalesce("last_name", F.lit("")))))
    return p.select(F.col("username").alias("owner"), F.when(full != "", full).alias("display_name"))


def owner_display_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Owners resolved to 'First Last' display names; unknown or blank names stay null."""
    d = _t(spark, base_dir, "datasets").select("dataset_id", "owner")
    return d.join(_display_names(spark, base_dir), "owner", "left").select("dataset_id", "owner", "display_name")


_NAME_SQL = ("nullif(regexp_replace(regexp_replace(coalesce(p.first_name, ''), '^\\s+|\\s+$', '', 'g') || ' ' || "
             "regexp_replace(coalesce(p.last_name, ''), '^\\s+|\\s+$', '', 'g'), '^\\s+|\\s+$', '', 'g'), '')")
OWNER_DISPLAY_NAMES_SQL = f"""
SELECT d.dataset_id, d.owner, {_NAME_SQL} AS display_name FROM datasets d LEFT JOIN people p ON p.username = d.owner
"""


def catalog_listing_for_user(spark: SparkSession, base_dir: str, username: str = DEFAULT_USER,
                             groups: list[str] | None = None, admin: bool = False,
                             search: str = DEFAULT_SEARCH, offset: int = 0) -> DataFrame:
    """One catalog page as a user sees it: visible, existing, title-searched
    datasets with access level, rule flag and owner name."""
    groups = DEFAULT_GROUPS if groups is None else groups
    e = _existence(spark, base_dir).where(F.col("reason").isNotNull())
    if search:
        e = e.where(ilike_unescaped(F.col("title"), f"%{search}%"))
    levels = access_levels(e.select("dataset_id", "owner", "title", "created_at"),
                           _t(spark, base_dir, "access_rules"), username, groups, admin)
    visible = levels.where(F.col("access_level").isNotNull())
    page = visible.orderBy(F.col("created_at").desc(), F.col("dataset_id")).offset(offset).limit(PAGE_SIZE)
    ruled = _t(spark, base_dir, "access_rules").select("dataset_id").distinct().withColumn("has_rules", F.lit(True))
    return (page.join(ruled, "dataset_id", "left")
            .join(_display_names(spark, base_dir), "owner", "left")
            .select("dataset_id", "title", "created_at", "access_level",
                    F.coalesce("has_rules", F.lit(False)).alias("has_rules"),
                    F.col("display_name").alias("owner_name")))


CATALOG_LISTING_FOR_USER_SQL = f"""
WITH {_EXISTS_CTE}, {_ACCESS_CTE.replace('FROM datasets d', 'FROM e d')},
pg AS (SELECT * FROM a WHERE access_level IS NOT NULL AND reason IS NOT NULL
       AND title ILIKE '%{DEFAULT_SEARCH}%' ESCAPE '\\' ORDER BY created_at DESC, dataset_id LIMIT 100 OFFSET 0)
SELECT pg.dataset_id, pg.title, pg.created_at, pg.access_level,
  EXISTS (SELECT 1 FROM access_rules r WHERE r.dataset_id = pg.dataset_id) AS has_rules,
  {_NAME_SQL} AS owner_name
FROM pg LEFT JOIN people p ON p.username = pg.owner
"""


# --- groups -------------------------------------------------------------------
def _regex_valid(spark: SparkSession, pattern: str) -> bool:
    """Whether the JVM accepts the regular expression."""
    try:
        spark.range(1).select(F.lit("").rlike(pattern)).collect()
        return True
    except Exception:
        return False


def user_group_ids(spark: SparkSession, base_dir: str, mode: str = "ROLE", pattern: str = "GRP|GN_") -> DataFrame:
    """Console groups granting each user group-based access, in role or
    organisation mode, under a name filter; an invalid filter yields nothing."""
    people = _t(spark, base_dir, "people")
    groups = _t(spark, base_dir, "console_groups")
    if mode == "ROLE":
        keyed = people.select("username", F.explode("roles").alias("_key"))
        g = groups.where(F.col("kind") == "ROLE").select(F.upper("name").alias("_key"), "group_id", "name")
    elif mode == "ORG":
        keyed = people.select("username", F.col("organization").alias("_key"))
        g = groups.where(F.col("kind") == "ORG").select(F.col("name").alias("_key"), "group_id", "name")
    else:
        raise ValueError("mode must be 'ROLE' or 'ORG'")
    out = keyed.join(bounded_broadcast(g), "_key").select("username", "group_id", F.col("name").alias("group_name"))
    if pattern:
        if not _regex_valid(spark, pattern):
            return out.limit(0)
        out = out.where(F.col("group_name").rlike(pattern))
    return out.distinct()


USER_GROUP_IDS_SQL = """
SELECT DISTINCT p.username, g.group_id, g.name AS group_name
FROM (SELECT username, unnest(roles) AS role FROM people) p
JOIN console_groups g ON g.kind = 'ROLE' AND upper(g.name) = p.role
WHERE regexp_matches(g.name, 'GRP|GN_')
"""


def group_relabel(spark: SparkSession, base_dir: str, pattern: str = DEFAULT_GROUP_FILTER) -> DataFrame:
    """Console groups through a name filter, relabelled by its first capture group."""
    g = _t(spark, base_dir, "console_groups")
    if not pattern:
        return g.select("group_id", F.col("name").alias("label"))
    g = g.where(F.col("name").isNotNull() & (F.col("name") != "")).where(F.col("name").rlike(pattern))
    has_group = re.compile(pattern).groups > 0
    label = F.regexp_extract("name", pattern, 1) if has_group else F.col("name")
    return g.select("group_id", label.alias("label"))


GROUP_RELABEL_SQL = """
SELECT group_id, regexp_extract(name, '^(?:grp[_:]|GRP_)(.+)$', 1) AS label FROM console_groups
WHERE name IS NOT NULL AND name <> '' AND regexp_matches(name, '^(?:grp[_:]|GRP_)(.+)$')
"""


def metadata_privileges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalogue privileges of metadata-sharing rules per group, with rules
    whose group cannot be resolved flagged (their dataset fails publication)."""
    rules = _t(spark, base_dir, "access_rules").where(F.col("rule_type") == METADATA)
    groups = (_t(spark, base_dir, "console_groups").groupBy(F.lower("name").alias("_lname"))
              .agg(F.min("group_id").alias("group_id")))
    j = rules.withColumn("_lname", F.lower("group_or_role")).join(bounded_broadcast(groups), "_lname", "left")
    failed = (j.groupBy("dataset_id").agg(F.max(F.col("group_id").isNull()).alias("dataset_failed")))
    return (j.join(failed, "dataset_id")
            .select("rule_id", "dataset_id", "group_or_role", "group_id",
                    F.col("group_id").isNotNull().alias("resolved"),
                    F.lit(True).alias("view"), F.lit(True).alias("download"),
                    F.coalesce(F.col("rule_value") == WRITE, F.lit(False)).alias("editing"),
                    "dataset_failed"))


METADATA_PRIVILEGES_SQL = """
WITH g AS (SELECT lower(name) AS lname, min(group_id) AS group_id FROM console_groups GROUP BY 1),
j AS (SELECT r.*, g.group_id FROM access_rules r LEFT JOIN g ON g.lname = lower(r.group_or_role) WHERE r.rule_type = 'METADATA')
SELECT rule_id, dataset_id, group_or_role, group_id, group_id IS NOT NULL AS resolved, true AS view, true AS download,
  coalesce(rule_value = 'WRITE', false) AS editing,
  bool_or(group_id IS NULL) OVER (PARTITION BY dataset_id) AS dataset_failed
FROM j
"""


def normalize_role_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rule group names as map-server role names with a single ROLE_ prefix."""
    g = _t(spark, base_dir, "access_rules").select("group_or_role").distinct()
    return g.select("group_or_role", role_name(F.col("group_or_role")).alias("role"))


_ROLE_SQL = ("CASE WHEN {g} = '*' THEN '*' WHEN starts_with(upper(regexp_replace({g}, '^\\s+|\\s+$', '', 'g')), 'ROLE_') "
             "THEN upper(regexp_replace({g}, '^\\s+|\\s+$', '', 'g')) "
             "ELSE 'ROLE_' || upper(regexp_replace({g}, '^\\s+|\\s+$', '', 'g')) END")
NORMALIZE_ROLE_NAMES_SQL = (f"SELECT group_or_role, {_ROLE_SQL.format(g='group_or_role')} AS role "
                            "FROM (SELECT DISTINCT group_or_role FROM access_rules)")


def layer_acl_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Read and write role lists of each published layer, from its DATA rules."""
    d = _t(spark, base_dir, "datasets").where(F.col("data_id").contains(":"))
    rules = (_t(spark, base_dir, "access_rules").where(F.col("rule_type") == DATA)
             .select("dataset_id", role_name(F.col("group_or_role")).alias("role"), "rule_value"))
    # Roles per layer form a set bounded by the number of distinct groups.
    acl = rules.groupBy("dataset_id").agg(
        F.array_sort(F.collect_set("role")).alias("read_roles"),
        F.array_sort(F.collect_set(F.when(F.col("rule_value") == WRITE, F.col("role")))).alias("write_roles"))
    j = d.select("dataset_id", "data_id").join(acl, "dataset_id", "left")
    empty = F.array().cast("array<string>")
    layer = F.concat(F.substring_index("data_id", ":", 1), F.lit("."),
                     F.substr(F.col("data_id"), F.instr("data_id", ":") + 1))
    return j.select("dataset_id", layer.alias("acl_layer"),
                    F.coalesce("read_roles", empty).alias("read_roles"),
                    F.coalesce("write_roles", empty).alias("write_roles"))


def delete_access_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rules left after delete and unpublish requests and the cascade from
    datasets no longer in the catalog."""
    rules = _t(spark, base_dir, "access_rules")
    req = _t(spark, base_dir, "rule_requests")
    deletes = (req.where(F.col("action") == "delete")
               .select("dataset_id", "rule_type", "group_or_role").distinct())
    unpublished = (req.where(F.col("action") == "unpublish").select("dataset_id").distinct()
                   .withColumn("rule_type", F.lit(DATA)).withColumn("group_or_role", F.lit(EVERYONE)))
    keys = ["dataset_id", "rule_type", "group_or_role"]
    live = _t(spark, base_dir, "datasets").select("dataset_id")
    return (rules.join(deletes, keys, "left_anti")
            .join(unpublished, keys, "left_anti")
            .join(live, "dataset_id", "left_semi")
            .select("rule_id", "dataset_id", "rule_type", "group_or_role", "rule_value"))


DELETE_ACCESS_RULES_SQL = """
SELECT rule_id, dataset_id, rule_type, group_or_role, rule_value FROM access_rules r
WHERE NOT EXISTS (SELECT 1 FROM rule_requests q WHERE q.action = 'delete' AND q.dataset_id = r.dataset_id
                  AND q.rule_type = r.rule_type AND q.group_or_role = r.group_or_role)
  AND NOT (r.rule_type = 'DATA' AND r.group_or_role = '*'
           AND EXISTS (SELECT 1 FROM rule_requests q WHERE q.action = 'unpublish' AND q.dataset_id = r.dataset_id))
  AND EXISTS (SELECT 1 FROM datasets d WHERE d.dataset_id = r.dataset_id)
"""


def _rule_operations(spark, base_dir) -> DataFrame:
    """Distinct requests of live datasets as operations on rule keys:
    (key, requested_at, request_id, present after it, value)."""
    req = _t(spark, base_dir, "rule_requests").dropDuplicates()
    live = _t(spark, base_dir, "datasets").select("dataset_id")
    req = req.join(live, "dataset_id", "left_semi")
    a = F.col("action")
    typed = F.col("rule_type").isin(DATA, METADATA)
    public_key = a.isin("publish", "unpublish")
    return req.where(public_key | (a.isin("upsert", "delete") & typed)).select(
        "dataset_id",
        F.when(public_key, F.lit(DATA)).otherwise(F.col("rule_type")).alias("rule_type"),
        F.when(public_key, F.lit(EVERYONE)).otherwise(F.col("group_or_role")).alias("group_or_role"),
        "requested_at", "request_id",
        a.isin("upsert", "publish").alias("present"),
        F.when(a == "publish", F.lit(READ)).otherwise(F.coalesce("rule_value", F.lit(READ))).alias("value"),
    )


def upsert_access_rules(spark: SparkSession, base_dir: str, warehouse: str | None = None) -> DataFrame:
    """Access rules after merging the rule-change requests in time order,
    one rule per (dataset, type, group); stored as the new current version of
    the rule table and read back."""
    keys = ["dataset_id", "rule_type", "group_or_role"]
    ops = _rule_operations(spark, base_dir)
    # Last operation per key: a partial aggregate, safe for keys with many requests.
    last = ops.groupBy(*keys).agg(
        F.max(F.struct("requested_at", "request_id", "present", "value")).alias("_last"),
        F.max(~F.col("present")).alias("_removed"))
    rules = _t(spark, base_dir, "access_rules")
    j = rules.join(last, keys, "full_outer")
    has_op = F.col("_last").isNotNull()
    present = F.when(has_op, F.col("_last.present")).otherwise(F.col("rule_id").isNotNull())
    value = F.when(has_op, F.col("_last.value")).otherwise(F.col("rule_value"))
    keep_id = F.col("rule_id").isNotNull() & ~F.coalesce(F.col("_removed"), F.lit(False))
    result = j.where(present).select(*keys, value.alias("rule_value"), F.when(keep_id, F.col("rule_id")).alias("rule_id"))
    kept = result.where(F.col("rule_id").isNotNull())
    new = result.where(F.col("rule_id").isNull()).drop("rule_id")
    top = rules.agg(F.coalesce(F.max("rule_id"), F.lit(0)).alias("_top")).first()["_top"]
    numbered = with_global_index(new, [F.col(k) for k in keys], "_i")
    new = numbered.select((F.lit(top + 1) + F.col("_i")).alias("rule_id"), *keys, "rule_value")
    merged = kept.select("rule_id", *keys, "rule_value").unionByName(new)
    # The merged table replaces the stored one as a whole (a new version).
    root = warehouse or default_output(spark, "access_rules", base_dir)
    write_version(merged, root)
    return read_current(spark, root)


def publish_unpublish(spark: SparkSession, base_dir: str, warehouse: str | None = None) -> DataFrame:
    """Public flag of each dataset before and after the publish and unpublish
    requests (a public read rule for everyone), also set in the catalog."""
    d = _t(spark, base_dir, "datasets")
    before = (_t(spark, base_dir, "access_rules")
              .where((F.col("rule_type") == DATA) & (F.col("group_or_role") == EVERYONE))
              .select("dataset_id").distinct().withColumn("public_before", F.lit(True)))
    ops = _rule_operations(spark, base_dir).where(
        (F.col("rule_type") == DATA) & (F.col("group_or_role") == EVERYONE))
    last = ops.groupBy("dataset_id").agg(F.max(F.struct("requested_at", "request_id", "present")).alias("_last"))
    j = d.join(before, "dataset_id", "left").join(last, "dataset_id", "left")
    pb = F.coalesce("public_before", F.lit(False))
    pa = F.when(F.col("_last").isNotNull(), F.col("_last.present")).otherwise(pb)
    flags = j.select("dataset_id", pb.alias("public_before"), pa.alias("public_after"), (pb != pa).alias("changed"))
    change_table(spark, base_dir, "datasets", set_columns(flags.select("dataset_id", F.col("public_after").alias("gs_is_published"))), warehouse)
    return flags


PUBLISH_UNPUBLISH_SQL = """
WITH q AS (SELECT DISTINCT * FROM rule_requests),
ops AS (SELECT dataset_id, requested_at, request_id,
          CASE WHEN action IN ('publish') THEN true WHEN action = 'unpublish' THEN false
               WHEN action = 'upsert' AND rule_type = 'DATA' AND group_or_role = '*' THEN true
               WHEN action = 'delete' AND rule_type = 'DATA' AND group_or_role = '*' THEN false END AS present
        FROM q),
l AS (SELECT dataset_id, arg_max(present, (requested_at, request_id)) AS present FROM ops WHERE present IS NOT NULL GROUP BY 1),
b AS (SELECT DISTINCT dataset_id FROM access_rules WHERE rule_type = 'DATA' AND group_or_role = '*')
SELECT d.dataset_id, b.dataset_id IS NOT NULL AS public_before,
  coalesce(l.present, b.dataset_id IS NOT NULL) AS public_after,
  (b.dataset_id IS NOT NULL) <> coalesce(l.present, b.dataset_id IS NOT NULL) AS changed
FROM datasets d LEFT JOIN b USING (dataset_id) LEFT JOIN l USING (dataset_id)
"""


def default_metadata_group(spark: SparkSession, base_dir: str, default_name: str = DEFAULT_METADATA_GROUP) -> DataFrame:
    """Catalogue group owning each user's new metadata: the first non-system
    membership, else the named default group."""
    p = _t(spark, base_dir, "people")
    row = (_t(spark, base_dir, "console_groups").where(F.lower("name") == default_name.lower())
           .agg(F.min("group_id").alias("g")).first())
    fallback = row["g"] if row else None
    first = F.try_element_at(F.filter("group_ids", lambda g: g > SYSTEM_GROUP_MAX_ID), F.lit(1))
    gid = F.coalesce(first, F.lit(fallback).cast("long"))
    source = (F.when(first.isNotNull(), F.lit("membership"))
              .when(F.lit(fallback).isNotNull(), F.lit("default")))
    return p.select("username", gid.alias("group_id"), source.alias("source"))


DEFAULT_METADATA_GROUP_SQL = f"""
WITH f AS (SELECT min(group_id) AS g FROM console_groups WHERE lower(name) = lower('{DEFAULT_METADATA_GROUP}')),
p AS (SELECT username, list_filter(group_ids, lambda x: x > 2)[1] AS m FROM people)
SELECT username, coalesce(m, f.g) AS group_id,
  CASE WHEN m IS NOT NULL THEN 'membership' WHEN f.g IS NOT NULL THEN 'default' END AS source
FROM p, f
"""


LAYER_ACL_ROLLUP_SQL = f"""
WITH r AS (SELECT dataset_id, rule_value, {_ROLE_SQL.format(g='group_or_role')} AS role FROM access_rules WHERE rule_type = 'DATA'),
a AS (SELECT dataset_id, list_sort(list_distinct(list(role))) AS read_roles,
        list_sort(list_distinct(list(role) FILTER (WHERE rule_value = 'WRITE'))) AS write_roles FROM r GROUP BY dataset_id)
SELECT d.dataset_id, split_part(d.data_id, ':', 1) || '.' || substr(d.data_id, instr(d.data_id, ':') + 1) AS acl_layer,
  coalesce(a.read_roles, []) AS read_roles, coalesce(a.write_roles, []) AS write_roles
FROM datasets d LEFT JOIN a USING (dataset_id) WHERE contains(d.data_id, ':')
"""


UPSERT_ACCESS_RULES_SQL = """
WITH q AS (SELECT DISTINCT r.* FROM rule_requests r JOIN datasets d USING (dataset_id)),
ops AS (SELECT dataset_id,
          CASE WHEN action IN ('publish', 'unpublish') THEN 'DATA' ELSE rule_type END AS rule_type,
          CASE WHEN action IN ('publish', 'unpublish') THEN '*' ELSE group_or_role END AS group_or_role,
          requested_at, request_id, action IN ('upsert', 'publish') AS present,
          CASE WHEN action = 'publish' THEN 'READ' ELSE coalesce(rule_value, 'READ') END AS value
        FROM q WHERE action IN ('publish', 'unpublish') OR (action IN ('upsert', 'delete') AND rule_type IN ('DATA', 'METADATA'))),
l AS (SELECT dataset_id, rule_type, group_or_role, arg_max({'present': present, 'value': value}, (requested_at, request_id)) AS w,
        bool_or(NOT present) AS removed FROM ops GROUP BY ALL),
j AS (SELECT coalesce(a.dataset_id, l.dataset_id) AS dataset_id, coalesce(a.rule_type, l.rule_type) AS rule_type,
        coalesce(a.group_or_role, l.group_or_role) AS group_or_role,
        CASE WHEN l.w IS NOT NULL THEN l.w.present ELSE a.rule_id IS NOT NULL END AS present,
        CASE WHEN l.w IS NOT NULL THEN l.w.value ELSE a.rule_value END AS rule_value,
        CASE WHEN a.rule_id IS NOT NULL AND NOT coalesce(l.removed, false) THEN a.rule_id END AS rule_id
      FROM access_rules a FULL OUTER JOIN l ON a.dataset_id = l.dataset_id AND a.rule_type = l.rule_type
        AND a.group_or_role = l.group_or_role),
m AS (SELECT coalesce(max(rule_id), 0) AS top FROM access_rules)
SELECT coalesce(j.rule_id, m.top + row_number() OVER (PARTITION BY j.rule_id IS NULL ORDER BY j.dataset_id, j.rule_type, j.group_or_role))
         AS rule_id, j.dataset_id, j.rule_type, j.group_or_role, j.rule_value
FROM j, m WHERE j.present
"""
