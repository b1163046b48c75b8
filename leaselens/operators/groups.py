"""Device groups: member lists, candidates, rosters and their health.

A roster is a group's distinct member names as exported to the firewall.
Names are compared ignoring case and trailing blanks, and each such class
keeps its smallest spelling by code point.  Rosters are built with one join
and two aggregations (the first one partial, per name class) instead of one
query per group, and empty groups are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leaselens.functions import fold, ip_text, is_named, name_of
from leaselens.operators import sqlparts as q



def empty_names():
    """An empty array<string>, for groups without members."""
    return F.array().cast("array<string>")


def live_members(members: DataFrame, devices: DataFrame) -> DataFrame:
    """Memberships whose device exists, with the device's name, ip_num and dotted IP."""
    d = devices.select(F.col("uid").alias("_duid"), name_of().alias("name"), "ip_num")
    j = members.join(d, members["device_uid"] == d["_duid"], "inner")
    return j.select("uid", "device_uid", "group_uid", "name", "ip_num",
                    ip_text("ip_num").alias("ip"))


def group_member_list(members: DataFrame, devices: DataFrame, group_uid=None) -> DataFrame:
    """Members of one group (or all) with name and IP, by membership uid."""
    m = members if group_uid is None else members.where(F.col("group_uid") == F.lit(group_uid))
    return (
        live_members(m, devices)
        .orderBy("uid")
        .select("group_uid", F.col("uid").alias("membership_uid"), "name", "ip")
    )


def member_candidates(devices: DataFrame, members: DataFrame, group_uids=(1,)) -> DataFrame:
    """Named devices not yet in each requested group, by numeric address.

    The requested groups are an explicit, caller-given list, so the fan-out is
    bounded by it: each named device is repeated once per requested group
    (an ``explode`` of a literal array, not a join), then existing
    memberships are removed with an anti-join on (group, device).
    """
    gids = [int(g) for g in group_uids]
    named = devices.where(is_named()).select(
        "uid", "ip_num", name_of().alias("name"), ip_text("ip_num").alias("ip"))
    pairs = named.withColumn(
        "group_uid", F.explode(F.array(*[F.lit(g).cast("long") for g in gids])))
    have = members.where(
        F.col("device_uid").isNotNull() & F.col("group_uid").isin(gids)
    ).select("group_uid", F.col("device_uid").alias("uid"))
    return (
        pairs.join(have, ["group_uid", "uid"], "left_anti")
        .orderBy(F.col("ip_num").asc_nulls_last(), "uid", "group_uid")
        .select("group_uid", "uid", "name", "ip")
    )


def _distinct_names(pairs: DataFrame, key: str) -> DataFrame:
    """One row per (key, name class) with the smallest spelling."""
    return (
        pairs.where(F.col("name").isNotNull())
        .groupBy(key, fold("name").alias("_nk"))
        .agg(F.min("name").alias("name"))
    )


def group_rosters(groups: DataFrame, members: DataFrame, devices: DataFrame) -> DataFrame:
    """Every group with its distinct member names, sorted by code point."""
    pairs = live_members(members, devices).select("group_uid", "name")
    rosters = (
        _distinct_names(pairs, "group_uid")
        .groupBy("group_uid")
        .agg(F.sort_array(F.collect_list("name")).alias("members"))
    )
    g = groups.select(F.col("uid").alias("group_uid"), "group_name")
    return g.join(rosters, "group_uid", "left").select(
        "group_uid", "group_name", F.coalesce("members", empty_names()).alias("members"))


def rosters_by_name(groups: DataFrame, members: DataFrame, devices: DataFrame) -> DataFrame:
    """Rosters of groups that share a name (case, trailing blanks ignored), merged."""
    g = groups.select(F.col("uid").alias("group_uid"), fold("group_name").alias("_gk"),
                      "group_name")
    classes = g.groupBy("_gk").agg(
        F.min("group_name").alias("group_name"), F.count("*").cast("int").alias("groups"))
    pairs = (
        live_members(members, devices).select("group_uid", "name")
        .join(g.select("group_uid", "_gk"), "group_uid", "inner")
    )
    rosters = (
        _distinct_names(pairs, "_gk")
        .groupBy("_gk")
        .agg(F.sort_array(F.collect_list("name")).alias("members"))
    )
    return classes.join(rosters, classes["_gk"].eqNullSafe(rosters["_gk"]), "left").select(
        "group_name", "groups", F.coalesce("members", empty_names()).alias("members"))


def roster_sizes(groups: DataFrame, members: DataFrame, devices: DataFrame) -> DataFrame:
    """Per group: memberships, live ones, dangling ones and distinct names."""
    d = devices.select(F.col("uid").alias("_duid"), F.lit(True).alias("_live"))
    m = members.join(d, members["device_uid"] == d["_duid"], "left")
    counts = m.groupBy("group_uid").agg(
        F.count("*").alias("memberships"),
        F.count("_live").alias("live"),
    )
    names = group_rosters(groups, members, devices).select(
        "group_uid", F.size("members").alias("distinct_names"))
    g = groups.select(F.col("uid").alias("group_uid"))
    zero = F.lit(0).cast("long")
    return (
        g.join(counts, "group_uid", "left")
        .join(names, "group_uid", "left")
        .select(
            "group_uid",
            F.coalesce("memberships", zero).alias("memberships"),
            F.coalesce("live", zero).alias("live"),
            (F.coalesce("memberships", zero) - F.coalesce("live", zero)).alias("dangling"),
            F.coalesce("distinct_names", F.lit(0)).alias("distinct_names"),
        )
    )


def dangling_memberships(members: DataFrame, devices: DataFrame,
                         groups: DataFrame) -> DataFrame:
    """Memberships pointing at no device or no group, or repeating a pair."""
    d = devices.select(F.col("uid").alias("_duid"), F.lit(True).alias("_has_dev"))
    g = groups.select(F.col("uid").alias("_guid"), F.lit(True).alias("_has_grp"))
    first = (
        members.where(F.col("device_uid").isNotNull() & F.col("group_uid").isNotNull())
        .groupBy("device_uid", "group_uid").agg(F.min("uid").alias("_first"))
    )
    m = (
        members.join(d, members["device_uid"] == d["_duid"], "left")
        .join(g, members["group_uid"] == g["_guid"], "left")
        .join(first, ["device_uid", "group_uid"], "left")
    )
    problems = F.filter(
        F.array(
            F.when(F.col("_has_dev").isNull(), F.lit("no_device")),
            F.when(F.col("_has_grp").isNull(), F.lit("no_group")),
            F.when(F.coalesce(F.col("uid") > F.col("_first"), F.lit(False)), F.lit("repeat")),
        ),
        lambda x: x.isNotNull(),
    )
    return (
        m.select("uid", "device_uid", "group_uid", problems.alias("problems"))
        .where(F.size("problems") > 0)
    )


GROUP_MEMBER_LIST_SQL = f"""
SELECT m.group_uid, m.uid AS membership_uid, coalesce(d.display_name, d.hostname) AS name,
  {q.IP_TEXT.format(c='d.ip_num')} AS ip
FROM group_members m JOIN devices d ON m.device_uid = d.uid
"""

MEMBER_CANDIDATES_SQL = f"""
SELECT 1 AS group_uid, d.uid, coalesce(d.display_name, d.hostname) AS name,
  {q.IP_TEXT.format(c='d.ip_num')} AS ip
FROM devices d
WHERE {q.NAMED}
  AND NOT EXISTS (SELECT 1 FROM group_members m WHERE m.group_uid = 1 AND m.device_uid = d.uid)
"""

_NAMES_CTE = """
pairs AS (
  SELECT m.group_uid, coalesce(d.display_name, d.hostname) AS name
  FROM group_members m JOIN devices d ON m.device_uid = d.uid
),
cls AS (
  SELECT group_uid, min(name) AS name FROM pairs WHERE name IS NOT NULL
  GROUP BY group_uid, lower(rtrim(name))
)
"""

GROUP_ROSTERS_SQL = f"""
WITH {_NAMES_CTE}
SELECT g.uid AS group_uid, g.group_name,
  coalesce((SELECT list_sort(list(c.name)) FROM cls c WHERE c.group_uid = g.uid), []) AS members
FROM device_groups g
"""

ROSTERS_BY_NAME_SQL = f"""
WITH {_NAMES_CTE},
gk AS (SELECT uid, group_name, lower(rtrim(group_name)) AS k FROM device_groups),
byname AS (
  SELECT gk.k, min(c.name) AS name FROM cls c JOIN gk ON c.group_uid = gk.uid
  GROUP BY gk.k, lower(rtrim(c.name))
)
SELECT min(group_name) AS group_name, CAST(count(*) AS INTEGER) AS groups,
  coalesce((SELECT list_sort(list(b.name)) FROM byname b WHERE b.k IS NOT DISTINCT FROM gk.k), []) AS members
FROM gk GROUP BY gk.k
"""

ROSTER_SIZES_SQL = f"""
WITH {_NAMES_CTE}
SELECT g.uid AS group_uid,
  (SELECT count(*) FROM group_members m WHERE m.group_uid = g.uid) AS memberships,
  (SELECT count(*) FROM group_members m JOIN devices d ON m.device_uid = d.uid
   WHERE m.group_uid = g.uid) AS live,
  (SELECT count(*) FROM group_members m WHERE m.group_uid = g.uid
   AND (m.device_uid IS NULL OR m.device_uid NOT IN (SELECT uid FROM devices))) AS dangling,
  CAST((SELECT count(*) FROM cls c WHERE c.group_uid = g.uid) AS INTEGER) AS distinct_names
FROM device_groups g
"""

DANGLING_MEMBERSHIPS_SQL = """
WITH p AS (
  SELECT m.uid, m.device_uid, m.group_uid,
    list_filter([
      CASE WHEN m.device_uid IS NULL OR m.device_uid NOT IN (SELECT uid FROM devices) THEN 'no_device' END,
      CASE WHEN m.group_uid IS NULL OR m.group_uid NOT IN (SELECT uid FROM device_groups) THEN 'no_group' END,
      CASE WHEN EXISTS (SELECT 1 FROM group_members o WHERE o.device_uid = m.device_uid
                        AND o.group_uid = m.group_uid AND o.uid < m.uid) THEN 'repeat' END
    ], lambda x: x IS NOT NULL) AS problems
  FROM group_members m
)
SELECT * FROM p WHERE len(problems) > 0
"""
