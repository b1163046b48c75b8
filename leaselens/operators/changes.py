"""Bulk form submissions applied to the device, group and membership tables.

Each kind of submission has its own operator that applies a batch of that
kind to the stored tables; the ``apply_*`` operators apply a whole mixed
batch as if one submission after another were applied in ``seq`` order.
That sequential meaning is computed with set operations: per-uid windows
give the device state each guarded delete sees, the first matching delete
removes a device, and adds are accepted against the order of deletions.

New rows get ``base + seq``: ``seq`` is unique per submission, and ``base``
is the largest key any table or submission refers to, so a new key never
collides with, or inherits, an old reference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leaselens.functions import fold, ip_from_text, valid_ip_text
from leaselens.operators.keys import max_key
from leaselens.sources.tables import DEVICE_COLUMNS

NAME_MAX = 50
DEVICE_UID_ACTIONS = ("edit_static", "rename", "delete_dhcp", "delete_static")
REMOVED_COLUMNS = ["kind", "uid"]


def _name_ok(c):
    return F.coalesce(F.length(c).between(1, NAME_MAX), F.lit(False))


# ------------------------------------------------------------ validation

def device_change_reason(action="action"):
    """First failing form rule of a device submission, NULL when it passes."""
    a = F.col(action)
    needs_uid = a.isin(*DEVICE_UID_ACTIONS)
    needs_name_ip = a.isin("add_static", "edit_static")
    return (
        F.when(needs_uid & F.col("uid").isNull(), F.lit("no_uid"))
        .when(needs_name_ip & ~_name_ok(F.col("display_name")), F.lit("bad_name"))
        .when(needs_name_ip & ~valid_ip_text("ip"), F.lit("bad_ip"))
        .when(~a.isin("add_static", *DEVICE_UID_ACTIONS), F.lit("bad_action"))
    )


def group_change_reason(action="action"):
    """First failing form rule of a group submission, NULL when it passes."""
    a = F.col(action)
    return (
        F.when((a == F.lit("add")) & ~_name_ok(F.col("group_name")), F.lit("bad_name"))
        .when(a.isin("edit", "delete") & F.col("uid").isNull(), F.lit("no_uid"))
    )


def _with_reasons(changes: DataFrame, reason) -> DataFrame:
    return changes.select("seq", "action", reason.isNull().alias("ok"), reason.alias("reason"))


def validate_device_changes(changes: DataFrame) -> DataFrame:
    """seq, action, ok and the first failing rule of each device submission."""
    return _with_reasons(changes, device_change_reason())


def validate_group_changes(changes: DataFrame) -> DataFrame:
    """seq, action, ok and the failing rule of each group submission."""
    return _with_reasons(changes, group_change_reason())


def _valid(changes: DataFrame, action: str, reason) -> DataFrame:
    return changes.where((F.col("action") == F.lit(action)) & reason.isNull())


def _last_per_uid(changes: DataFrame) -> DataFrame:
    """The submission with the greatest seq per uid (window group limit)."""
    w = Window.partitionBy("uid").orderBy(F.col("seq").desc())
    return changes.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


# ------------------------------------------------------------ devices

def _static_rows(adds: DataFrame, base: int) -> DataFrame:
    return adds.select(
        (F.lit(base) + F.col("seq")).alias("uid"),
        F.concat(F.lit("st"), F.col("display_name")).alias("mac"),
        F.lit(None).cast("string").alias("vendor"),
        ip_from_text("ip").alias("ip_num"),
        F.lit(None).cast("string").alias("hostname"),
        "display_name",
        F.col("submitted_at").alias("lease_time"),
        F.lit("form").alias("source"),
    )


def _device_base(devices, members, changes=None) -> int:
    refs = [(devices, "uid")]
    if members is not None:
        refs.append((members, "device_uid"))
    if changes is not None:
        refs.append((changes, "uid"))
    return max_key(*refs)


def _accept_adds(adds: DataFrame, blocked_until: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split valid adds into accepted and refused ones.

    ``blocked_until`` gives, per folded MAC, the seq from which an existing
    device with that MAC no longer exists (NULL: it always exists).  An add
    is eligible after that point; the first eligible add per MAC wins.
    """
    a = adds.withColumn("_k", fold(F.concat(F.lit("st"), F.col("display_name"))))
    a = a.join(blocked_until, "_k", "left")
    eligible = F.col("_has_dev").isNull() | F.coalesce(
        F.col("seq") > F.col("_free_from"), F.lit(False))
    a = a.withColumn("_eligible", eligible)
    first = a.where("_eligible").groupBy("_k").agg(F.min("seq").alias("_first"))
    a = a.join(first, "_k", "left")
    ok = F.col("_eligible") & (F.col("seq") == F.col("_first"))
    cols = [c for c in adds.columns]
    return a.where(ok).select(*cols), a.where(~ok).select(*cols)


def add_static_devices(devices: DataFrame, changes: DataFrame,
                       members: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Devices plus accepted static adds, and the quarantined adds with a reason."""
    reason = device_change_reason()
    all_adds = changes.where(F.col("action") == F.lit("add_static"))
    adds = all_adds.where(reason.isNull())
    existing = devices.select(fold("mac").alias("_k")).distinct().select(
        "_k", F.lit(True).alias("_has_dev"), F.lit(None).cast("long").alias("_free_from"))
    accepted, refused = _accept_adds(adds, existing)
    base = _device_base(devices, members)
    out = devices.select(*DEVICE_COLUMNS).unionByName(_static_rows(accepted, base))
    quarantine = all_adds.where(reason.isNotNull()).select(
        "seq", "action", reason.alias("reason")).unionByName(
        refused.select("seq", "action", F.lit("duplicate_mac").alias("reason")))
    return out, quarantine


def _set_columns(devices: DataFrame, updates: DataFrame, cols: dict) -> DataFrame:
    """Left-join per-uid updates; a matched flag decides, so NULL values apply too."""
    u = updates.select(F.col("uid").alias("_u"), F.lit(True).alias("_hit"),
                       *[v.alias(f"_new_{k}") for k, v in cols.items()])
    j = devices.join(u, devices["uid"] == u["_u"], "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    return j.select(*[
        F.when(hit, F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c) if c in cols else F.col(c)
        for c in devices.columns
    ])


def edit_static_devices(devices: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply the latest valid edit per uid: display name, address and time."""
    edits = _last_per_uid(_valid(changes, "edit_static", device_change_reason()))
    return _set_columns(devices, edits, {
        "display_name": F.col("display_name"),
        "ip_num": ip_from_text("ip"),
        "lease_time": F.col("submitted_at"),
    })


def rename_devices(devices: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply the latest rename per uid; '' stays '' and NULL stays NULL."""
    renames = _last_per_uid(changes.where(
        (F.col("action") == F.lit("rename")) & F.col("uid").isNotNull()))
    return _set_columns(devices, renames, {"display_name": F.col("display_name")})


def _cascade(members: DataFrame, uids: DataFrame, key: str, other: str) -> DataFrame:
    """Memberships removed by a cascade on ``key`` (skipping NULL or 0 ``other``)."""
    return members.join(uids.select(F.col("uid").alias(key)).distinct(), key, "left_semi").where(
        F.col(other).isNotNull() & (F.col(other) != F.lit(0)))


def _removed(kind: str, df: DataFrame) -> DataFrame:
    return df.select(F.lit(kind).alias("kind"), "uid")


def _delete_devices(devices, members, deletes, guard):
    d = devices.alias("d")
    c = deletes.alias("c")
    hit = d.join(c, (F.col("d.uid") == F.col("c.uid")) & guard, "left_semi")
    gone_members = _cascade(members, deletes, "device_uid", "group_uid")
    removed = _removed("device", hit).unionByName(_removed("membership", gone_members))
    return (removed, devices.join(hit.select("uid"), "uid", "left_anti"),
            members.join(gone_members.select("uid"), "uid", "left_anti"))


def delete_dhcp_devices(devices: DataFrame, members: DataFrame, changes: DataFrame):
    """(removed rows, devices, memberships) after host-name guarded deletes."""
    deletes = changes.where((F.col("action") == F.lit("delete_dhcp")) & F.col("uid").isNotNull())
    guard = F.coalesce(fold("d.hostname") == fold("c.hostname"), F.lit(False))
    return _delete_devices(devices, members, deletes, guard)


def delete_static_devices(devices: DataFrame, members: DataFrame, changes: DataFrame):
    """(removed rows, devices, memberships) after name-and-address guarded deletes."""
    deletes = changes.where((F.col("action") == F.lit("delete_static")) & F.col("uid").isNotNull())
    guard = F.coalesce(
        (fold("d.display_name") == fold("c.display_name"))
        & (F.col("d.ip_num") == ip_from_text("c.ip")), F.lit(False))
    return _delete_devices(devices, members, deletes, guard)


def apply_device_changes(devices: DataFrame, members: DataFrame, changes: DataFrame,
                         base: int | None = None):
    """All device submissions applied in seq order.

    Added devices get uids above ``base``, by default the greatest uid that any
    of the tables holds.

    Returns (devices, memberships, quarantine).  Per uid, a window over the
    valid submissions carries the display name and address each guarded
    delete sees; the first delete whose guard matches removes the device, and
    later submissions for it do nothing.  Adds are accepted once no existing
    device holds their MAC (it may be deleted earlier in the batch) and no
    earlier add took it.
    """
    reason = device_change_reason()
    valid = changes.where(reason.isNull())
    targeted = valid.where(F.col("action").isin(*DEVICE_UID_ACTIONS))
    d = devices.select(F.col("uid"), F.col("display_name").alias("_dn0"),
                       F.col("ip_num").alias("_ip0"), F.col("hostname").alias("_host"))
    ev = targeted.join(d, "uid", "inner")
    is_edit = F.col("action") == F.lit("edit_static")
    sets_name = F.col("action").isin("edit_static", "rename")
    before = Window.partitionBy("uid").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    # A struct is non-NULL even when the name it carries is NULL, so a rename
    # to NULL is remembered as a value, not skipped.
    ev = ev.withColumn("_new_ip", F.when(is_edit, ip_from_text("ip"))).withColumn(
        "_name_set", F.last(F.when(sets_name, F.struct(F.col("display_name").alias("v"))),
                            ignorenulls=True).over(before)).withColumn(
        "_ip_set", F.last("_new_ip", ignorenulls=True).over(before))
    cur_name = F.when(F.col("_name_set").isNotNull(), F.col("_name_set.v")).otherwise(F.col("_dn0"))
    cur_ip = F.coalesce(F.col("_ip_set"), F.col("_ip0"))
    matched = (
        ((F.col("action") == F.lit("delete_dhcp"))
         & F.coalesce(fold("_host") == fold("hostname"), F.lit(False)))
        | ((F.col("action") == F.lit("delete_static"))
           & F.coalesce((fold(cur_name) == fold("display_name"))
                        & (cur_ip == ip_from_text("ip")), F.lit(False)))
    )
    deleted = ev.where(matched).groupBy("uid").agg(F.min("seq").alias("_deleted_at"))

    # final values of surviving devices: the last name setter and the last edit
    finals = ev.groupBy("uid").agg(
        F.max_by(F.when(sets_name, F.struct(F.col("display_name").alias("v"))),
                 F.when(sets_name, F.col("seq"))).alias("_name"),
        F.max_by(F.when(is_edit, F.struct(F.col("_new_ip").alias("ip"),
                                          F.col("submitted_at").alias("t"))),
                 F.when(is_edit, F.col("seq"))).alias("_edit"),
    )
    survivors = devices.join(deleted, "uid", "left_anti").join(finals, "uid", "left")
    kept = survivors.select(
        "uid", "mac", "vendor",
        F.when(F.col("_edit").isNotNull(), F.col("_edit.ip")).otherwise(F.col("ip_num")).alias("ip_num"),
        "hostname",
        F.when(F.col("_name").isNotNull(), F.col("_name.v")).otherwise(F.col("display_name"))
        .alias("display_name"),
        F.when(F.col("_edit").isNotNull(), F.col("_edit.t")).otherwise(F.col("lease_time"))
        .alias("lease_time"),
        "source",
    )

    # adds: an existing MAC blocks until its device is deleted
    holders = devices.select(fold("mac").alias("_k"), "uid").join(deleted, "uid", "left")
    blocked = holders.groupBy("_k").agg(
        F.lit(True).alias("_has_dev"),
        F.when(F.count("_deleted_at") == F.count("*"), F.max("_deleted_at")).alias("_free_from"),
    )
    adds = valid.where(F.col("action") == F.lit("add_static"))
    accepted, refused = _accept_adds(adds, blocked)
    if base is None:
        base = _device_base(devices, members, changes)
    out = kept.unionByName(_static_rows(accepted, base))

    deletes = valid.where(F.col("action").isin("delete_dhcp", "delete_static"))
    gone = _cascade(members, deletes, "device_uid", "group_uid")
    members_out = members.join(gone.select("uid"), "uid", "left_anti")
    quarantine = changes.where(reason.isNotNull()).select(
        "seq", "action", reason.alias("reason")).unionByName(
        refused.select("seq", "action", F.lit("duplicate_mac").alias("reason")))
    return out, members_out, quarantine


# ------------------------------------------------------------ groups

def _group_base(groups, members, changes=None) -> int:
    refs = [(groups, "uid"), (members, "group_uid")]
    if changes is not None:
        refs.append((changes, "uid"))
    return max_key(*refs)


def _group_rows(adds: DataFrame, base: int) -> DataFrame:
    return adds.select((F.lit(base) + F.col("seq")).alias("uid"), "group_name", "description",
                       F.col("seq").alias("added_seq"))


def add_groups(groups: DataFrame, changes: DataFrame, members: DataFrame) -> DataFrame:
    """Groups plus one new group per valid add; repeated names are allowed."""
    adds = _valid(changes, "add", group_change_reason())
    base = _group_base(groups, members)
    kept = groups.select("uid", "group_name", "description",
                         F.lit(None).cast("long").alias("added_seq"))
    return kept.unionByName(_group_rows(adds, base))


def edit_groups(groups: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply the latest description edit per uid ('' and NULL included)."""
    edits = _last_per_uid(changes.where((F.col("action") == F.lit("edit"))
                                        & F.col("uid").isNotNull()))
    return _set_columns(groups, edits, {"description": F.col("description")})


def _group_deletes(groups, members, deletes):
    g, c = groups.alias("g"), deletes.alias("c")
    guard = F.coalesce(fold("g.group_name") == fold("c.group_name"), F.lit(False))
    hit = g.join(c, (F.col("g.uid") == F.col("c.uid")) & guard, "left_semi")
    gone = _cascade(members, deletes, "group_uid", "device_uid")
    return hit, gone


def delete_groups(groups: DataFrame, members: DataFrame, changes: DataFrame):
    """(removed rows, groups, memberships) after name-guarded group deletes."""
    deletes = changes.where((F.col("action") == F.lit("delete")) & F.col("uid").isNotNull())
    hit, gone = _group_deletes(groups, members, deletes)
    removed = _removed("group", hit).unionByName(_removed("membership", gone))
    return (removed, groups.join(hit.select("uid"), "uid", "left_anti"),
            members.join(gone.select("uid"), "uid", "left_anti"))


def apply_group_changes(groups: DataFrame, members: DataFrame, changes: DataFrame):
    """All group submissions in seq order: (groups, memberships, quarantine).

    Group names never change, so a delete's guard does not depend on earlier
    edits; an edit of a deleted group does nothing because the group is gone.
    New groups get keys no submission can name.
    """
    reason = group_change_reason()
    valid = changes.where(reason.isNull())
    deletes = valid.where(F.col("action") == F.lit("delete"))
    hit, gone = _group_deletes(groups, members, deletes)
    edits = _last_per_uid(valid.where(F.col("action") == F.lit("edit")))
    kept = _set_columns(groups.join(hit.select("uid"), "uid", "left_anti"), edits,
                        {"description": F.col("description")})
    base = _group_base(groups, members, changes)
    out = kept.select("uid", "group_name", "description",
                      F.lit(None).cast("long").alias("added_seq")).unionByName(
        _group_rows(valid.where(F.col("action") == F.lit("add")), base))
    quarantine = changes.where(reason.isNotNull()).select("seq", "action", reason.alias("reason"))
    return out, members.join(gone.select("uid"), "uid", "left_anti"), quarantine


# ------------------------------------------------------------ memberships

def _member_adds(members, devices, changes, base):
    adds = changes.where(F.col("action") == F.lit("add"))
    dev = devices.select(F.col("uid").alias("device_uid")).distinct().withColumn("_dev", F.lit(True))
    a = adds.join(dev, "device_uid", "left")
    why = (F.when(F.col("group_uid").isNull(), F.lit("no_group"))
           .when(F.col("_dev").isNull(), F.lit("no_device")))
    accepted = a.where(why.isNull()).select(
        (F.lit(base) + F.col("seq")).alias("uid"), "device_uid", "group_uid",
        F.col("seq").alias("added_seq"))
    refused = a.where(why.isNotNull()).select("seq", "action", why.alias("reason"))
    return accepted, refused


def _removable(members, devices, changes):
    """Memberships hit by remove submissions whose device exists (and is not 0)."""
    keys = changes.where((F.col("action") == F.lit("remove")) & F.col("uid").isNotNull()).select(
        "uid").distinct()
    live = members.where(F.col("device_uid").isNotNull() & (F.col("device_uid") != F.lit(0)))
    live = live.join(devices.select(F.col("uid").alias("device_uid")).distinct(),
                     "device_uid", "left_semi")
    return live.join(keys, "uid", "left_semi")


def add_members(members: DataFrame, devices: DataFrame, changes: DataFrame):
    """(memberships plus accepted adds, quarantined adds)."""
    base = max_key((members, "uid"))
    accepted, refused = _member_adds(members, devices, changes, base)
    kept = members.select("uid", "device_uid", "group_uid",
                          F.lit(None).cast("long").alias("added_seq"))
    return kept.unionByName(accepted), refused


def remove_members(members: DataFrame, devices: DataFrame, changes: DataFrame) -> DataFrame:
    """Memberships left after removes whose member device exists."""
    gone = _removable(members, devices, changes)
    return members.join(gone.select("uid"), "uid", "left_anti")


def apply_member_changes(members: DataFrame, devices: DataFrame, changes: DataFrame):
    """All membership submissions in seq order: (memberships, quarantine).

    Added memberships get keys above every stored and submitted uid, so a
    remove can only hit memberships that existed before the batch.
    """
    base = max_key((members, "uid"), (changes, "uid"))
    accepted, refused = _member_adds(members, devices, changes, base)
    gone = _removable(members, devices, changes)
    kept = members.join(gone.select("uid"), "uid", "left_anti").select(
        "uid", "device_uid", "group_uid", F.lit(None).cast("long").alias("added_seq"))
    removes = changes.where(F.col("action") == F.lit("remove"))
    missed = removes.join(gone.select("uid").withColumn("_hit", F.lit(True)), "uid", "left") \
        .where(F.col("_hit").isNull()).select("seq", "action", F.lit("no_membership").alias("reason"))
    return kept.unionByName(accepted), refused.unionByName(missed)
