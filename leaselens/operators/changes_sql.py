"""DuckDB check SQL for the change operators (one batch of one kind)."""


_OCTET = "([01]?[0-9]{1,2}|2[0-4][0-9]|25[0-5])"


def _trim(c):
    return "regexp_replace(" + c + r", '^\s+|\s+$', '', 'g')"


def ip_ok(c):
    """SQL: the trimmed text is four decimal octets 0-255."""
    return "coalesce(regexp_matches(" + _trim(c) + ", '^" + r"\.".join([_OCTET] * 4) + "$'), false)"


def ip_num(c):
    """SQL: unsigned IPv4 number of valid dotted text, else NULL."""
    t = _trim(c)
    return (
        "CASE WHEN " + ip_ok(c) + " THEN "
        "CAST(split_part(" + t + ", '.', 1) AS BIGINT) * 16777216 + "
        "CAST(split_part(" + t + ", '.', 2) AS BIGINT) * 65536 + "
        "CAST(split_part(" + t + ", '.', 3) AS BIGINT) * 256 + "
        "CAST(split_part(" + t + ", '.', 4) AS BIGINT) END"
    )


def _name_ok(c):
    return "coalesce(length(" + c + ") BETWEEN 1 AND 50, false)"


DEVICE_REASON = f"""CASE
  WHEN action IN ('edit_static', 'rename', 'delete_dhcp', 'delete_static') AND uid IS NULL THEN 'no_uid'
  WHEN action IN ('add_static', 'edit_static') AND NOT {_name_ok('display_name')} THEN 'bad_name'
  WHEN action IN ('add_static', 'edit_static') AND NOT {ip_ok('ip')} THEN 'bad_ip'
  WHEN action NOT IN ('add_static', 'edit_static', 'rename', 'delete_dhcp', 'delete_static') THEN 'bad_action'
END"""

GROUP_REASON = f"""CASE
  WHEN action = 'add' AND NOT {_name_ok('group_name')} THEN 'bad_name'
  WHEN action IN ('edit', 'delete') AND uid IS NULL THEN 'no_uid'
END"""

VALIDATE_DEVICE_CHANGES_SQL = f"""
SELECT seq, action, r IS NULL AS ok, r AS reason
FROM (SELECT seq, action, {DEVICE_REASON} AS r FROM device_changes)
"""

VALIDATE_GROUP_CHANGES_SQL = f"""
SELECT seq, action, r IS NULL AS ok, r AS reason
FROM (SELECT seq, action, {GROUP_REASON} AS r FROM group_changes)
"""

ADD_STATIC_DEVICES_SQL = f"""
WITH v AS (
  SELECT *, lower(rtrim('st' || display_name)) AS k FROM device_changes
  WHERE action = 'add_static' AND ({DEVICE_REASON}) IS NULL
),
free AS (SELECT * FROM v WHERE k NOT IN (SELECT lower(rtrim(mac)) FROM devices)),
firsts AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY k ORDER BY seq) AS rn FROM free) WHERE rn = 1),
base AS (SELECT greatest(coalesce((SELECT max(uid) FROM devices), 0),
                         coalesce((SELECT max(device_uid) FROM group_members), 0)) AS b)
SELECT uid, mac, vendor, ip_num, hostname, display_name, lease_time, source FROM devices
UNION ALL
SELECT (SELECT b FROM base) + seq, 'st' || display_name, NULL, {ip_num('ip')}, NULL,
  display_name, submitted_at, 'form' FROM firsts
"""

EDIT_STATIC_DEVICES_SQL = f"""
WITH e AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY uid ORDER BY seq DESC) AS rn FROM device_changes
    WHERE action = 'edit_static' AND ({DEVICE_REASON}) IS NULL) WHERE rn = 1
)
SELECT d.uid, d.mac, d.vendor,
  CASE WHEN e.uid IS NULL THEN d.ip_num ELSE {ip_num('e.ip')} END AS ip_num,
  d.hostname,
  CASE WHEN e.uid IS NULL THEN d.display_name ELSE e.display_name END AS display_name,
  CASE WHEN e.uid IS NULL THEN d.lease_time ELSE e.submitted_at END AS lease_time,
  d.source
FROM devices d LEFT JOIN e ON d.uid = e.uid
"""

RENAME_DEVICES_SQL = """
WITH e AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY uid ORDER BY seq DESC) AS rn FROM device_changes
    WHERE action = 'rename' AND uid IS NOT NULL) WHERE rn = 1
)
SELECT d.uid, d.mac, d.vendor, d.ip_num, d.hostname,
  CASE WHEN e.uid IS NULL THEN d.display_name ELSE e.display_name END AS display_name,
  d.lease_time, d.source
FROM devices d LEFT JOIN e ON d.uid = e.uid
"""

_CASCADE = """
SELECT 'membership' AS kind, m.uid FROM group_members m
WHERE m.{key} IN (SELECT uid FROM c) AND m.{other} IS NOT NULL AND m.{other} <> 0
"""

DELETE_DHCP_DEVICES_SQL = """
WITH c AS (SELECT * FROM device_changes WHERE action = 'delete_dhcp' AND uid IS NOT NULL)
SELECT 'device' AS kind, d.uid FROM devices d
WHERE EXISTS (SELECT 1 FROM c WHERE c.uid = d.uid AND lower(rtrim(c.hostname)) = lower(rtrim(d.hostname)))
UNION ALL
""" + _CASCADE.format(key="device_uid", other="group_uid")

DELETE_STATIC_DEVICES_SQL = f"""
WITH c AS (SELECT * FROM device_changes WHERE action = 'delete_static' AND uid IS NOT NULL)
SELECT 'device' AS kind, d.uid FROM devices d
WHERE EXISTS (SELECT 1 FROM c WHERE c.uid = d.uid
  AND lower(rtrim(c.display_name)) = lower(rtrim(d.display_name))
  AND {ip_num('c.ip')} = d.ip_num)
UNION ALL
""" + _CASCADE.format(key="device_uid", other="group_uid")

ADD_GROUPS_SQL = f"""
WITH base AS (SELECT greatest(coalesce((SELECT max(uid) FROM device_groups), 0),
                              coalesce((SELECT max(group_uid) FROM group_members), 0)) AS b)
SELECT uid, group_name, description, CAST(NULL AS BIGINT) AS added_seq FROM device_groups
UNION ALL
SELECT (SELECT b FROM base) + seq, group_name, description, seq FROM group_changes
WHERE action = 'add' AND ({GROUP_REASON}) IS NULL
"""

EDIT_GROUPS_SQL = """
WITH e AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY uid ORDER BY seq DESC) AS rn FROM group_changes
    WHERE action = 'edit' AND uid IS NOT NULL) WHERE rn = 1
)
SELECT g.uid, g.group_name, CASE WHEN e.uid IS NULL THEN g.description ELSE e.description END AS description
FROM device_groups g LEFT JOIN e ON g.uid = e.uid
"""

DELETE_GROUPS_SQL = """
WITH c AS (SELECT * FROM group_changes WHERE action = 'delete' AND uid IS NOT NULL)
SELECT 'group' AS kind, g.uid FROM device_groups g
WHERE EXISTS (SELECT 1 FROM c WHERE c.uid = g.uid AND lower(rtrim(c.group_name)) = lower(rtrim(g.group_name)))
UNION ALL
""" + _CASCADE.format(key="group_uid", other="device_uid")

ADD_MEMBERS_SQL = """
SELECT uid, device_uid, group_uid, CAST(NULL AS BIGINT) AS added_seq FROM group_members
UNION ALL
SELECT (SELECT coalesce(max(uid), 0) FROM group_members) + seq, device_uid, group_uid, seq
FROM member_changes
WHERE action = 'add' AND group_uid IS NOT NULL AND device_uid IN (SELECT uid FROM devices)
"""

REMOVE_MEMBERS_SQL = """
SELECT * FROM group_members m
WHERE NOT (m.uid IN (SELECT uid FROM member_changes WHERE action = 'remove' AND uid IS NOT NULL)
           AND m.device_uid IS NOT NULL AND m.device_uid <> 0
           AND m.device_uid IN (SELECT uid FROM devices))
"""
