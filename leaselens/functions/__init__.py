"""Column expressions used inside the jobs (all JVM-side, no Python UDFs)."""

from leaselens.functions.columns import (
    fold,
    ip_from_parts,
    ip_from_text,
    ip_parts,
    ip_text,
    is_named,
    is_reserved,
    lease_time_from_parts,
    lease_time_from_text,
    lease_time_parts,
    mac_hex,
    name_of,
    sentinel,
    strip_ws,
    ts_literal,
    valid_ip_text,
    wall_day,
    wall_hour,
)

__all__ = [
    "fold", "ip_from_parts", "ip_from_text", "ip_parts", "ip_text", "is_named", "is_reserved",
    "lease_time_from_parts", "lease_time_from_text", "lease_time_parts", "mac_hex", "name_of", "sentinel", "strip_ws",
    "ts_literal", "valid_ip_text", "wall_day", "wall_hour",
]
