"""Saved raw firewall responses (XML) to rows.

Responses are stored one per row, so each body is parsed whole with
``from_xml`` and its entries are numbered with ``posexplode``: document order
is exact, and the work spreads over any number of files and tasks.  Bodies
that are not one well-formed ``response`` element, or whose status is not
``success``, give no rows;
``lease_response_faults`` / ``system_response_faults`` report them with the
cause so that they can be quarantined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leaselens.sources.tables import STATUS_FIELDS

_S = T.StringType()

# The firewall's tag names for the 13 status fields, in status-column order.
SYSTEM_TAGS = [
    "hostname", "uptime", "model", "serial", "sw-version", "app-version",
    "av-version", "threat-version", "wildfire-version", "app-release-date",
    "av-release-date", "threat-release-date", "wildfire-release-date",
]

_ENTRY = T.StructType([T.StructField(n, _S) for n in ("ip", "mac", "hostname", "leasetime")])
LEASE_RESPONSE_SCHEMA = T.StructType([
    T.StructField("_status", _S),
    T.StructField("result", T.StructType([
        T.StructField("interface", T.ArrayType(T.StructType([
            T.StructField("_name", _S),
            T.StructField("entry", T.ArrayType(_ENTRY)),
        ]))),
    ])),
])

SYSTEM_RESPONSE_SCHEMA = T.StructType([
    T.StructField("_status", _S),
    T.StructField("result", T.StructType([
        T.StructField("system", T.StructType([T.StructField(t, _S) for t in SYSTEM_TAGS])),
    ])),
])

# Keep text exactly as sent (white space and the trailing newline included).
XML_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt_record",
    "ignoreSurroundingSpaces": "false",
}

RAW_ENTRY_COLUMNS = ["response_id", "pos", "firewall_id", "interface", "ip", "mac",
                     "hostname", "leasetime"]


# After the root element only white space, comments and instructions may follow.
# An entry arrives in the order (response_id, pos).  One body is one row
# (at most 2 GB), so pos is below 2**32, and a decimal holds both for any id.
_POSITIONS = 2 ** 32
ARRIVAL = T.DecimalType(38, 0)

# A declaration may only stand at the very start, so it cannot be wrapped.
_DECLARATION = r"\A\x{FEFF}?<\?xml\s[^>]*\?>"


def _parsed(df: DataFrame, schema: T.StructType, keep) -> DataFrame:
    """``x``, the parse of every body that is one well-formed ``response`` element, else NULL.

    Each body is read inside an outer element.  A cut-off or unbalanced body
    breaks that element; a second root, one of another name or stray text shows
    up beside the response.
    """
    outer = T.StructType([
        T.StructField("response", T.ArrayType(schema)),
        T.StructField("xs_any", T.ArrayType(_S)),  # elements of other names
        T.StructField("_VALUE", _S),  # text outside the elements
        T.StructField("_corrupt_record", _S),
    ])
    whole = F.concat(F.lit("<saved>"), F.regexp_replace("body", _DECLARATION, ""), F.lit("</saved>"))
    one = (F.col("saved._corrupt_record").isNull() & (F.size("saved.response") == 1)
           & F.col("saved.xs_any").isNull() & F.col("saved._VALUE").isNull())
    return (df.select(*keep, F.from_xml(whole, outer, XML_OPTIONS).alias("saved"))
            .select(*keep, F.when(one, F.get("saved.response", F.lit(0))).alias("x")))


def _fault(x) -> F.Column:
    return (
        F.when(x.isNull(), F.lit("malformed"))
        .when(F.coalesce(x["_status"], F.lit("")) != F.lit("success"),
              F.concat(F.lit("status:"), F.coalesce(x["_status"], F.lit("missing"))))
    )


def parse_lease_responses(responses: DataFrame) -> DataFrame:
    """Each response with its parse (``x``) and fault cause (NULL when usable)."""
    p = _parsed(responses, LEASE_RESPONSE_SCHEMA,
                ["response_id", "firewall_id", "received_at"])
    return p.withColumn("fault", _fault(F.col("x")))


def lease_response_faults(responses: DataFrame) -> DataFrame:
    """response_id and cause of every body that is malformed or not successful."""
    return parse_lease_responses(responses).where(F.col("fault").isNotNull()).select(
        "response_id", "firewall_id", "received_at", F.col("fault").alias("cause"))


def read_lease_responses(responses: DataFrame, interface: str = "all",
                         with_received_at: bool = False) -> DataFrame:
    """One raw row per lease entry of every usable response, in document order.

    ``pos`` is the entry's 1-based position among all entries of its body.
    ``interface`` other than 'all' keeps only entries under that interface.
    """
    p = parse_lease_responses(responses).where(F.col("fault").isNull())
    empty_entries = F.array().cast(T.ArrayType(_ENTRY))
    flat = F.flatten(F.transform(
        F.coalesce(F.col("x.result.interface"), F.array().cast(
            LEASE_RESPONSE_SCHEMA["result"].dataType["interface"].dataType)),
        lambda i: F.transform(
            F.coalesce(i["entry"], empty_entries),
            lambda e: F.struct(i["_name"].alias("interface"), e["ip"].alias("ip"),
                               e["mac"].alias("mac"), e["hostname"].alias("hostname"),
                               e["leasetime"].alias("leasetime")),
        ),
    ))
    extra = ["received_at"] if with_received_at else []
    rows = p.select("response_id", "firewall_id", *extra,
                    F.posexplode(flat).alias("pos0", "e"))
    out = rows.select(
        "response_id", (F.col("pos0") + 1).cast("int").alias("pos"), "firewall_id",
        *extra, "e.interface", "e.ip", "e.mac", "e.hostname", "e.leasetime",
    )
    if interface != "all":
        out = out.where(F.col("interface") == F.lit(interface))
    return out


def response_leases(responses: DataFrame) -> DataFrame:
    """Raw lease rows of saved responses, in the shape of the lease log.

    ``seq`` stands for (response_id, pos), the order of arrival.
    """
    entries = read_lease_responses(responses)
    return entries.select(
        (F.col("response_id").cast("decimal(20,0)") * F.lit(_POSITIONS).cast("decimal(10,0)")
         + F.col("pos")).cast(ARRIVAL).alias("seq"),
        F.lit(None).cast("long").alias("poll_id"), "firewall_id", "interface",
        "ip", "mac", "hostname", "leasetime")


def parse_system_responses(reports: DataFrame) -> DataFrame:
    p = _parsed(reports, SYSTEM_RESPONSE_SCHEMA, ["report_id", "firewall_id", "received_at"])
    fault = F.coalesce(
        _fault(F.col("x")),
        F.when(F.col("x.result.system").isNull(), F.lit("no_system")),
    )
    return p.withColumn("fault", fault)


def system_response_faults(reports: DataFrame) -> DataFrame:
    """report_id and cause of every report that gives no status row."""
    return parse_system_responses(reports).where(F.col("fault").isNotNull()).select(
        "report_id", "firewall_id", "received_at", F.col("fault").alias("cause"))


def read_system_responses(reports: DataFrame) -> DataFrame:
    """One row of the 13 status fields per usable system-info report."""
    p = parse_system_responses(reports).where(F.col("fault").isNull())
    return p.select(
        "report_id", "firewall_id", "received_at",
        *[F.col("x.result.system").getField(t).alias(f) for t, f in zip(SYSTEM_TAGS, STATUS_FIELDS)],
    )


_SAME_TIME = 2 ** 20  # numbers for the files of one millisecond


def response_files(spark, path: str, firewall_id: int | None = None,
                   interface: str = "all") -> DataFrame:
    """Saved responses stored as one XML file each, in the ``lease_responses`` shape.

    Each file is read whole (``wholetext``), so a response is one row and its
    entries keep their document order.  ``received_at`` is the file's
    modification time, and ``response_id`` rises with it; files of the same
    millisecond are told apart by a hash of their path.
    """
    files = spark.read.text(path, wholetext=True)
    saved = F.unix_millis(F.col("_metadata.file_modification_time"))
    return files.select(
        (saved * _SAME_TIME + F.pmod(F.xxhash64("_metadata.file_path"), F.lit(_SAME_TIME))).alias("response_id"),
        F.lit(firewall_id).cast("long").alias("firewall_id"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("received_at"),
        F.lit(interface).alias("interface"),
        F.col("value").alias("body"),
    )


def read_leases(spark, path: str, interface: str = "all",
                firewall_id: int | None = None) -> DataFrame:
    """Raw lease entries from a folder of saved lease responses (one XML file each)."""
    return read_lease_responses(response_files(spark, path, firewall_id), interface)


def read_system_info(spark, path: str, firewall_id: int | None = None) -> DataFrame:
    """Status rows from a folder of saved system-info responses (one XML file each)."""
    saved = response_files(spark, path, firewall_id).select(
        F.col("response_id").alias("report_id"), "firewall_id", "received_at", "body")
    return read_system_responses(saved)
