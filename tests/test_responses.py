"""XML readers against a plain ElementTree parse of the same bodies."""

from __future__ import annotations

import datetime as dt
import xml.etree.ElementTree as ET

import duckdb
import pytest

from leaselens.sources import responses
from leaselens.sources.tables import SCHEMAS, read_table

from conftest import tables_dir

TAGS = responses.SYSTEM_TAGS


def brute_leases(bodies):
    out = []
    for rid, fw, body in bodies:
        try:
            root = ET.fromstring(body)
        except ET.ParseError:
            continue
        if root.get("status") != "success":
            continue
        pos = 0
        for iface in root.iter("interface"):
            for e in iface.findall("entry"):
                pos += 1

                def text(tag):
                    c = e.find(tag)
                    return None if c is None else (c.text or "")
                out.append((rid, pos, fw, iface.get("name"), text("ip"), text("mac"),
                            text("hostname"), text("leasetime")))
    return sorted(out, key=repr)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_lease_responses_match_elementtree(spark, folder):
    path = tables_dir(folder)
    bodies = duckdb.sql(
        f"SELECT response_id, firewall_id, body FROM '{path}/lease_responses.parquet'").fetchall()
    got = sorted((tuple(r) for r in responses.read_lease_responses(
        read_table(spark, path, "lease_responses")).collect()), key=repr)
    assert got == brute_leases(bodies)


def test_made_up_bodies(spark):
    # Bodies made up for the test: escapes, empty and missing children, an
    # empty interface, a cut-off body and an error body.
    bodies = [
        (1, '<response status="success"><result><interface name="a&amp;b">'
            "<entry><ip> 10.0.0.1 </ip><mac/><hostname>café &amp; &lt;x&gt; 'q'</hostname>"
            "<leasetime>Mon Mar  4 09:00:00 2024\n</leasetime></entry></interface>"
            '<interface name="empty"></interface><interface name="c"><entry><ip>10.0.0.2</ip>'
            "</entry><entry><ip>10.0.0.3</ip><hostname></hostname></entry></interface>"
            "</result></response>"),
        (2, '<response status="success"><result><interface name="a"><entry><ip>1'),
        (3, '<response status="error"><msg><line>no</line></msg></response>'),
    ]
    df = spark.createDataFrame(
        [(i, 7, dt.datetime(2025, 1, 1), "all", b) for i, b in bodies], SCHEMAS["lease_responses"])
    got = sorted((tuple(r) for r in responses.read_lease_responses(df).collect()), key=repr)
    assert got == brute_leases([(i, 7, b) for i, b in bodies])
    faults = {r.response_id: r.cause for r in responses.lease_response_faults(df).collect()}
    assert faults == {2: "malformed", 3: "status:error"}
    only_c = responses.read_lease_responses(df, interface="c").collect()
    assert [r.pos for r in only_c] == [2, 3]


ENTRY = '<result><interface name="a"><entry><ip>10.0.0.1</ip></entry></interface></result>'
GOOD = f'<response status="success">{ENTRY}</response>'
# Bodies made up for the test, with the cause that keeps them out, if any.
BODIES = [
    (GOOD, None),
    ('<?xml version="1.0"?>\n' + GOOD + "\n<!-- saved --> <?page 1?>\n", None),
    (GOOD.replace("<result>", "<result><!-- </response>x -->"), None),
    (GOOD.replace("<result>", "<result><response>inner</response><note>x</note>"), None),
    (GOOD.replace("10.0.0.1", "<![CDATA[</response>]]>"), None),
    (GOOD.replace("response", "other"), "malformed"),
    (f'<wrap status="success">{GOOD}</wrap>', "malformed"),
    (GOOD + GOOD, "malformed"),
    (GOOD + "<more/>", "malformed"),
    (GOOD + "x", "malformed"),
    ("x" + GOOD, "malformed"),
    (GOOD + "</response>", "malformed"),
    (GOOD[:60], "malformed"),
    (" <?xml version='1.0'?>" + GOOD, "malformed"),
    ("", "malformed"),
    (None, "malformed"),
    (f"<response>{ENTRY}</response>", "status:missing"),
]


def test_only_whole_responses_are_read(spark):
    df = spark.createDataFrame([(i, 7, dt.datetime(2025, 1, 1), "all", b) for i, (b, _) in enumerate(BODIES)],
                               SCHEMAS["lease_responses"])
    good = {i for i, (_, cause) in enumerate(BODIES) if cause is None}
    assert {r.response_id for r in responses.read_lease_responses(df).collect()} == good
    assert {r.response_id: r.cause for r in responses.lease_response_faults(df).collect()} == {
        i: cause for i, (_, cause) in enumerate(BODIES) if cause}


def test_only_whole_system_reports_are_read(spark):
    system = "<result><system><hostname>fw</hostname><serial>001</serial></system></result>"
    reports = [(b.replace(ENTRY, system), cause) for b, cause in BODIES if b and ENTRY in b]
    df = spark.createDataFrame([(i, 7, dt.datetime(2025, 1, 1), b) for i, (b, _) in enumerate(reports)],
                               SCHEMAS["system_responses"])
    got = {r.report_id: (r.hostname, r.serial) for r in responses.read_system_responses(df).collect()}
    assert got == {i: ("fw", "001") for i, (_, cause) in enumerate(reports) if cause is None}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_system_responses_match_elementtree(spark, folder):
    path = tables_dir(folder)
    rows = duckdb.sql(f"SELECT report_id, firewall_id, body FROM '{path}/system_responses.parquet'").fetchall()
    want = []
    for rid, fw, body in rows:
        try:
            root = ET.fromstring(body)
        except ET.ParseError:
            continue
        sysel = root.find("result/system")
        if root.get("status") != "success" or sysel is None:
            continue
        vals = []
        for t in TAGS:
            c = sysel.find(t)
            vals.append(None if c is None else (c.text or ""))
        want.append((rid, fw, *vals))
    got = responses.read_system_responses(read_table(spark, path, "system_responses")).drop(
        "received_at").collect()
    assert sorted(tuple(r) for r in got) == sorted(want)


def test_response_files_read_whole_documents(spark, tmp_path):
    # Two saved response files, made up for the test.
    (tmp_path / "a.xml").write_text(
        '<response status="success"><result><interface name="x">\n'
        "<entry><ip>10.0.0.1</ip><mac>aa:00:00:00:00:01</mac></entry>\n"
        "<entry><ip>10.0.0.2</ip></entry>\n</interface></result></response>")
    (tmp_path / "b.xml").write_text('<response status="error"><msg/></response>')
    saved = responses.response_files(spark, str(tmp_path), firewall_id=3)
    rows = responses.read_lease_responses(saved).collect()
    assert sorted((r.pos, r.ip, r.mac, r.firewall_id) for r in rows) == [
        (1, "10.0.0.1", "aa:00:00:00:00:01", 3), (2, "10.0.0.2", None, 3)]
    assert [r.cause for r in responses.lease_response_faults(saved).collect()] == ["status:error"]


def test_read_folders_of_saved_files(spark, tmp_path):
    # Saved responses made up for the test.
    leases = tmp_path / "leases"
    leases.mkdir()
    (leases / "r1.xml").write_text(
        '<response status="success"><result><interface name="eth1"><entry><ip>10.0.0.9</ip>'
        "<mac>AA:00:00:00:00:09</mac><hostname>cam</hostname><leasetime>Mon Mar  4 09:00:00 2024\n"
        "</leasetime></entry></interface></result></response>")
    system = tmp_path / "system"
    system.mkdir()
    (system / "s1.xml").write_text(
        '<response status="success"><result><system><hostname>fw</hostname>'
        "<serial>0007</serial><sw-version>11.1</sw-version></system></result></response>")
    rows = responses.read_leases(spark, str(leases), "eth1", firewall_id=1).collect()
    assert [(r.pos, r.mac, r.leasetime) for r in rows] == [(1, "AA:00:00:00:00:09", "Mon Mar  4 09:00:00 2024\n")]
    info = responses.read_system_info(spark, str(system), firewall_id=1).first()
    assert (info.hostname, info.serial, info.swversion, info.uptime) == ("fw", "0007", "11.1", None)
