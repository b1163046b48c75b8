"""Jobs without check SQL, checked against plain Python over the same rows."""

from __future__ import annotations

import bisect
import collections
import math
import xml.etree.ElementTree as ET
from urllib.parse import unquote_plus

import duckdb
import pytest

from leaselens.operators import components, groups, ingest, mappings
from leaselens.plans import jobs
from leaselens.sources.tables import read_table, read_tables

from conftest import canon, rows_of, tables_dir

FOLDER = "sf0.01"


def typed_rows(path, where="true"):
    from leaselens.operators.ingest import TYPED_LEASES_CTE

    q = f"WITH {TYPED_LEASES_CTE} SELECT * FROM leases_once WHERE {where}"
    con = duckdb.connect()
    for t in ("lease_log",):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{path}/{t}.parquet'")
    cur = con.execute(q)
    cols = [d[0] for d in cur.description]
    return [dict(zip(cols, r)) for r in cur.fetchall()]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_link_random_macs_matches_union_find(spark, folder):
    path = tables_dir(folder)
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_host = collections.defaultdict(list)
    for r in typed_rows(path, "mac <> 'blank'"):
        h = r["hostname"].strip().lower()
        if h == "blank":
            continue
        parent.setdefault(r["mac"], r["mac"])
        by_host[h].append(r["mac"])
    for macs in by_host.values():
        for m in macs[1:]:
            a, b = find(macs[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comp = collections.defaultdict(list)
    for m in parent:
        comp[find(m)].append(m)
    want = sorted((m, min(ms), len(ms)) for ms in comp.values() for m in ms)
    got = sorted(tuple(r) for r in jobs.link_random_macs(spark, path).collect())
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_resolve_response_ips_matches_scan(spark, folder):
    path = tables_dir(folder)
    log = collections.defaultdict(list)
    for r in typed_rows(path):
        log[r["ip_num"]].append((r["polled_at"], r["seq"], r["mac"]))
    for v in log.values():
        v.sort()
    got = jobs.resolve_response_ips(spark, path).collect()
    assert got
    for r in got:
        rows = log.get(r.ip_num, [])
        i = bisect.bisect_right([x[0] for x in rows], r.received_at)
        want = rows[i - 1][2] if i else None
        assert r.log_mac == want, r
        assert r.agrees == (want is not None and want == r.entry_mac)


def test_approx_distinct_within_five_percent(spark):
    path = tables_dir(FOLDER)
    exact = collections.defaultdict(set)
    for r in typed_rows(path, "mac <> 'blank'"):
        exact[(r["firewall_id"], r["polled_at"].date())].add(r["mac"])
    got = jobs.approx_distinct_macs_daily(spark, path).collect()
    assert len(got) == len(exact)
    for r in got:
        n = len(exact[(r.firewall_id, r.day)])
        assert abs(r.approx_macs - n) <= 0.05 * n


def test_approx_quantiles_rank_error(spark):
    path = tables_dir(FOLDER)
    gaps = jobs.approx_renewal_gap_quantiles(spark, path).collect()
    leases = ingest.typed_leases(read_table(spark, path, "lease_log"))
    from leaselens.operators.history import renewal_gaps

    per = collections.defaultdict(list)
    for r in renewal_gaps(leases).collect():
        per[r.interface].append(r.gap)
    assert len(gaps) == len(per)
    for r in gaps:
        vals = sorted(per[r.interface])
        n = len(vals)
        assert r.gaps == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            lo = bisect.bisect_left(vals, v) + 1
            hi = bisect.bisect_right(vals, v)
            assert lo <= hi, "not an observed gap"
            assert min(abs(k - target) for k in range(lo, hi + 1)) <= 0.01 * n


def test_top_hostnames(spark):
    path = tables_dir(FOLDER)
    counts = collections.Counter(
        r["hostname"].strip().lower() for r in typed_rows(path)
        if r["hostname"].strip().lower() != "blank")
    n = sum(1 for _ in typed_rows(path))
    got = {r.hostname: r.approx_count for r in jobs.approx_top_hostnames(spark, path).collect()}
    assert len(got) == 20
    twentieth = sorted(counts.values(), reverse=True)[19]
    for h, c in got.items():
        assert abs(c - counts[h]) <= 0.001 * n
    for h, c in counts.items():
        if c > twentieth + 0.002 * n:
            assert h in got


def parse_doc(text):
    root = ET.fromstring(text)
    assert root.tag == "uid-message" and root.find("type").text == "update"
    logins = [(e.get("name"), e.get("ip")) for e in root.find("payload/login")]
    grps = [(e.get("name"), [m.get("name") for m in e.find("members")])
            for e in root.find("payload/groups")]
    return logins, grps


def test_document_round_trip(spark):
    path = tables_dir(FOLDER)
    docs = jobs.export_update_documents(spark, path).collect()
    assert len(docs) == 1
    logins, grps = parse_doc(docs[0].document)
    devices = read_table(spark, path, "devices")
    want = mappings.login_mappings(devices).collect()
    ip_of = {r.uid: r for r in want}
    assert sorted(logins) == sorted((r.name, r.ip) for r in want)
    keys = [tuple(int(x) for x in ip.split(".")) for _, ip in logins]
    assert keys == sorted(keys)
    assert len(ip_of) == len(logins)
    rosters = groups.rosters_by_name(read_table(spark, path, "device_groups"),
                                     read_table(spark, path, "group_members"), devices).collect()
    assert sorted(grps, key=repr) == sorted(((r.group_name, list(r.members)) for r in rosters), key=repr)
    names = [g for g, _ in grps if g is not None]
    assert names == sorted(names)


def test_sharded_documents_partition_the_single_one(spark):
    path = tables_dir(FOLDER)
    single_logins, single_groups = parse_doc(jobs.export_update_documents(spark, path).first().document)
    shards = jobs.export_update_documents_sharded(spark, path).collect()
    assert sorted(r.shard for r in shards) == list(range(16))
    all_logins, all_groups = [], []
    for r in shards:
        lg, gr = parse_doc(r.document)
        assert [x for x in single_logins if x in set(lg)] == lg
        all_logins += lg
        all_groups += gr
    assert sorted(all_logins) == sorted(single_logins)
    assert sorted(all_groups, key=repr) == sorted(single_groups, key=repr)


def test_request_bodies_decode_to_documents(spark):
    path = tables_dir(FOLDER)
    doc = jobs.export_update_documents(spark, path).first().document
    body = jobs.update_request_bodies(spark, path).first().body
    assert body.startswith("type=user-id&cmd=")
    assert unquote_plus(body[len("type=user-id&cmd="):]) == doc


def test_components_on_a_chain(spark):
    # Edges made up for the test: a chain a-b-c-d through h1..h3, a lone pair e-f.
    edges = spark.createDataFrame(
        [("d", "h3"), ("c", "h3"), ("c", "h2"), ("b", "h2"), ("b", "h1"), ("a", "h1"),
         ("e", "h9"), ("f", "h9")], "mac string, host string")
    got = {r.mac: r.label for r in components.connected_components(edges).collect()}
    assert got == {"a": "a", "b": "a", "c": "a", "d": "a", "e": "e", "f": "e"}


@pytest.mark.parametrize("shards", [1, 4])
def test_every_shard_present(spark, shards):
    path = tables_dir(FOLDER)
    from leaselens.plans.sync import export_documents

    d = export_documents(read_table(spark, path, "devices"), read_table(spark, path, "device_groups"),
                         read_table(spark, path, "group_members"), shards=shards)
    assert sorted(r.shard for r in d.collect()) == list(range(shards))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_refresh_firewall_status_matches_python(spark, folder):
    path = tables_dir(folder)
    con = duckdb.connect()
    reports = con.execute(
        f"SELECT report_id, firewall_id, received_at, body FROM '{path}/system_responses.parquet'").fetchall()
    status = con.execute(f"SELECT * FROM '{path}/firewall_status.parquet'").fetchall()
    from leaselens.sources.responses import SYSTEM_TAGS

    latest = {}
    for rid, fw, at, body in reports:
        try:
            root = ET.fromstring(body)
        except ET.ParseError:
            continue
        sysel = root.find("result/system")
        if root.get("status") != "success" or sysel is None:
            continue
        vals = [None if sysel.find(t) is None else (sysel.find(t).text or "") for t in SYSTEM_TAGS]
        if fw not in latest or (at, rid) > latest[fw][0]:
            latest[fw] = ((at, rid), vals)
    top = {}
    for row in status:
        top[row[1]] = max(top.get(row[1], row[0]), row[0])
    want = []
    for row in status:
        uid, fw = row[0], row[1]
        if top[fw] == uid and fw in latest:
            want.append((uid, fw, *latest[fw][1]))
        else:
            want.append(tuple(row))
    got = jobs.refresh_firewall_status(spark, path).collect()
    assert sorted(tuple(r) for r in got) == sorted(want)


def test_response_stream_equals_batch_merge(spark):
    path = tables_dir(FOLDER)
    from leaselens.operators import vendors
    from leaselens.sources.responses import response_leases

    devices = read_table(spark, path, "devices")
    leases, _ = ingest.normalize_leases(response_leases(read_table(spark, path, "lease_responses")))
    batch = vendors.enrich_vendors(
        ingest.merge_leases(devices, ingest.newest_lease_per_mac(leases)),
        read_table(spark, path, "oui_registry"))
    cols = ["mac", "vendor", "ip_num", "hostname", "display_name", "lease_time", "source"]
    stream = jobs.sync_stream_responses(spark, path)
    assert sorted(tuple(r) for r in stream.select(*cols).collect()) == \
        sorted(tuple(r) for r in batch.select(*cols).collect())
    assert stream.select("uid").distinct().count() == stream.count()


def test_classified_snapshot_splits_into_leases_and_rejects(spark, tmp_path):
    path = tables_dir("odd")
    from leaselens.plans.sync import read_classified, write_classified

    raw = read_table(spark, path, "lease_log")
    written = write_classified(raw, str(tmp_path))
    leases, rejects = read_classified(spark, written, raw)
    want_leases, want_rejects = ingest.normalize_leases(raw)
    assert sorted(tuple(r) for r in leases.drop("polled_at").collect()) == \
        sorted(tuple(r) for r in want_leases.collect())
    assert sorted(tuple(r) for r in rejects.collect()) == sorted(tuple(r) for r in want_rejects.collect())
    quarantine = spark.read.parquet(str(tmp_path / "quarantine"))
    assert sorted(tuple(r) for r in quarantine.collect()) == sorted(tuple(r) for r in rejects.collect())


def test_each_text_of_a_lease_is_split_once(spark):
    raw = read_table(spark, tables_dir("odd"), "lease_log")
    plan = ingest.typed_leases(raw)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("split(") == 2 and "initcap(" not in plan


def test_a_cycle_writes_its_document_in_pieces(spark, tmp_path):
    from leaselens.plans import sync

    tables = read_tables(spark, tables_dir("odd"))
    out = sync.sync_cycle(spark, tables, str(tmp_path))
    want = sync.export_documents(out.devices, tables["device_groups"], tables["group_members"]).first().document
    for name, start in (("documents", ""), ("request_bodies", "type=user-id&cmd=")):
        text = "".join(f.read_text() for f in sorted((tmp_path / name).glob("shard=0/*/*.txt")))
        plain = unquote_plus(text) if start else text
        assert plain.startswith(start) and ET.canonicalize(plain[len(start):].replace("\n", "")) == ET.canonicalize(want)
    assert spark.read.text(out.paths["documents"]).count() > 5


def test_chunk_stitching_does_not_change_results(spark):
    from leaselens.operators import sequences

    leases = ingest.typed_leases(read_table(spark, tables_dir(FOLDER), "lease_log"))
    one = sequences.earlier_maximum(leases, "mac", "polled_at", chunk_size=10 ** 12)
    many = sequences.earlier_maximum(leases, "mac", "polled_at", chunk_size=997)
    cols = ["seq", "mac", "polled_at", "_earlier_max"]
    assert sorted(tuple(r) for r in one.select(*cols).collect()) == \
        sorted(tuple(r) for r in many.select(*cols).collect())
    hours = sequences.runs(leases, "mac", "ip_num", chunk_unit="hour")
    days = sequences.runs(leases, "mac", "ip_num", chunk_unit="day")
    assert sorted(tuple(r) for r in hours.collect()) == sorted(tuple(r) for r in days.collect())
    s_hour = sequences.sessions(leases, "mac", 7200, chunk_unit="hour")
    s_day = sequences.sessions(leases, "mac", 7200, chunk_unit="day")
    assert sorted(tuple(r) for r in s_hour.collect()) == sorted(tuple(r) for r in s_day.collect())


def test_version_history_counts_every_report(spark):
    path = tables_dir("odd")
    seen = {}
    for r in jobs.read_system_responses(spark, path).collect():
        key = (r.firewall_id, r.swversion, r.appversion, r.avversion, r.wildfireversion)
        seen.setdefault(key, []).append(r.received_at)
    want = [(*k, min(t), max(t), len(t)) for k, t in seen.items()]
    assert rows_of(jobs.firewall_version_history(spark, path)) == canon(want)
