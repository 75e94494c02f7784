import base64
import hashlib

from newsgrid.llm import url_reputation, warc

#: Made-up pages with a null, equal and empty payloads, and urls that are hard to take apart.
PAGES = [(4, "http://a.org/1", "<p>é</p>\r\n\r\nWARC/1.1"), (2, "http://a.org/2", "<p>é</p>\r\n\r\nWARC/1.1"), (3, None, None),
         (1, "HTTP://B.example.NET/en/x?y", ""), (9, "http://example.com/de/", "other\n"), (10, "no scheme", "other\n"),
         (11, "http://notnet?a://b", "x"), (12, "http://x.org#/fr/", "y"), (13, "http://x.org/fr/#z", "z")]


def pages(spark):
    return spark.createDataFrame(PAGES, "page_id long, url string, html string")


def test_archives_give_back_every_page(spark, scratch):
    warc.write_archives(pages(spark), f"{scratch}/warc", records_per_file=2)
    found = {r["page_id"]: r for r in warc.restore_revisits(warc.read_archives(spark, f"{scratch}/warc")).collect()}
    first = {}
    for key, url, html in sorted(PAGES, key=lambda p: p[0]):
        data = (html or "").encode()
        original = first.setdefault(data, key)
        r = found.pop(key)
        assert r["record_type"] == ("response" if original == key else "revisit")
        assert r["refers_to"] == (None if original == key else original)
        assert r["payload_bytes"] == len(data)
        assert r["payload_digest"] == base64.b32encode(hashlib.sha1(data).digest()).decode()
        if original == key:
            assert bytes(r["payload"]) == data
    assert not found


def test_full_bitmaps_change_no_record(spark):
    found = pages(spark).union(pages(spark)).union(spark.range(100, 400).selectExpr("id", "'u'", "string(id % 150)"))
    headers = warc.resolve_revisits(found)
    payload = {(r["page_id"], r["html"] or "") for r in found.collect()}
    for bits in (1, 64, warc.BITS):
        records = warc.pages_to_write(found, headers, bits).collect()
        assert len(records) == 2 * len(PAGES) + 300
        assert all((r["html"] is None) == (r["refers_to"] is not None) for r in records)
        assert all(r["html"] is None or (r["page_id"], r["html"]) in payload for r in records)
        assert sorted(r["page_id"] for r in records if r["refers_to"]) == sorted([4, 4, 3, 3, 10, 10, *range(250, 400)])


def test_longest_fitting_rule_decides(spark):
    rules = (url_reputation.Rule("block", "net"), url_reputation.Rule("allow", "example.net", "/en/"),
             url_reputation.Rule("block", "example.com", "/de/"), url_reputation.Rule("allow", "org", "/fr/"))
    outcomes = spark.createDataFrame([("x.org", True)] * 50 + [("a.org", False)] * 50, "host string, bad boolean")
    found = {r["page_id"]: tuple(r)[1:5] for r in url_reputation.judge(pages(spark), outcomes, rules)
             .select("page_id", "host", "path", "rule", "verdict").collect()}
    assert found == {
        1: ("b.example.net", "/en/x", "example.net/en/", "allow"), 2: ("a.org", "/2", None, "allow"), 3: ("", "", None, "allow"),
        4: ("a.org", "/1", None, "allow"), 9: ("example.com", "/de/", "example.com/de/", "block"), 10: ("", "", None, "allow"),
        11: ("notnet", "", None, "allow"), 12: ("x.org", "", None, "block"), 13: ("x.org", "/fr/", "org/fr/", "allow")}
    assert url_reputation.judge(pages(spark).where("page_id < 0"), outcomes, rules).count() == 0


def levels(df):
    return {r["host"]: (r["domain"], r["suffix"]) for r in df.collect()}


def test_registered_domains(spark):
    hosts = spark.createDataFrame([(h,) for h in (
        "a.b.example.co.uk", "example.co.uk:8080", "co.uk", "x.y.github.io", "me@www.site.com.", "10.0.0.1:80", "[::1]:80", "localhost", "")], "host string")
    common = {"a.b.example.co.uk": ("example.co.uk", "co.uk"), "example.co.uk:8080": ("example.co.uk", "co.uk"),
              "me@www.site.com.": ("site.com", "com"), "10.0.0.1:80": ("10.0.0.1", "ip"), "[::1]:80": ("[::1]", "ip"),
              "localhost": ("localhost", "localhost"), "": ("", "")}
    assert levels(url_reputation.with_levels(hosts)) == {**common, "co.uk": ("co.uk", "uk"), "x.y.github.io": ("github.io", "io")}
    listed = spark.createDataFrame([("uk",), ("co.uk",), ("com",), ("io",), ("github.io",), ("github.io",)], "suffix string")
    assert levels(url_reputation.with_levels(hosts, listed)) == {**common, "co.uk": ("co.uk", "co.uk"), "x.y.github.io": ("y.github.io", "github.io")}


def test_posteriors_at_all_levels(spark):
    # One page for each of four hosts, so no level shows how much groups differ and every prior counts as ten pages.
    outcomes = spark.createDataFrame([("a.one.org", True), ("b.two.org", True), ("c.three.com", False), ("d.four.net", False)], "host string, bad boolean")
    found = {r["host"]: r["bad_rate"] for r in url_reputation.reputation(outcomes.where("host != 'b.two.org'")).collect()}
    suffix = (1 + 10 / 3) / 11
    domain = (1 + 10 * suffix) / 11
    assert abs(found["a.one.org"] - (1 + 10 * domain) / 11) < 1e-12
    assert abs(found["c.three.com"] - 10 / 11 * 10 / 11 * 10 / 11 / 3) < 1e-12


def test_a_bad_host_is_blocked_and_its_good_neighbour_is_not(spark):
    outcomes = spark.createDataFrame([("bad.site.org", True)] * 60 + [("good.site.org", False)] * 60 + [("few.org", True)]
                                     + [(f"h{i}.com", False) for i in range(80)], "host string, bad boolean")
    asked = spark.createDataFrame([(1, "http://bad.site.org/"), (2, "http://good.site.org/"), (3, "http://few.org/")], "page_id long, url string")
    assert {r["page_id"]: r["verdict"] for r in url_reputation.judge(asked, outcomes).collect()} == {1: "block", 2: "allow", 3: "allow"}
