"""Page extraction, web archives and neighbour search.  All pages here are made up for the tests."""

from __future__ import annotations

import base64
import hashlib
import random

import numpy as np

from rewardlens.llm import extraction, neighbours, warc
from rewardlens.llm.storage import shared_folder

PAGES = "page_id long, url string, html string"
PAGE = """<!DOCTYPE html><html><head><title>T</title><script>var a="</p>";</script></head><body class="post">
<header><h1>Site</h1></header><nav><a href="/">Menu {n}</a></nav><div class="cookie-notice">We use cookies</div>
<article><header><h1>Title &eacute;&amp;{n}</h1></header><p>One  <b>bo</b>ld
line<p>Two<br>three <div class="ad">Buy {n}</div></p><section id="comments"><p>Nice!</p></section></article>
<aside>More</aside><form>Name</form><footer>&copy; {n}</footer></body></html>"""


def test_common_lines_is_a_longest_common_subsequence():
    rng = random.Random(1)
    for _ in range(500):
        a, b = ([rng.randrange(4) for _ in range(rng.randrange(10))] for _ in range(2))
        table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1][j + 1] = table[i][j] + 1 if x == y else max(table[i][j + 1], table[i + 1][j])
        found = sorted(extraction.common_lines(a, b))
        rest = iter(b)
        assert len(found) == table[-1][-1] and all(any(a[k] == y for y in rest) for k in found)


def test_articles_without_template_text(spark):
    plain = "<div>Welcome</div><div>Story number {n}</div><div>All rights reserved</div>"
    rows = [(n, f"http://A.example/x/{n}?q=1", PAGE.replace("{n}", str(n))) for n in range(5)]
    rows += [(10 + n, f"https://b.example/y/{n}", plain.replace("{n}", str(n))) for n in range(5)]
    rows += [(20, None, None), (21, "", ""), (22, "b.example/y", "a < b & c"), (None, "http://c.example", "<p>x</p>")]
    found = {r["page_id"]: r for r in extraction.extract_main_text(spark.createDataFrame(rows, PAGES)).collect()}
    assert len(found) == len(rows)
    for n in range(5):
        assert found[n]["text"] == f"Title é&{n} One bold line Two three"
        assert found[10 + n]["text"] == f"Story number {n}"
    assert [found[k]["text"] for k in (20, 21, 22, None)] == ["", "", "a < b & c", "x"]
    assert found[0]["n_chars"] == len(found[0]["text"])
    assert extraction.extract_main_text(spark.createDataFrame([], PAGES)).count() == 0


def test_wrappers_copies_and_queries(spark):
    story = "<p>It rained for days.</p><p>Then the sun came out.</p>"
    text = "It rained for days. Then the sun came out."
    wraps = ["<body class='single has-sidebar'><article>{}</article></body>", "<div class='content-with-sidebar'><article>{}</article><aside>More</aside></div>",
             "<article class='social-policy'>{}</article>", "<form><article>{}</article></form>", "<form><p class='form-row'>{}</p></form>"]
    rows = [(2**62 + k, f"http://w{k}.example/", w.format(story)) for k, w in enumerate(wraps)]
    rows += [(20 + k, f"http://copy.example/{path}", f"<div>{story}</div>") for k, path in enumerate(("a", "a/print"))]
    rows += [(30 + k, f"http://query.example/?p={k}", f"<div>All our stories</div><div>Story number {k} of this year</div><div>Imprint</div>") for k in range(3)]
    found = {r["page_id"]: r["text"] for r in extraction.extract_main_text(spark.createDataFrame([*rows, (None, None, "x")], PAGES)).collect()}
    assert [found[2**62 + k] for k in range(len(wraps))] == [text] * len(wraps) and found[None] == "x"
    assert found[20] == found[21] == text
    assert [found[30 + k] for k in range(3)] == [f"Story number {k} of this year" for k in range(3)]


def test_archives_round_trip(spark):
    rows = [(1, "http://a/1", "same é\r\n\r\nWARC/1.1\r\nend"), (7, "http://a/7", "same é\r\n\r\nWARC/1.1\r\nend"), (2, None, None),
            (3, "http://a/3", ""), (4, "http://a/4", "x\r\n\r\n"), (None, "http://a/5", "no id"), (5, "u", "y" * 200_000),
            (8, "http://a/8", "about WARC/1.1"), (9, "http://a/WARC/1.1", "by name"), (10, "http://a/10", "WARC/1."), (2**62 + 1, "u", "large id")]
    rows += [(100 + k, f"http://b/{k}", f"<p>{'W' * (k % 7)}{k}</p>\r\n" * (k % 50)) for k in range(300)]
    folder = shared_folder(spark, "archive")
    warc.write_archive(spark.createDataFrame(rows, PAGES), folder)
    captures = warc.assemble_captures(warc.read_records(spark, folder))
    kept = {r["response"]["payload"] for r in captures.where("response.type = 'response'").collect()}
    assert kept == {html or "" for _, _, html in rows}
    last = {}
    for page, _, html in rows:
        last[html or ""] = max(last.get(html or "", -1), -1 if page is None else page)
    wanted = set()
    for page, _, html in rows:
        data, top = (html or "").encode(), last[html or ""]
        fresh = top == (-1 if page is None else page)
        wanted.add((page, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(), "response" if fresh else "revisit", None if fresh else top))
    assert {tuple(r) for r in warc.capture_digests(captures).collect()} == wanted


def test_repeated_pages_and_older_archives(spark, tmp_path):
    rows = [(1, "http://a/1", "same"), (1, "http://a/2", "same"), (2, "http://a/3", "twice"), (2, "http://a/3", "twice")]
    folder = shared_folder(spark, "archive")
    warc.write_archive(spark.createDataFrame(rows, PAGES), folder)
    found = warc.capture_digests(warc.assemble_captures(warc.read_records(spark, folder))).collect()
    assert sorted((r["page_id"], r["payload_bytes"], r["record_type"]) for r in found) == [
        (1, 4, "response"), (1, 4, "revisit"), (2, 5, "response"), (2, 5, "response")]
    assert warc.capture_digests(warc.assemble_captures(warc.read_records(spark, folder)).where("false")).count() == 0
    record = "WARC/1.0\r\nWARC-Type: {}\r\nWARC-Record-ID: <urn:{}>\r\nContent-Length: {}\r\n\r\n{}\r\n\r\n"
    body = "HTTP/1.1 200 OK\r\n\r\nold page"
    (tmp_path / "old.warc").write_bytes((record.format("warcinfo", "i", 4, "a: b") + record.format("response", "r", len(body), body)).encode())
    old = warc.read_records(spark, str(tmp_path / "old.warc"))
    assert [(r["type"], r["block"]) for r in old.collect()] == [("warcinfo", "a: b"), ("response", body)]
    assert warc.assemble_captures(old).first()["response"]["payload"] == "old page"


def test_neighbours_against_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(1_500, 16))
    vectors[100:400] = vectors[100]                    # one vector that many rows share
    rows = [(i, v.tolist(), i) for i, v in enumerate(vectors)]
    odd = [(5_000, None, 0), (5_050, [0.0] * 16, 0), (5_100, [None] + [1.0] * 15, 0), (5_150, [float("nan")] + [1.0] * 15, 0), (None, [1.0] * 16, 0)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, score int")
    found = neighbours.nearest_neighbours(table, table.where("vec_id % 50 = 0"), leaf=64, probes=60).collect()
    units = vectors.astype(np.float32).astype(float)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    hits = 0
    for query in range(0, 1_500, 50):
        scores = np.round(units @ units[query], 12)
        scores[query] = -2
        wanted = np.lexsort((np.arange(1_500), -scores))[:5].tolist()
        mine = sorted((r for r in found if r["query_id"] == query), key=lambda r: r["rank"])
        assert [r["rank"] for r in mine] == [1, 2, 3, 4, 5]
        hits += len({r["vec_id"] for r in mine} & set(wanted))
        if 100 <= query < 400:
            assert [r["vec_id"] for r in mine] == wanted
    assert hits >= 0.9 * 150 and len(found) == 150
    few = table.where("vec_id < 3")
    assert neighbours.nearest_neighbours(few, few).count() == 6
    assert neighbours.nearest_neighbours(few.where("false"), few).count() == 0


def test_neighbours_visit_more_leaves_in_larger_tables(spark):
    vectors = np.random.default_rng(5).normal(size=(4_000, 24))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(table, table.where("vec_id % 50 = 0"), leaf=64, probes=10).collect()
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for query in range(0, 4_000, 50):
        scores = units @ units[query]
        scores[query] = -2
        hits += len({r["vec_id"] for r in found if r["query_id"] == query} & set(np.argsort(-scores)[:5].tolist()))
    assert hits >= 0.9 * 400
