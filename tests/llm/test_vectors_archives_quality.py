"""Vector search, archive conversion and the quality network on small made-up input."""

import gzip
import hashlib
import random

import numpy as np
import pytest


from tests.helpers import assert_same_rows
from wardline.llm import archives, quality, vector_search


def test_search_matches_sql(spark):
    import duckdb
    rng = random.Random(3)
    # small integers make many ties; some vectors are null, not finite or hold a null
    rows = [(i, [rng.randrange(-3, 4) / 8 for _ in range(6)]) for i in range(300)]
    rows += [(400, None), (420, [float("nan")] * 6), (440, [None] * 6), (460, [0.0] * 6), (461, [float("inf")] * 6)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    vectors = vector_search.integer_vectors(df)
    got = vector_search.top_k(vectors.where("vec_id % 20 = 0"), vectors, 20, block_rows=70, query_rows=6)
    con = duckdb.connect()
    con.execute("CREATE TABLE embeddings (vec_id BIGINT, embedding FLOAT[])")
    con.executemany("INSERT INTO embeddings VALUES (?, ?)", rows)
    assert_same_rows(got, con, vector_search.EMBEDDING_NEIGHBOURS_SQL)


def test_vectors_with_large_components_take_part(spark):
    # made-up vectors; products of the large ones need more than double precision
    rows = [(i, [float(i), 1.0]) for i in range(8)] + [(8, [2.0 ** 22 + 1, 3.0]), (9, [-(2.0 ** 23), 2.0 ** 22 + 5]), (10, [float("inf"), 0.0])]
    vectors = vector_search.integer_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    whole = {i: [int(64 * x) for x in v] for i, v in rows[:-1]}
    want = []
    for q, a in whole.items():
        best = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in whole.items() if i != q)[:3]
        want += [(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    got = vector_search.top_k(vectors, vectors, 3, block_rows=4, query_rows=5).collect()
    assert sorted(map(tuple, got)) == want


def _arc(version, records):
    names = b" ".join(archives.FIELDS[version])
    body = version + b" 0 made-up\n" + names + b"\n"
    out = b"filedesc://x.arc 0.0.0.0 20200102030405 text/plain %d\n%s\n" % (len(body), body)
    more = b" 200 - - 0 x.arc" if version == b"2" else b""
    for url, block in records:
        out += b"%s 192.0.2.1 20200102030405 text/html%s %d\n%s\n" % (url, more, len(block), block)
    return out


@pytest.mark.parametrize("version", [b"1", b"2"])
def test_arc_records_follow_declared_lengths(version):
    blocks = [(b"http://a.example/ b", b"HTTP/1.1 200 OK\r\n\r\nx\n\nhttp://no.example 1 2 3 4\n"), (b"dns:a.example", b"")]
    found = list(archives.arc_records(_arc(version, blocks) * 2))
    assert [(f[b"URL"], c) for _, f, c in found] == blocks * 2


def test_equal_payloads_become_revisits(spark, scratch):
    head = "HTTP/1.1 200 OK\r\nX-Page-Id: {}\r\nContent-Length: {}\r\n\r\n"
    bodies = {1: "a" * 1200, 2: "a" * 1200, 3: "short", 4: "short", 5: "é\r\n\r\nWARC/1.0" * 100, 6: ""}
    rows = [(f"<urn:uuid:{i}>", "http://x.example/", "192.0.2.1", "2020-01-02T03:04:05Z", head.format(i, len(b.encode())).encode(), b.encode(),
             archives._sha1(b.encode())) for i, b in bodies.items()]
    records = spark.createDataFrame(rows, archives.RECORD)
    page = archives.http_header("X-Page-Id").cast("long")
    archives.write_warc(archives.mark_revisits(records, page), scratch + "/warc")
    got = {r["page"]: r for r in archives.read_warc(spark, scratch + "/warc").withColumn("page", page).collect()}
    assert {i: r["refers_to"] for i, r in got.items()} == dict.fromkeys(bodies) | {1: "<urn:uuid:2>"}
    assert all(bytes(got[i]["payload"]).decode() == b for i, b in bodies.items() if i != 1) and not got[1]["payload"]


def test_quality_network_learns_and_covers_whole_texts(spark):
    rng = np.random.default_rng(0)
    words = "river stone under quiet morning light over field".split()
    # made-up prose, and the same with marks behind every word
    texts = [(i, (" " if i % 2 else "%% ").join(rng.choice(words, rng.integers(5, 90)))) for i in range(400)]
    docs = spark.createDataFrame([*texts, (1000, None), (1001, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i, _ in texts], "doc_id long, quality int")
    net = quality.fit_on(docs, labels)
    rows = quality.score(docs, net).withColumn("out", quality.held_out()).collect()
    right = [(r["score"] >= 0.5) == r["doc_id"] % 2 for r in rows if r["out"] and r["doc_id"] < 1000]
    assert np.mean(right) > 0.95 and all(0 <= r["score"] <= 1 for r in rows) and len(rows) == 402
    prose = " ".join(words * 90).encode()
    whole, marked_end = quality.scores(net, *quality.join_bytes([prose, prose + b"%% stone" * 90]))
    assert marked_end < whole  # the end of a long text counts


def test_gradient_matches_differences():
    rng = np.random.default_rng(1)
    texts = [bytes(rng.integers(97, 110, n, dtype=np.uint8)) for n in (3, 70, 200)]
    y, w = np.array([1, 0, 1], np.float32), np.ones(3, np.float32)
    net = quality.Network.fresh(rng)

    def loss():
        signs, first = quality._laid_out(*quality.join_bytes(texts))
        p = quality._probability(net, quality._combined(quality._pooled(net, signs)[0], first))[0].astype(float)
        return -np.mean(y * np.log(p) + (1 - y) * np.log(1 - p))

    for weights, slope in zip(net.weights(), quality._slopes(net, texts, y, w)):
        at = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        old = weights[at]
        weights[at] = old + 1e-3
        up = loss()
        weights[at] = old - 1e-3
        assert abs((up - loss()) / 2e-3 - slope[at]) < 0.05 * abs(slope[at]) + 1e-3
        weights[at] = old


def _warc(head: dict, block: bytes) -> bytes:
    lines = "".join(f"{name}: {value}\r\n" for name, value in {**head, "Content-Length": len(block)}.items())
    return b"WARC/1.0\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def test_reading_goes_on_behind_damaged_records(spark, tmp_path):
    """Archives made up for the test, with records that are cut, damaged or state little."""
    http, page = b"HTTP/1.1 200 OK\r\nX: 1\r\n\r\n", b"<p>page</p>"
    info = _warc({"WARC-Type": "warcinfo", "WARC-Record-ID": "<urn:uuid:0>"}, b"software: test\r\n")
    good = [_warc({"WARC-Type": "response", "WARC-Record-ID": f"<urn:uuid:{k}>", "WARC-Target-URI": f"http://a/{k}"}, http + page) for k in (1, 2, 3)]
    wrong = good[1].replace(b"Content-Length: 36", b"Content-Length: 30")
    assert wrong != good[1]
    cut = good[2][:-20]
    (tmp_path / "warc").mkdir()
    (tmp_path / "warc" / "a.warc.gz").write_bytes(b"".join(map(gzip.compress, [info, good[0], wrong, good[2], cut])))
    found = {r.record_id: r for r in archives.read_warc(spark, str(tmp_path / "warc")).collect()}
    assert set(found) == {"<urn:uuid:0>", "<urn:uuid:1>", "<urn:uuid:3>"}
    assert found["<urn:uuid:0>"].uri is None and found["<urn:uuid:3>"].payload == page
    assert found["<urn:uuid:1>"].payload_digest == hashlib.sha1(page).hexdigest()
    lost = archives.damaged_stretches(spark, str(tmp_path / "warc")).orderBy("place").collect()
    assert [r.content.split(b"\r\n")[2] for r in lost] == [b"WARC-Record-ID: <urn:uuid:2>", b"WARC-Record-ID: <urn:uuid:3>"]

    block = b"1 0 test\nURL IP-address Archive-date Content-type Archive-length\n"
    def record(url, length):
        return f"{url} 192.0.2.1 20240229123456 text/html {length}\n".encode() + http + page + b"\n"
    size = len(http + page)
    (tmp_path / "arc").mkdir()
    (tmp_path / "arc" / "a.arc").write_bytes(
        f"filedesc://a.arc 0.0.0.0 20240229123456 text/plain {len(block)}\n".encode() + block + b"\n" + record("http://a/1", size)
        + record("http://a/2", "x") + record("http://a/3", size) + record("http://a/4", 10 ** 6) + record("http://a/5", size))
    assert sorted(r.uri for r in archives.read_arc(spark, str(tmp_path / "arc")).collect()) == ["http://a/1", "http://a/3", "http://a/5"]
    assert [r.content[:10] for r in archives.damaged_stretches(spark, str(tmp_path / "arc")).orderBy("place").collect()] == [b"http://a/2", b"http://a/4"]


def test_damaged_gzip_members_are_passed_over():
    parts = [bytes([65 + k]) * 5000 for k in range(3)]
    zipped = [gzip.compress(p) for p in parts]
    assert archives.unzipped(b"".join(zipped)) == b"".join(parts)
    broken = archives.unzipped(zipped[0] + zipped[1][:10] + b"\xff" * 20 + zipped[2])
    assert broken.startswith(parts[0]) and broken.endswith(parts[2])
    assert archives.unzipped(zipped[0] + zipped[1][:-4]).startswith(parts[0])
