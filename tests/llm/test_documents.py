"""Text operators on small made-up rows, each against a plain version of its rule."""

import hashlib
import itertools
import os
import random
import re
import tracemalloc

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from wardline.llm import byte_bpe, exact_dedup, near_duplicates, packing, personal_data, repeats, sharding

WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa".split()


def _prose(rng, n):
    return " ".join(rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: prose, copies, near copies, a shared passage, empty, null, long and odd ones."""
    rng = random.Random(4)
    texts = [_prose(rng, rng.randrange(1, 120)) for _ in range(40)]
    texts += [texts[3]] * 5 + [texts[7].replace("1", "1 x", 1)] * 2 + [texts[7] + " tail"]
    passage = _prose(rng, 60)
    texts += [f"{_prose(rng, 30)} {passage} {_prose(rng, 20)}" for _ in range(4)]
    texts += [None, "", " \n", "one", "One", "a" * 700, "ab" * 300, "é" * 150 + "　 ß", _prose(rng, 5000)]
    return [(i, t, "clash", i) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    # extra columns whose names the operators use themselves
    return spark.createDataFrame(rows, "doc_id long, text string, score string, n long").repartition(3).checkpoint()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], "doc_id long, text string")


def _shingles(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicate_groups(docs, rows):
    sets = {i: _shingles(t) for i, t, *_ in rows}
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                old, new = sorted((group[a], group[b]), reverse=True)
                group = {i: new if g == old else g for i, g in group.items()}
    got = near_duplicates.near_duplicate_groups(docs).collect()
    assert sorted(map(tuple, got)) == [(i, len(sets[i]), group[i]) for i in sorted(sets)]
    assert near_duplicates.drop_near_duplicates(docs).count() == len(set(group.values()))


def test_repeated_ids_link_through_each_of_their_texts(spark):
    rng = random.Random(9)
    long, short, other = _prose(rng, 110), _prose(rng, 80), _prose(rng, 90)
    rows = [(5, long), (5, long[:len(long) * 7 // 10]), (5, short), (7, long + " end"), (8, short + " end"), (9, other)]
    got = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["component_id"]) for r in got) == [(5, 5), (5, 5), (5, 5), (7, 5), (8, 5), (9, 9)]


def test_large_buckets_are_dealt_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 50)

    def dealt(rows, large):
        pairs = {}
        for r in near_duplicates._in_blocks(rows, large.checkpoint()).collect():
            pairs.setdefault((r["bucket"], r["pair"]), set()).add(r["doc_id"])
        return list(pairs.values())

    # a hub and 2000 members: each member meets the hub, in a small block
    star = spark.range(2001).selectExpr("0L AS bucket", "id AS doc_id")
    met = dealt(star, spark.sql("SELECT 0L AS bucket, 2000L AS settled, 1 AS others"))
    assert max(map(len, met)) < 150 and sum(map(len, met)) < 2100 and set().union(*(m for m in met if 0 in m)) == {*range(2001)}
    # 1900 members of one label and 100 others: the others meet everyone, the copies stay few
    mixed = spark.range(2000).selectExpr("7L AS bucket", "id AS doc_id", "IF(id < 100, id, 100L) AS label")
    met = dealt(mixed, near_duplicates._largest_labels(mixed))
    assert max(map(len, met)) < 250 and sum(map(len, met)) < 2000 * 2000 / 50 / 5
    assert all(set().union(*(m for m in met if i in m)) == {*range(2000)} for i in range(100))


def test_near_copies_of_one_text_form_a_group_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 8)
    rng = random.Random(6)
    words = _prose(rng, 100).split()
    rows = [(i, " ".join([*words[:90], *_prose(rng, i % 3 + 1).split()])) for i in range(60)]
    # made-up chain: each text keeps most of the one before, and the last ones are far from the first
    rows += [(100 + i, " ".join([*words[4 * i:], *(f"new{k}" for k in range(4 * i))])) for i in range(20)]
    rows += [(200 + i, " ".join([*words[:30], *_prose(rng, 60).split()])) for i in range(30)]
    sets, group = {i: _shingles(t) for i, t in rows}, {i: i for i, _ in rows}
    for a in sets:
        for b in sets:
            if a < b and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                old, new = sorted((group[a], group[b]), reverse=True)
                group = {i: new if g == old else g for i, g in group.items()}
    got = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == group and len(set(group.values())) < 40


def test_texts_that_share_many_passages_meet_in_few_buckets(spark, monkeypatch):
    met, in_blocks = [], near_duplicates._in_blocks
    monkeypatch.setattr(near_duplicates, "_in_blocks", lambda rows, large: (met.append(rows.count()), in_blocks(rows, large))[1])
    rng, texts = random.Random(12), [[] for _ in range(8)]
    for some in itertools.combinations(texts, 3):
        passage = _prose(rng, 14)
        for text in some:
            text.append(passage)
    rows = [(i, " ".join(text)) for i, text in enumerate(texts)]
    got = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["component_id"]) for r in got) == [(i, i) for i in range(8)]
    assert met[1] <= 3 * len(texts)  # each pair of texts shares six passages


@pytest.mark.parametrize("bucket_rows", [20_000, 2])
def test_repeated_strings(docs, rows, bucket_rows):
    data = {i: (t or "").encode() for i, t, *_ in rows}
    seen = {}
    for i, b in data.items():
        for k in range(len(b) - 199):
            seen.setdefault(b[k:k + 200], []).append((i, k))
    gone = {i: bytearray(len(b)) for i, b in data.items()}
    for places in seen.values():
        for i, k in places if len(places) > 1 else []:
            gone[i][k:k + 200] = b"\1" * 200
    want = [(i, len(b), sum(gone[i]), len(re.findall(b"\1+", gone[i])), bytes(c for c, g in zip(b, gone[i]) if not g))
            for i, b in sorted(data.items())]
    got = repeats.without_repeats(docs, bucket_rows=bucket_rows).collect()
    assert sorted((r[0], r[1], r[2], r[3], bytes(r[4])) for r in got) == want


def test_exact_copies(docs, rows):
    groups = {}
    for i, t, *_ in rows:
        groups.setdefault(t or "", []).append(i)
    want = sorted((i, max(g), len(g), i == max(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g)
    assert sorted(map(tuple, exact_dedup.mark_copies(docs).collect())) == want
    kept = exact_dedup.drop_copies(docs.unionAll(docs))  # repeated rows
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(max(g) for g in groups.values()) and kept.columns == docs.columns


def test_shards_are_even_and_keep_copies_together(docs, rows):
    got = sharding.balanced_shards(docs, exact_dedup._whole("text"), shards=4).collect()
    slots = {}
    for r in got:
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert sorted(r["doc_id"] for r in got) == [i for i, *_ in rows]
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    copies = {i for i, t, *_ in rows if t == rows[3][1]}
    assert len({r["shard"] for r in got if r["doc_id"] in copies}) == 1


def test_a_large_group_leaves_other_copies_together(spark):
    # made-up rows: a third in one group, 3000 pairs, the rest alone
    group = "CASE WHEN id < 6000 THEN 'hot' WHEN id < 12000 THEN CONCAT('pair', id % 3000) END"
    docs = spark.range(18000).selectExpr("id AS doc_id", "CAST(id AS string) AS text", f"{group} AS g")
    got = sharding.balanced_shards(docs, F.col("g")).select("doc_id", "shard").join(docs, "doc_id")
    spread = {r["g"]: r["n"] for r in got.where("g IS NOT NULL").groupBy("g").agg(F.countDistinct("shard").alias("n")).collect()}
    assert spread.pop("hot") == 6 and len(spread) == 3000 and set(spread.values()) == {1}
    assert {r["count"] for r in got.groupBy("shard").count().collect()} == {1125}


def test_byte_bpe_round_trip(docs, rows):
    tiktoken = pytest.importorskip("tiktoken")
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    known = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT, mergeable_ranks=byte_bpe.vocabulary(ranks, byte_bpe.SPLIT).ranks, special_tokens={})
    for r in byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks).collect():
        text = rows[r["doc_id"]][1] or ""
        assert bytes(r["decoded"]).decode() == text
        assert list(memoryview(bytes(r["token_ids"])).cast("I")) == known.encode_ordinary(text)


def test_packing_is_whole_and_tight(docs, rows):
    from tokenizers import Tokenizer
    file = packing.read_tokenizer()
    known, capacity = Tokenizer.from_str(file.decode()), 256
    known.encode_special_tokens = True
    pieces = packing.token_pieces(docs, file, capacity)
    ids = {}
    for r in sorted(pieces.collect(), key=lambda r: (r["doc_id"], r["piece"])):
        assert r["start"] == len(ids.setdefault(r["doc_id"], []))
        ids[r["doc_id"]] += memoryview(bytes(r["token_ids"])).cast("I")
    assert ids == {i: [*known.encode(t or "", add_special_tokens=False).ids, packing.END] for i, t, *_ in rows}
    packed = packing.pack(pieces.drop("token_ids"), capacity, block_items=30).collect()
    bins = {}
    for r in sorted(packed, key=lambda r: r["offset"]):
        assert r["offset"] == bins.get(r["sequence_id"], 0)
        bins[r["sequence_id"]] = r["offset"] + r["length"]
    total = sum(map(len, ids.values()))
    assert sum(bins.values()) == total and max(bins.values()) <= capacity and len(bins) <= -(-total // capacity) + 2


def test_crossover_keeps_every_item():
    rng = random.Random(2)
    sizes = [rng.randrange(1, 70) for _ in range(200)]
    a, b = (packing.Bins(sizes, 100).best_fit(rng.sample(range(200), 100)) for _ in range(2))
    for p in (a, b):
        p.best_fit({*range(200)} - {i for x in p.bins for i in x})
    child = a.cross(b, rng)
    assert sorted(i for x in child.bins for i in x) == list(range(200)) and min(child.free) >= 0


def test_personal_data_matches_the_plain_patterns():
    plain = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    rng = random.Random(1)
    for _ in range(3000):
        text = "".join(rng.choice("a1.@-+ 0(2)5%é") for _ in range(rng.randrange(40)))
        for kind, pattern in plain.items():
            want = [m.span() for m in re.finditer(pattern, text) if kind == "email" or 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15]
            assert [s[1:3] for s in personal_data.spans(text) if s[0] == kind] == want, text


def test_personal_data_is_checked_and_masked(spark):
    # made-up numbers: the first card and the account pass their checksums, the second card doesn't
    text = "card 4111 1111 1111 1111, card 4111 1111 1111 1112, IBAN GB82 WEST 1234 5698 7654 32, ip 10.0.0.300 at 10.0.0.1"
    masked = "card [CARD], card 4111 1111 1111 1112, IBAN [IBAN], ip 10.0.0.300 at [IP]"
    df = spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id long, text string")
    assert [r["text"] for r in personal_data.mask_personal_data(df).orderBy("doc_id").collect()] == [masked, None, ""]


@pytest.mark.parametrize("text", [
    # made-up account numbers with valid check digits, in brackets here
    "[DE89370400440532013000] BIC COBADEFFXXX", "[DE89 3704 0044 0532 0130 00] BIC COBADEFFXXX", "IBAN [GB82 WEST 1234 5698 7654 32] 25 euros",
    "[DE89370400440532013000] Bank", "[DE89370400440532013000] A", "[DE89 3704 0044 0532 0130 00] [GB82 WEST 1234 5698 7654 32] OK",
    "NR12 [DE89370400440532013000] 7", "[NO93 8601 1117 947] 2026 10 12", "[MT84 MALT 0110 0001 2345 MTLC AST0 01S] EUR",
    "DE88370400440532013000 BIC", "DE89370400440532013000BIC"])
def test_accounts_end_before_the_words_that_follow(text):
    plain = text.replace("[", "").replace("]", "")
    assert personal_data.masked(plain) == re.sub(r"\[.*?\]", "[IBAN]", text)


def test_empty_tables(spark, empty):
    assert near_duplicates.near_duplicate_groups(empty).count() == 0
    assert repeats.without_repeats(empty).count() == 0
    assert exact_dedup.mark_copies(empty).count() == 0
    assert sharding.balanced_shards(empty, exact_dedup._whole("text")).count() == 0
    assert packing.pack_documents(empty, packing.read_tokenizer()).count() == 0
    assert personal_data.find_personal_data(empty).count() == 0


def test_personal_data_report(spark, scratch):
    # made-up address and number
    text = "é a.b@c.example +1 (555) 010-0199"
    spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string").write.parquet(scratch + "/documents.parquet")
    got = {r["doc_id"]: r for r in personal_data.document_personal_data(spark, scratch).collect()}
    assert got[1]["spans"] == "email:2:15,phone:16:33" and tuple(got[1])[1:5] == (1, 0, 0, 1)
    assert got[1]["base_sha256"] == hashlib.sha256(got[1]["spans"].encode()).hexdigest()
    assert got[2]["spans"] == "" and got[2]["base_sha256"] == hashlib.sha256(b"").hexdigest()


def test_hashing_takes_little_memory():
    """Workers keep what a task took, and several share an executor's memory."""
    class Rows:
        def mapInArrow(self, run, schema):
            return run

    texts = [" ".join(f"w{(i * j) % 9973}" for j in range(200)) for i in range(8000)]
    batch = pa.RecordBatch.from_arrays([pa.array(range(len(texts))), pa.array(texts)], names=["doc_id", "text"])
    tracemalloc.start()
    n = sum(part.num_rows for part in near_duplicates._sketch(Rows(), b"", 75, 5)([batch]))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert n == len(texts) and peak < 100 << 20
