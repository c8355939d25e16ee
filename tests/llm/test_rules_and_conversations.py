"""Quality rules, conversation repair and prefix trie on small made-up rows, each against a plain version."""

import hashlib
import heapq
import random
import re
from collections import Counter, defaultdict

import pytest

from wardline.llm import conversation_repair, prefix_trie, quality_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TURNS = "conv_id long, turn int, role string, text string, digest string, kind int"  # two names that clash


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: trusted prose, symbol noise, repeated lines, and odd ones."""
    rng = random.Random(2)
    prose = [" ".join(rng.choice("the sea was calm and warm that day so we swam far out".split()) for _ in range(rng.randrange(60, 90))) for _ in range(30)]
    noise = [" ".join(rng.choice(["###", "$x$", "<b>", "|", "%%"]) for _ in range(70)) for _ in range(8)]
    return prose + noise + ["same line here\n" * 30, None, "", " \t\n", "one two", "a b c a b c　a b c", "x " * 20_000, "é & ü\n\n é & ü\r\né & ü"]


def test_rule_counts_and_verdicts(spark, texts):
    docs = spark.createDataFrame([(i, t, "clash", 1) for i, t in enumerate(texts)], "doc_id long, text string, n_words string, ratio int")
    trusted = spark.createDataFrame([(i,) for i in [*range(20), 3, None]], "id long")
    weights = quality_rules.ngram_weights(docs, trusted, buckets=1 << 10)
    found = {r["doc_id"]: r for r in quality_rules.quality_rules(docs, weights).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        words, lines, r = WORD.findall(text or ""), [x for x in (text or "").split("\n") if WORD.search(x)], found[i]
        windows = list(zip(words, words[1:], words[2:]))
        counts = Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if counts[w] > 1 for j in range(3)}
        assert r["n_words"] == len(words) and r["word_chars"] == sum(map(len, words)), i
        assert r["n_symbols"] == len(re.findall(r"[#*$%&|<>]", text or "")) and r["n_dup_lines"] == len(lines) - len(set(lines)), i
        assert r["n_repeat_words"] == len(repeated), i
        assert r["base_failed"] == (len(words) < 50 or 2 * len(repeated) > len(words)), i
    ratios = [found[i]["ratio"] for i in range(len(texts))]
    assert min(ratios[:30]) > quality_rules.THRESHOLD > max(ratios[30:38])
    assert not any(found[i]["kept"] for i in range(30, 38))


def test_all_trusted_documents_count(spark):
    """If every document is trusted, trusted text is the corpus, and no n-gram speaks for or against a text."""
    docs = spark.range(30_000).selectExpr("id AS doc_id", "concat('made up ', id % 97, ' ', id % 89) AS text")
    assert set(quality_rules.ngram_weights(docs, docs.select("doc_id"), buckets=256)) == {0.0}


def test_rules_without_rows_or_trust(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    weights = quality_rules.ngram_weights(none, none.select("doc_id"), buckets=8)
    assert weights == [0.0] * 8 and quality_rules.quality_rules(none, weights).count() == 0


def _cheapest(rows):
    """Dijkstra's algorithm by cost, then by letters."""
    heap, done = [(0, "", 0, conversation_repair.START)], set()
    while True:
        cost, edits, i, state = heapq.heappop(heap)
        if i == len(rows) and state in (conversation_repair.START, conversation_repair.ASSISTANT):
            return cost, edits
        if (i, state) in done:
            continue
        done.add((i, state))
        then = conversation_repair.following(state)
        heapq.heappush(heap, (cost + 3, edits + "I", i, then))
        if i < len(rows):
            role, fault = rows[i] % 4, rows[i] // 4
            heapq.heappush(heap, (cost + 4, edits + "D", i + 1, state))
            if fault < 2:
                heapq.heappush(heap, (cost + 3 + 3 * fault, edits + "R", i + 1, then))
                if role == then or role == 1 and state == 0:
                    heapq.heappush(heap, (cost + 3 * fault, edits + "K", i + 1, role))


@pytest.mark.parametrize("whole, piece", [(512, 64), (3, 2), (1, 1)])
def test_search_is_cheapest_and_first_in_the_alphabet(monkeypatch, whole, piece):
    monkeypatch.setattr(conversation_repair, "WHOLE", whole)
    monkeypatch.setattr(conversation_repair, "PIECE", piece)
    rng = random.Random(whole)
    for _ in range(400):
        rows = bytes(rng.randrange(4) + 4 * rng.choice([0, 0, 0, 1, 2, 3]) for _ in range(rng.randrange(9)))
        assert conversation_repair.cheapest_edits.__wrapped__(rows) == _cheapest(rows), rows


def test_repaired_conversations(spark):
    """Made-up turns: sound, a lost answer, a repeated turn, a null text, only faults, a turn cut short."""
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello."),
            (2, None, "user", "One?"), (2, 2, "user", "Two?"), (2, 3, "assistant", "Yes. "),
            (3, 0, "user", "A."), (3, 0, "user", "A."), (3, 1, "assistant", "B."),
            (4, 0, "user", None), (4, 1, None, " \n"), (5, 0, "user", "Why?"), (5, 1, "assistant", "It is beca"), (None, 0, "user", "Lost.")]
    turns = spark.createDataFrame([(*r, "clash", 1) for r in rows], TURNS)
    edits = conversation_repair.find_edits(turns)
    found = {r["conv_id"]: tuple(r)[1:] for r in edits.collect()}
    assert found == {1: (3, 0, 0, 0, 0, 0, "KKK"), 2: (3, 0, 0, 0, 1, 3, "KIKK"), 3: (3, 0, 1, 0, 1, 4, "KDK"),
                     4: (2, 2, 0, 0, 1, 8, "DD"), 5: (2, 0, 0, 1, 0, 3, "KK")}
    repaired = conversation_repair.apply_edits(turns, edits)
    texts = defaultdict(list)
    for r in sorted(repaired.collect(), key=lambda r: (r["conv_id"], r["place"])):
        texts[r["conv_id"]].append(f"{r['role']}:{r['text']}")
    assert texts[2] == ["user:One?", "assistant:", "user:Two?", "assistant:Yes. "] and texts[3] == ["user:A.", "assistant:B."] and 4 not in texts
    assert {r["conv_id"]: r["sha256"] for r in conversation_repair.text_digests(repaired).collect()} == {
        i: hashlib.sha256("\n".join(t).encode()).hexdigest() for i, t in texts.items()}


def test_conversation_operators_without_rows(spark):
    none = spark.createDataFrame([], TURNS)
    edits = conversation_repair.find_edits(none)
    assert edits.count() == 0 and conversation_repair.text_digests(conversation_repair.apply_edits(none, edits)).count() == 0
    nodes, members = prefix_trie.prefix_trie(none)
    assert nodes.count() == 0 and members.count() == 0 and prefix_trie.member_digests(members).count() == 0


def test_prefix_trie(spark):
    """Made-up turns with few different texts, so that many conversations share their openings."""
    rng, talks = random.Random(5), {i: [] for i in range(200)}
    for i in range(0, 190):
        talks[i] = [(rng.choice(["user", None]), rng.choice(["a", "b c", "", None])) for _ in range(rng.randrange(5))]
    rows = [(i, t if t else None, r, x, "clash", 1) for i, turns in talks.items() for t, (r, x) in enumerate(turns)]
    ids = spark.createDataFrame([(i,) for i in [*talks, 5, None]], "conv_id long")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")  # many small slices
    try:
        nodes, members = prefix_trie.prefix_trie(spark.createDataFrame(rows, TURNS), ids)
        got = sorted(tuple(r)[1:] for r in nodes.orderBy("depth").collect())
        ends = Counter(r["node"] for r in members.collect())
        digests = {r["node"]: r["sha256"] for r in prefix_trie.member_digests(members).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    paths = {i: tuple((r or "", x or "") for r, x in turns) for i, turns in talks.items()}
    inside = defaultdict(list)
    for i, path in paths.items():
        for d in range(len(path) + 1):
            inside[path[:d]].append(i)
    want = []
    for path, own in inside.items():
        below = [p for p in inside if p[:len(path)] == path]
        children = [p for p in below if len(p) == len(path) + 1]
        leaves = [p for p in below if not any(len(q) == len(p) + 1 and q[:len(p)] == p for q in below)]
        saved = sum((len(inside[p]) - 1) * len(WORD.findall(p[-1][1])) for p in below if p)
        want.append((len(path), min(own), min(inside[path[:-1]]) if path else None, len(own), len(children), len(leaves), saved))
    assert got == sorted(want)
    assert sorted(ends.values()) == sorted(Counter(paths.values()).values())
    alone = [str(i) for i, p in paths.items() if not p]
    assert hashlib.sha256(",".join(alone).encode()).hexdigest() == digests[prefix_trie.ROOT]
