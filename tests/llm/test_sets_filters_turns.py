"""Shingle-set groups, filter orders and conversation repair against brute force, on made-up rows."""

import heapq
import itertools
import random
import re

import pytest

from daymon.llm import conversations, filter_audit
from daymon.llm.jaccard_groups import jaccard_groups

WORDS = "red green blue black white amber olive coral ivory mauve".split()


def _shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    size = min(4, len(words))
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} if words else set()


def _groups(rows):
    """Component of each row by comparing all pairs."""
    sets = [_shingles(text) for _, text in rows]
    group = list(range(len(rows)))
    for a, b in itertools.combinations(range(len(rows)), 2):
        common = len(sets[a] & sets[b])
        if common and 100 * common >= 85 * len(sets[a] | sets[b]) and group[a] != group[b]:
            old, new = group[a], group[b]
            group = [new if g == old else g for g in group]
    least = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in group}
    return [(r[0], len(s), r[0] if not s else least[g]) for r, s, g in zip(rows, sets, group)]


def _key(row):
    return tuple((x is None, x) for x in row)


@pytest.mark.parametrize("seed", range(2))
def test_jaccard_groups_equal_all_pairs(spark, seed):
    rng = random.Random(seed)
    rows = []
    for _ in range(12):
        base = [rng.choice(WORDS) + str(rng.randrange(60)) for _ in range(rng.choice([3, 20, 60, 150]))]
        for _ in range(8):
            words = list(base)
            for _ in range(rng.randrange(4)):
                words[rng.randrange(len(words))] = rng.choice(WORDS)
            rows.append((len(rows), " ".join(words)))
    odd = [None, "", " \t\n", "Red", "red", "Red\tgreen", rows[5][1].upper(), "x " * 5000, "x y z"]
    rows += [(len(rows) + i, text) for i, text in enumerate(odd)]
    rows += [rows[0], (None, rows[9][1]), (None, None), (None, "only here, without an id")]
    got = jaccard_groups(spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as key", "2 as n", "3 as token"))
    assert sorted(map(tuple, got.collect()), key=_key) == sorted(_groups(rows), key=_key)


def test_jaccard_groups_of_no_documents(spark):
    got = jaccard_groups(spark.createDataFrame([], "doc_id long, text string"))
    assert got.columns == ["doc_id", "n_shingles", "component_id"] and got.count() == 0


def _fails(row, rows):
    text = row[1] or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {
        "A": len(words) < 50,
        "B": 100 * len(set(words)) < 65 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
        "D": bool(re.search(r"[#$%&*|]", text)),
        "E": any(row[0] is not None and other[0] is not None and other[0] < row[0] and (other[1] or "") == text for other in rows),
    }


def test_filter_orders_equal_applying_each_order(spark):
    rng = random.Random(3)
    texts = [" ".join(rng.choice(["word%d" % rng.randrange(80), "LOUD", "#tag", "same"][: rng.choice([1, 1, 4])]) for _ in range(rng.choice([0, 20, 60, 90]))) for _ in range(30)]
    rows = [(i, rng.choice([*texts, None]), rng.choice(["web", "books", None])) for i in range(60)] + [(None, texts[0], "web"), (7, "again", "web")]
    labels = [(i, rng.randrange(2), rng.randrange(2)) for i in range(0, 60, 2)]
    marks = {i: (good, toxic) for i, good, toxic in labels}
    failed = [(_fails(r, rows), r[2] or "", marks.get(r[0], (0, 0))) for r in rows]
    orders = ["".join(o) for o in itertools.permutations("ABCDE")]
    want, shapley = {}, {}
    for part, order in itertools.product({f[1] for f in failed}, orders):
        left = [f for f in failed if f[1] == part]
        for step, name in enumerate(order, 1):
            out = [f for f in left if f[0][name]]
            left = [f for f in left if not f[0][name]]
            mine = [f for f in failed if f[1] == part and f[0][name]]
            want[part, order, step] = [len(left), len(out), len(mine) - len(out), sum(sum(f[0].values()) == 1 for f in mine), sum(f[2][0] for f in out), sum(f[2][1] for f in out)]
            shapley[part, name] = shapley.get((part, name), 0) + len(out)
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = filter_audit.audit_documents(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()
    assert len(got) == len(want) == 3 * 120 * 5
    for r in got:
        assert list(r)[3:] == [*want[r["part"], r["filter_order"], r["step"]], shapley[r["part"], r["filter_order"][r["step"] - 1]]]
    assert filter_audit.audit_documents(docs.limit(0), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).count() == 0


def _cheapest(roles, faults):
    """The first list of edits that a search by cost and letters completes."""
    queue = [(0, "", 0, "")]
    while True:
        cost, audit, at, said = heapq.heappop(queue)
        if at == len(roles) and re.fullmatch("(s?(ua)+)?", said):
            return cost, audit
        if len(audit) > 2 * len(roles) + 2 or not re.fullmatch("s?(ua)*u?", said):
            continue
        for role in "ua":
            heapq.heappush(queue, (cost + 2, audit + "I", at, said + role))
        if at < len(roles):
            heapq.heappush(queue, (cost + 3, audit + "D", at + 1, said))
            if faults[at] not in ("blank", "duplicate"):
                more = faults[at] == "truncated"
                heapq.heappush(queue, (cost + more, audit + "K", at + 1, said + roles[at][:1]))
                for role in "ua":
                    heapq.heappush(queue, (cost + 2 + more, audit + "R", at + 1, said + role))


def test_cheapest_edits_equal_a_search_of_all_lists():
    rng = random.Random(5)
    for _ in range(300):
        n = rng.randrange(6)
        roles = [rng.choice(["system", "user", "assistant", "user", "assistant", " ", "tool"]) for _ in range(n)]
        faults = [rng.choice(["", "", "", "truncated", "blank", "duplicate"]) for _ in range(n)]
        assert conversations.cheapest_edits(roles, faults) == _cheapest(roles, faults)


def test_repair_of_conversations(spark):
    # Chat turns made up for this test.
    rows = [
        (1, 0, "user", "Hello there."), (1, 1, "assistant", "Good day!"), (1, 4, "assistant", "And more"),
        (2, 0, "user", " \n"), (3, None, None, None), (4, 1, "user", "Why?"), (4, 1, "user", "Why?"),
        (None, 2, "assistant", "Nobody asked."),
    ]
    got = {r["conv_id"]: r for r in conversations.repair(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").selectExpr("*", "1 as turns")).collect()}
    one = got[1]
    assert (one["gaps"], one["blank"], one["duplicate"], one["truncated"], one["illegal"]) == (2, 0, 0, 1, 1)
    assert (one["cost"], one["audit"], len(one["repaired"])) == (3, "KKD", 2)
    assert (got[2]["blank"], got[2]["cost"], got[2]["audit"], got[2]["repaired"]) == (1, 3, "D", [])
    assert (got[3]["gaps"], got[3]["blank"], got[3]["audit"]) == (0, 1, "D")
    assert (got[4]["duplicate"], got[4]["audit"], [tuple(t) for t in got[4]["repaired"]]) == (1, "KDI", [("user", "Why?"), ("assistant", "")])
    assert (got[None]["cost"], got[None]["audit"]) == (2, "IK")
    assert conversations.repair(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0


def test_a_conversation_of_many_turns():
    roles = ["user", "assistant"] * 1500 + ["assistant"]
    assert conversations.cheapest_edits(roles, [""] * len(roles)) == (2, "K" * 3000 + "IK")
