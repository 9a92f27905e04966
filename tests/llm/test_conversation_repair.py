"""Repairs against a search over all edits; the conversations are made up for the test."""

import hashlib
import heapq
import random

from lakeward.llm import conversation_repair as R


def plain(rows):
    """Counts, cost, letters and digest of the repair, by a shortest path over (turn, last role)."""
    rows = sorted(((t, r or "", x or "") for t, r, x in rows), key=lambda q: (q[0] is not None, q[0] or 0, q[1], q[2]))
    seen, faults = set(), []
    for _, role, text in rows:
        faults.append(R.fault(text, (role, text) in seen))
        seen.add((role, text))
    numbers = [t for t, _, _ in rows if t is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    illegal = sum((a[1][:1] + b[1][:1]) not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    due, names = {"": "u", "s": "u", "u": "a", "a": "u"}, {"u": "user", "a": "assistant"}
    ways, done = [(0, "", 0, "", ())], set()
    while True:
        cost, letters, i, last, out = heapq.heappop(ways)
        if i == len(rows) and last in ("", "a"):
            digest = hashlib.sha256("\n".join(out).encode()).hexdigest() if out else None
            return (gaps, *(faults.count(k) for k in ("blank", "duplicate", "truncated")), illegal, cost, letters, digest)
        if (i, last) in done:
            continue
        done.add((i, last))
        now = due[last]
        heapq.heappush(ways, (cost + 2, letters + "I", i, now, (*out, names[now] + ":")))
        if i < len(rows):
            _, role, text = rows[i]
            heapq.heappush(ways, (cost + 3, letters + "D", i + 1, last, out))
            if faults[i] not in ("blank", "duplicate"):
                more = faults[i] == "truncated"
                heapq.heappush(ways, (cost + 2 + more, letters + "R", i + 1, now, (*out, f"{names[now]}:{text}")))
                if role[:1] == now or (last == "" and role[:1] == "s"):
                    heapq.heappush(ways, (cost + more, letters + "K", i + 1, role[:1], (*out, f"{role}:{text}")))


def repaired(spark, rows):
    turns = spark.createDataFrame([(*row, "x", 0) for row in rows],
                                  "conv_id long, turn int, role string, text string, audit string, cost int")
    mended, report = R.repair(turns)
    digests = {r["conv_id"]: r["sha256"] for r in R.digests(mended).collect()}
    return {r["conv_id"]: (*tuple(r)[1:], digests.get(r["conv_id"])) for r in report.collect()}


def made_up(conv_id, n, rng):
    return [(conv_id, rng.choice([None, *range(n)]), rng.choice(["user", "assistant", "system", "tool", None, "user", "assistant"]),
             rng.choice(["Yes.", "And then", " ", "", None, "No!", f"Turn {rng.random()}.", "é?", "Ok\n"])) for _ in range(n)]


def by_conversation(rows):
    return {c: [row[1:] for row in rows if row[0] == c] for c in {row[0] for row in rows}}


def test_repairs_match_a_search_over_all_edits(spark):
    rng = random.Random(5)
    rows = [row for c in range(80) for row in made_up(c, rng.randint(1, 9), rng)] + made_up(None, 5, rng)
    rows += [(90, 1, "system", "Be kind."), (91, 1, "user", "Hi."), (92, 1, "assistant", "Hi."), (93, None, None, None)]
    assert repaired(spark, rows) == {c: plain(turns) for c, turns in by_conversation(rows).items()}


def test_a_conversation_over_many_tasks(spark):
    rng = random.Random(6)
    rows = [(1, i, rng.choice(["user", "assistant", "assistant"]), rng.choice(["Same.", f"Turn {i}.", f"cut {i}"])) for i in range(600)]
    rows += [(1, 7, "user", "Copied.")] * 50 + [(c, 1, "user", "Hi.") for c in (0, 2)]
    old = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert repaired(spark, rows) == {c: plain(turns) for c, turns in by_conversation(rows).items()}
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", old)


def test_no_turns(spark):
    assert repaired(spark, []) == {}
