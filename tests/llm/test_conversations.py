"""Conversation repair against a search over all edits; all turns are made up for the tests."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from tidemark.llm.conversations import Plan, repair_conversations, repair_reports

TURNS = "conv_id long, turn long, role string, text string"
WHOLE = re.compile("(s?(ua)+)?")


def cheapest(symbols):
    """(cost, edits) over all repairs: the best way to each start of a valid letter sequence, turn by turn."""
    def fits(letters):  # "s" and "u" start one, "sua" is one, "ss" never becomes one
        return any(WHOLE.fullmatch(letters + rest) for rest in ("", "a", "ua"))

    def key(letters):  # only this much of the letters matters for what may follow
        return letters if len(letters) < 2 else letters[-1]

    def settle(best):
        for _ in range(4):
            for letters, (cost, edits) in list(best.values()):
                for role in "ua":
                    if fits(letters + role):
                        keep(best, letters + role, cost + 3, edits + "I")
        return best

    def keep(best, letters, cost, edits):
        old = best.get(key(letters))
        if old is None or (cost, edits) < old[1]:
            best[key(letters)] = letters, (cost, edits)

    best = settle({"": ("", (0, ""))})
    for role, fault in symbols:
        after = {}
        for letters, (cost, edits) in best.values():
            keep(after, letters, cost + 4, edits + "D")
            if fault in (0, 3):
                extra = 3 if fault == 3 else 0
                if fits(letters + role):
                    keep(after, letters + role, cost + extra, edits + "K")
                for other in "ua":
                    if fits(letters + other):
                        keep(after, letters + other, cost + 3 + extra, edits + "R")
        best = settle(after)
    return min(found for letters, found in best.values() if WHOLE.fullmatch(letters))


def test_edits_are_the_cheapest_and_first_by_letter():
    rng = random.Random(5)
    for size in [0, 1, 2, 3, 5, 8, 13] * 60:
        symbols = []
        while len(symbols) < size:
            symbols += [(rng.choice("suuaa?"), rng.choice([0, 0, 0, 1, 2, 3]))] * rng.choice([1, 1, 2, 5])
        plan = Plan()
        for role, fault in symbols:
            plan.add(f"{role}{fault}")
        assert (plan.solve(), "".join(x for x, _ in plan.edits())) == cheapest(symbols), symbols


def test_long_runs_take_few_steps():
    plan = Plan()
    for _ in range(200_000):
        plan.add("u0")
    assert plan.solve() == 100_000 * 3 + 100_000 * 0 and len(plan.symbols) == 1
    assert sum(len(x) for x, _ in plan.edits()) == 200_000


def report(turns):
    """The report of one conversation, from its sorted turns."""
    faults, seen, letters = [], set(), []
    for _, role, text in turns:
        words = re.findall(r"[^\x20\x09-\x0D]", text)
        faults.append(1 if not words else 2 if (role, text) in seen else 3 if words[-1] not in ".!?" else 0)
        seen.add((role, text))
        letters.append(role[0] if role[:1] in ("s", "u", "a") else "?")
    cost, edits = cheapest(list(zip(letters, faults)))
    numbers = {turn for turn, _, _ in turns if turn is not None}
    out, at, last = [], iter(turns), ""
    for edit in edits:
        _, role, text = next(at) if edit != "I" else (0, "", "")
        if edit in "IR":
            role = "assistant" if last == "u" else "user"
        if edit != "D":
            out.append((edit, role, text))
            last = role[0]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(letters, letters[1:]))
    digest = hashlib.sha256("\n".join(f"{r}:{t}" for _, r, t in out).encode()).hexdigest()
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    return (gaps, *(faults.count(k) for k in (1, 2, 3)), illegal, cost, edits, digest), out


def test_reports_and_turns_match_a_plain_repair(spark):
    rng = random.Random(8)
    texts = ["Yes.", "No!", "Why?", "and then", "", " \n\t", "Ja. \r\n", "é", "Fin.\x0b", "x." * 50_000]
    rows = [(conv, rng.choice([None, 0, 1, 2, 3, 9, 10]), rng.choice(["user", "assistant", "system", "tool", "", "user"]), rng.choice(texts))
            for conv in range(150) for _ in range(rng.choice([1, 2, 4, 8]))]
    rows += [(None, 1, "user", "Hi."), (None, 2, "assistant", "Yes."), (500, 3, None, None), (500, 4, "user", "Hi?"), (500, 4, "user", "Hi?")]
    table = spark.createDataFrame(rows, TURNS).withColumn("at", F.lit("own")).withColumn("fault", F.lit("own"))
    conversations = {}
    for conv, turn, role, text in rows:
        conversations.setdefault(conv, []).append((turn, role or "", text or ""))
    want = {conv: report(sorted(turns, key=lambda x: (x[0] is not None, x[0] or 0, x[1], x[2]))) for conv, turns in conversations.items()}
    assert {r[0]: tuple(r)[1:] for r in repair_reports(table).collect()} == {conv: one for conv, (one, _) in want.items()}
    turns = {}
    for r in repair_conversations(table).orderBy("conv_id", "position").collect():
        turns.setdefault(r.conv_id, []).append(tuple(r)[2:])
        assert r.position == len(turns[r.conv_id]) - 1
    assert turns == {conv: out for conv, (_, out) in want.items() if out}


def test_empty_table(spark):
    assert repair_reports(spark.createDataFrame([], TURNS)).count() == 0
