"""Repair of conversations against a search over all edits.  All turns here are made up for the tests."""

import hashlib
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from cohortlens.llm.conversation_repair import Repair, repair_report, repaired_turns

FAULTS = st.sampled_from([None, None, None, "blank", "duplicate", "truncated"])
TURNS = st.lists(st.tuples(st.sampled_from(["user", "assistant", "system", " ", ""]), FAULTS), max_size=5)


def cheapest(turns):
    """The least cost and, at that cost, the first audit, from the list of all ways that can still end well."""
    begins_well = re.compile(r"(s?(ua)*u?)\Z")

    def grown(ways):
        for _ in range(2):
            ways = ways | {(i + r, a + "I"): c + 3 for (i, a), c in ways.items() for r in "ua"
                           if begins_well.match(i + r) and (i + r, a + "I") not in ways}
        return ways

    ways = grown({("", ""): 0})
    for role, fault in turns:
        after = {}
        for (initials, audit), cost in ways.items():
            options = [(initials, "D", 4)]
            if fault not in ("blank", "duplicate"):
                more = 3 * (fault == "truncated")
                options += [(initials + r, "R", 3 + more) for r in "ua"] + ([(initials + role[0], "K", more)] if role else [])
            for state, edit, price in options:
                if begins_well.match(state):
                    after[state, audit + edit] = min(after.get((state, audit + edit), 99), cost + price)
        ways = grown(after)
    return min((cost, audit, initials) for (initials, audit), cost in ways.items() if re.fullmatch(r"(s?(ua)+)?", initials))


@settings(max_examples=300, deadline=None)
@given(TURNS)
def test_edits_are_the_cheapest_and_first_in_the_alphabet(turns):
    repair, edits = Repair(), []
    for number, (role, fault) in enumerate(turns):
        edits += repair.add(number, role, "text", fault)
    cost, rest = repair.finish()
    edits += rest
    assert (cost, "".join(e[0] for e in edits), "".join(e[2][:1] for e in edits if e[0] != "D")) == cheapest(turns)
    assert [e[1] for e in edits if e[0] != "I"] == list(range(len(turns)))


def test_long_conversations_keep_few_turns_open():
    repair, given_out = Repair(), 0
    for number in range(5000):
        fault = (None, "blank", "truncated", None, "duplicate")[number * number % 5]
        given_out += len(repair.add(number, ("user", "assistant", "user")[number % 3], "text", fault))
        assert number - given_out < 20


ROWS = [  # conversation, turn, role, text
    (1, 0, "user", "Hello."), (1, 1, "assistant", "Good day."),
    (2, None, "user", "No number."), (2, 3, "assistant", "Same."), (2, 5, "assistant", "Same."), (2, 6, "user", "Cut off"),
    (3, 0, None, None), (3, 4, "system", " \t"),
    (None, 0, "system", "Be brief."), (None, 1, "user", "Why?"), (None, 2, "user", "Because."),
]


def test_report_on_odd_rows(spark):
    turns = spark.createDataFrame([(*row, 1, "x") for row in ROWS], "conv_id long, turn long, role string, text string, place int, cost string")
    report = {r["conv_id"]: r for r in repair_report(turns).collect()}
    counts = {key: tuple(r[c] for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")) for key, r in report.items()}
    assert counts == {1: (0, 0, 0, 0, 0, 0, "KK"), 2: (1, 0, 1, 1, 1, 8, "KKDD"), 3: (3, 2, 0, 0, 1, 8, "DD"),
                      None: (0, 0, 0, 0, 1, 3, "KKR")}
    kept = {1: "user:Hello.\nassistant:Good day.", 2: "user:No number.\nassistant:Same.", 3: "",
            None: "system:Be brief.\nuser:Why?\nassistant:Because."}
    assert {key: r["repaired_sha256"] for key, r in report.items()} == {k: hashlib.sha256(t.encode()).hexdigest() for k, t in kept.items()}
    repaired = repaired_turns(turns).where("edit != 'D'").orderBy("conv_id", "place").collect()
    for key, text in kept.items():
        assert "\n".join(f"{r['role']}:{r['text']}" for r in repaired if r["conv_id"] == key) == text
    assert repair_report(turns.limit(0)).count() == repaired_turns(turns.limit(0)).count() == 0
