"""Property tests of the core expressions against Python's decimal arithmetic and string handling."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal, localcontext

from hypothesis import given, settings
from hypothesis import strategies as st

from cohortlens.functions import div_round, group_label, weeks_days_to_days

PAIRS = st.lists(st.tuples(st.integers(-10**9, 10**9), st.integers(-10**6, 10**6).filter(lambda d: d != 0)),
                 min_size=1, max_size=200)


@settings(max_examples=15, deadline=None)
@given(PAIRS, st.integers(0, 4))
def test_div_round_equals_decimal_half_up(spark, pairs, scale):
    df = spark.createDataFrame(pairs, "n long, d long")
    got = [r[0] for r in df.select(div_round("n", "d", scale)).collect()]
    with localcontext() as ctx:
        ctx.prec = 60
        want = [(Decimal(n) * 10 ** scale / Decimal(d)).to_integral_value(rounding=ROUND_HALF_UP).scaleb(-scale)
                for n, d in pairs]
    assert got == want


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 45), st.one_of(st.none(), st.integers(0, 6)),
                          st.sampled_from(["", " ", "  "])), min_size=1, max_size=100))
def test_weeks_days_text(spark, rows):
    texts = [f"{pad}{w}{'' if d is None else '+' + str(d)}{pad}" for w, d, pad in rows]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(weeks_days_to_days("t")).collect()]
    assert got == [7 * w + (d or 0) for w, d, _ in rows]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet="aBcD xY", max_size=8)), min_size=1, max_size=100))
def test_group_label(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(group_label("v")).collect()]

    def label(v):
        if v is None or v.strip(" ") == "":
            return None
        t = v.strip(" ").lower()
        return t[0].upper() + t[1:]

    assert got == [label(v) for v in values]
