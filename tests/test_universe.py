"""Every pair of row states over three columns, against a plain statement.

Columns a:0x7F, a:0x80 and b:'' (empty qualifier) are each absent or hold
ts 1 or 2 with value 'x' or 0xFF: 125 row states.  The 124 non-empty source
states against all 125 replica states give 15,500 pairs.
"""

import itertools

from cells import CELL_SCHEMA
from mirrorcheck.plans.verify import verify_table

COLUMNS = [("a", b"\x7f"), ("a", b"\x80"), ("b", b"")]
CHOICES = [None] + [(ts, v) for ts in (1, 2) for v in (b"x", b"\xff")]


def states():
    for combo in itertools.product(CHOICES, repeat=len(COLUMNS)):
        yield [(f, q, c[0], c[1]) for (f, q), c in zip(COLUMNS, combo) if c is not None]


def expected(src, rep):
    """The verdict and reason rules, stated directly over Python lists."""
    src, rep = sorted(src), (sorted(rep) if rep else None)
    if rep is not None and src == rep:
        return "GOOD", "IDENTICAL"
    if rep is None:
        return "UPDATED", "MISSING_ROW"
    bad = any(s[:2] == r[:2] and s[2] > r[2] for s, r in zip(src, rep))
    sd = {c[:2]: c[2:] for c in src}
    rd = {c[:2]: c[2:] for c in rep}
    shared = sd.keys() & rd.keys()
    if any(rd[k][0] < sd[k][0] for k in shared):
        reason = "STALE_CELL"
    elif any(rd[k][0] == sd[k][0] and rd[k][1] != sd[k][1] for k in shared):
        reason = "VALUE_CONFLICT"
    elif sd.keys() - rd.keys():
        reason = "MISSING_CELL"
    elif any(rd[k][0] > sd[k][0] for k in shared):
        reason = "NEWER_CELL"
    else:
        reason = "EXTRA_CELL"
    return ("BAD" if bad else "UPDATED"), reason


def test_small_universe(spark):
    all_states = list(states())
    src_rows, rep_rows, want = [], [], {}
    for i, s in enumerate(all_states):
        if not s:
            continue
        for j, r in enumerate(all_states):
            key = f"{i}/{j}".encode()
            src_rows += [("t", key, f, q, ts, v) for f, q, ts, v in s]
            rep_rows += [("t", key, f, q, ts, v) for f, q, ts, v in r]
            want[key] = expected(s, r if r else None)
    src = spark.createDataFrame(src_rows, CELL_SCHEMA)
    rep = spark.createDataFrame(rep_rows, CELL_SCHEMA)
    got = {r.row_key: (r.verdict, r.reason) for r in verify_table(src, rep).collect()}
    assert len(got) == 15_500
    counts = {v: sum(1 for g in got.values() if g[0] == v) for v in ("GOOD", "BAD", "UPDATED")}
    assert counts == {"GOOD": 124, "BAD": 4_604, "UPDATED": 10_772}
    assert got == want
