"""Single-row cases covering every verdict rule and reason."""

import pytest

from cells import cells_df
from mirrorcheck.plans.verify import verify_table

# (id, source row, replica row, options, verdict, reason); None means no output row.
CASES = [
    ("G1", "a:x@10=p a:y@10=q", "a:x@10=p a:y@10=q", {}, "GOOD", "IDENTICAL"),
    ("G2", "a:x@20=p", "a:x@10=o", {}, "BAD", "STALE_CELL"),
    ("G3", "a:x@20=p", "a:x@10=p", {}, "BAD", "STALE_CELL"),
    ("G4", "a:x@10=p", "a:x@20=q", {}, "UPDATED", "NEWER_CELL"),
    ("G5", "a:x@10=p", "a:x@10=q", {}, "UPDATED", "VALUE_CONFLICT"),
    ("G6", "a:x@10=p", "-", {}, "UPDATED", "MISSING_ROW"),
    ("G7", "a:x@10=p a:y@10=q", "a:x@10=p", {}, "UPDATED", "MISSING_CELL"),
    ("G8", "a:x@10=p", "a:x@10=p a:y@10=q", {}, "UPDATED", "EXTRA_CELL"),
    ("G9", "a:x@10=p a:y@20=q", "a:y@10=o", {}, "UPDATED", "STALE_CELL"),
    ("G10", "a:y@20=q", "a:x@10=p a:y@10=o", {}, "UPDATED", "STALE_CELL"),
    ("G11", "a:x@10=p a:y@20=q", "a:x@30=r a:y@10=o", {}, "BAD", "STALE_CELL"),
    ("G12", "a:x@20=p a:y@10=q", "a:x@10=o", {}, "BAD", "STALE_CELL"),
    ("G13", "a:w@10=p a:y@20=q", "a:x@10=p a:y@10=o", {}, "BAD", "STALE_CELL"),
    ("G14", "-", "a:x@10=p", {}, None, None),
    ("G15", "a:x@10=o a:x@20=p", "a:x@20=p", {}, "GOOD", "IDENTICAL"),
    ("G16", "a:x@10=p b:x@10=q", "a:x@10=p b:x@10=q", {"families": ["a"]}, "UPDATED", "EXTRA_CELL"),
    ("G17", "a:x@10=p b:x@10=q", "a:x@10=p b:x@10=q", {"families": ["a"], "scope_replica": True}, "GOOD", "IDENTICAL"),
    ("G18", "a:x@10=o a:x@20=p", "a:x@10=o a:x@20=p", {"start_time": 5, "end_time": 20}, "UPDATED", "NEWER_CELL"),
    ("G19", "a:x@10=p", "a:x@10=p", {"start_time": 10}, "GOOD", "IDENTICAL"),
    ("G20", "a:x@10=p", "a:x@10=p", {"start_time": 11}, None, None),
    ("G21", "a:x@10=p", "a:x@10=p", {"end_time": 10}, None, None),
]


@pytest.mark.parametrize("case", CASES, ids=[c[0] for c in CASES])
def test_golden_case(spark, case):
    _, src, rep, opts, verdict, reason = case
    out = verify_table(cells_df(spark, {"k": src}), cells_df(spark, {"k": rep}), **opts).collect()
    if verdict is None:
        assert out == []
    else:
        assert [(r.verdict, r.reason) for r in out] == [(verdict, reason)]


def test_all_cases_in_one_plan(spark):
    """Running every unfiltered case together gives the same answers."""
    plain = [c for c in CASES if not c[3]]
    src = cells_df(spark, {c[0]: c[1] for c in plain})
    rep = cells_df(spark, {c[0]: c[2] for c in plain})
    got = {r.row_key.decode(): (r.verdict, r.reason) for r in verify_table(src, rep).collect()}
    want = {c[0]: (c[4], c[5]) for c in plain if c[4] is not None}
    assert got == want


def test_empty_source_counts_zero(spark):
    from mirrorcheck.operators.counts import verdict_counts

    empty = cells_df(spark, {})
    rep = cells_df(spark, {"k": "a:x@1=p"})
    row = verdict_counts(verify_table(empty, rep), by=()).collect()[0]
    assert (row.good_rows, row.bad_rows, row.updated_rows) == (0, 0, 0)


def test_empty_replica_all_missing(spark):
    src = cells_df(spark, {"k1": "a:x@1=p", "k2": "a:y@2=q"})
    out = verify_table(src, cells_df(spark, {})).collect()
    assert sorted((r.verdict, r.reason) for r in out) == [("UPDATED", "MISSING_ROW")] * 2


def test_invalid_utf8_key_and_duplicate_version(spark):
    # Made-up keys: one is not valid UTF-8; the source holds two values for one version.
    key = b"\xff\xfe|raw"
    src = cells_df(spark, {key: [("a", b"x", 5, b"p"), ("a", b"x", 5, b"q")]})
    rep = cells_df(spark, {key: [("a", b"x", 5, b"q")]})
    out = verify_table(src, rep).collect()
    assert [(r.row_key, r.verdict) for r in out] == [(key, "GOOD")]


def test_empty_family_list_is_an_error(spark):
    src = cells_df(spark, {"k": "a:x@1=p"})
    with pytest.raises(ValueError):
        verify_table(src, src, families=[])
