"""Rows under changed keys; all cells are made up."""

from cells import cells_df

from mirrorcheck.plans.moves import moved_rows


def pairs(found):
    return sorted((bytes(r.source_key).decode(), bytes(r.replica_key).decode(), r.shared_cells) for r in found.collect())


def test_rows_are_found_under_other_keys(spark):
    src = cells_df(spark, {
        "stays": "f:a@1=x f:b@1=y", "equal": "f:a@2=x f:b@2=y", "changed": "f:a@3=x f:b@3=y f:c@3=z",
        "half": "f:a@4=x f:b@4=y", "lost": "f:a@5=x", "twin1": "f:a@6=x", "twin2": "f:a@6=x", "twin3": "f:a@6=x",
    })
    rep = cells_df(spark, {
        "stays": "f:a@1=x f:b@1=y", "1equal": "f:a@2=x f:b@2=y", "1changed": "f:a@3=x f:b@3=y f:c@9=z",
        "1half": "f:a@4=x f:b@9=y", "new": "f:a@7=x", "1twin": "f:a@6=x", "2twin": "f:a@6=x",
    })
    want = [("changed", "1changed", 2), ("equal", "1equal", 2), ("twin1", "1twin", 1), ("twin2", "2twin", 1)]
    assert pairs(moved_rows(src.union(src), rep)) == want
    assert pairs(moved_rows(rep, src)) == sorted((b, a, n) for a, b, n in want)
    assert pairs(moved_rows(src.limit(0), rep)) == pairs(moved_rows(src, src)) == []


def test_tables_are_kept_apart(spark):
    assert pairs(moved_rows(cells_df(spark, {"a": "f:a@1=x"}, "one"), cells_df(spark, {"b": "f:a@1=x"}, "other"))) == []


def test_frequent_contents_make_no_extra_pairs(spark):
    """A thousand rows with equal cells on each side give a thousand pairs, not a million."""
    sides = [cells_df(spark, {f"{side}{k:04}": "f:a@1=x" for k in range(1000)}) for side in "sr"]
    assert pairs(moved_rows(*sides)) == [(f"s{k:04}", f"r{k:04}", 1) for k in range(1000)]
