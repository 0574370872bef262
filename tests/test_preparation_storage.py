"""Check that corpus preparation avoids unnecessary shuffles of text columns."""

import gzip

from newsloom.operators.profiling import profile_columns


def test_profile_shuffles_hashes_and_distinguishes_null_from_empty(spark, capsys):
    rows = [
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("a", ""),
        ("", "a"),
        (None, None),
        (None, None),
    ]
    profile_df = profile_columns(
        spark.createDataFrame(rows, "title string, body string"), ["title", "body"]
    )
    profile_df.explain()
    assert "xxhash64" in capsys.readouterr().out
    assert sorted(profile_df.collect()) == [("body", 3, 7, 2), ("title", 3, 7, 2)]
