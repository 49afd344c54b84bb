"""Tests for object key selection."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from probelake.functions.keys import (
    day_glob,
    select_by_globs,
    naming,
    select_by_prefixes,
)
from tests.building import make_dataframe, key


def collect_selected_keys(spark, selection, keys):
    objects_df = make_dataframe(
        spark, "archive_objects", [(object_key,) for object_key in keys]
    )
    return [
        row.object_key
        for row in objects_df.where(selection.matches(objects_df.object_key)).collect()
    ]


def test_name_filter_matches_literal_substrings(spark):
    keys = ["a/history", "a/TOR", "a/web.check", "a/web_check"]
    selection = select_by_prefixes(
        "a", keep=naming(["tor", "vanilla_tor", "web.check"])
    )
    assert collect_selected_keys(spark, selection, keys) == ["a/history", "a/web.check"]


@pytest.mark.parametrize("names", [[], "tor"])
def test_name_filter_requires_non_empty_list(names):
    with pytest.raises(ValueError):
        naming(names)


def test_redundant_prefixes_are_dropped():
    assert select_by_prefixes(
        "2020-05-28", "2020-05-2", "2020-05-3", "2020-05-2"
    ).prefixes == (
        "2020-05-2",
        "2020-05-3",
    )


def test_keyword_matches_start_of_key_segment(spark):
    keys = [key("tor"), key("torrent_check"), key("vanilla_tor"), key("tor") + "\n"]
    assert (
        collect_selected_keys(
            spark, select_by_globs(day_glob("2020-05-28", "tor")), keys
        )
        == keys[:2]
    )


def test_timestamp_glob_excludes_late_uploads_and_wildcards_do_not_match_slashes(spark):
    late_upload_key = key(stamp="20190430T193926Z")
    nested_key = key(day="2020-05-28/retry", stamp="x")
    keys = [key(), late_upload_key, nested_key]
    timestamp_glob = day_glob("2020-05-28", "vanilla_tor", "20200528T????")
    assert collect_selected_keys(spark, select_by_globs(timestamp_glob), keys) == [
        key()
    ]
    assert collect_selected_keys(
        spark, select_by_globs(day_glob("*", "vanilla_tor")), keys
    ) == [key(), late_upload_key]


def test_selection_accepts_pandas_udf_predicate(spark):
    @F.pandas_udf("boolean")
    def is_palindrome(keys: pd.Series) -> pd.Series:
        return keys == keys.str[::-1]

    assert collect_selected_keys(
        spark, select_by_prefixes("a", keep=is_palindrome), ["aba", "abc", "bab"]
    ) == ["aba"]
