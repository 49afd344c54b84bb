"""Object key selection by prefix, name filter, glob or caller-supplied predicate."""

import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from probelake.defaults import PREFIX_ROOT, REPORT_SUFFIX

KeyPredicate = Callable[[Column], Column]

_WILDCARDS = {"*": "[^/]*", "?": "[^/]"}


@dataclass(frozen=True)
class KeySelection:
    """Selects keys that start with one of `prefixes` and satisfy the `keep` predicate.

    Create one with `select_by_prefixes` or `select_by_globs`.

    Prefixes are plain strings, not directories: `2020-05-1` covers ten days. `keep` is any function
    from the key column to a boolean column, including a pandas UDF. Keys are relative to the
    archive root, so the archive's location never affects a match.
    """

    prefixes: tuple[str, ...] = ("",)
    keep: KeyPredicate | None = None

    def matches(self, key: Column) -> Column:
        """Return whether `key` is selected."""
        has_prefix = any_of([key.startswith(prefix) for prefix in self.prefixes])
        return has_prefix if self.keep is None else has_prefix & self.keep(key)


ALL_KEYS = KeySelection()


def select_by_prefixes(
    *prefixes: str, keep: KeyPredicate | None = None
) -> KeySelection:
    """Select keys that start with any of `prefixes`, dropping prefixes covered by another."""
    minimal_prefixes: list[str] = []
    for prefix in sorted(set(prefixes)):
        if not minimal_prefixes or not prefix.startswith(minimal_prefixes[-1]):
            minimal_prefixes.append(prefix)
    return KeySelection(tuple(minimal_prefixes), keep)


def naming(test_names: Sequence[str] | None) -> KeyPredicate | None:
    """Build a predicate for keys with any of `test_names` as a substring. `None` keeps every key.

    This is a coarse prefilter: `tor` also matches inside a report id.
    """
    if test_names is None:
        return None
    if isinstance(test_names, str) or not test_names:
        raise ValueError(
            "give a non-empty list of test names, or None to keep every key"
        )
    names = sorted(set(test_names))
    minimal_names = [
        name
        for name in names
        if not any(other != name and other in name for other in names)
    ]
    return lambda key: any_of([key.contains(name) for name in minimal_names])


def select_by_globs(*patterns: str) -> KeySelection:
    """Select keys that fully match any of the glob `patterns`."""
    prefixes = [_literal_pieces(pattern)[0] for pattern in patterns]
    return select_by_prefixes(
        *prefixes, keep=lambda key: any_of([matches_glob(key, p) for p in patterns])
    )


def matches_glob(key: Column, pattern: str) -> Column:
    """Return whether `key` fully matches the glob `pattern`.

    `?` matches one character and `*` matches zero or more. Neither matches `/`.
    """
    regex = "".join(_WILDCARDS.get(c) or re.escape(c) for c in pattern)
    matches = key.rlike(rf"\A{regex}\z")
    # Check the inner literals first so that most keys avoid the regex backtracking.
    for literal in filter(None, _literal_pieces(pattern)[1:-1]):
        matches = key.contains(literal) & matches
    return matches


def matching_keywords(patterns: Mapping[str, str]) -> Column:
    """Return an array of the keywords whose glob in `patterns` matches the `object_key` column."""
    key = F.col("object_key")
    matches = (
        F.when(matches_glob(key, pattern), keyword)
        for keyword, pattern in patterns.items()
    )
    return F.array_compact(F.array(*matches))


def day_glob(
    day: str, keyword: str, timestamp_glob: str | None = None, root: str = PREFIX_ROOT
) -> str:
    """Build a glob for one upload day's reports whose test name starts with `keyword`.

    A `timestamp_glob` such as `20200528T????` also filters on the report's start time, which
    excludes reports that were uploaded late.
    """
    return f"{root}{day}/{timestamp_glob or ''}*-{keyword}*{REPORT_SUFFIX}"


def country_filter(countries: Sequence[str]) -> KeyPredicate:
    """Keep keys whose file name has one of `countries` as its second dash-separated field."""
    return lambda key: F.get(F.split(F.substring_index(key, "/", -1), "-"), 1).isin(
        *countries
    )


def any_of(conditions: Sequence[Column]) -> Column:
    """Combine `conditions` with OR, using a balanced tree to limit expression depth."""
    if len(conditions) < 2:
        return conditions[0] if conditions else F.lit(False)
    mid = len(conditions) // 2
    return any_of(conditions[:mid]) | any_of(conditions[mid:])


def _literal_pieces(pattern: str) -> list[str]:
    return re.split(r"[*?]", pattern)
