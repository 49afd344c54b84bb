"""PII detection by bootstrapped contextual pattern extraction.

Strict rules match email addresses, IP addresses, card numbers and phone numbers. The words around
these seeds become context patterns. Patterns and identifiers form a bipartite graph, in which each
side is scored from the other. High-precision patterns then extract identifiers that the rules miss,
such as a phone number without its country code, and those in turn produce more patterns.
"""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from probelake.llm.arrays import Batches, iter_text_slices
from probelake.llm.frames import join_salted, select_texts
from probelake.workspace import stage_as_table

# Strict rules, in tie-breaking order for spans. The lookbehinds do not affect what matches: they
# prevent the search from restarting at every character of a long word or number.
SEED_RULES = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = list(SEED_RULES)

# Loose rules for candidate identifiers, which must be confirmed by their context.
CANDIDATE_RULES = {
    "email": r"(?=.*\p{L})(?=.*(?:[@_0-9]|[(\[]at[)\]])).{5,254}",
    "ip": r"(?=.*[0-9])[0-9A-Fa-f]{0,4}(?:(?:[.:]|\[\.\])[0-9A-Fa-fx*]{0,5}){3,8}",
    "card": r"(?:[0-9Xx*][\x20.-]?){12,19}",
    "phone": r"\+?(?:[\x20()./-]{0,2}[0-9]){7,15}",
}

# An identifier is a sequence of digit groups, or a word containing a digit, `@`, `_` or `(at)`.
_PREFILTER_PATTERN = r"[0-9@_]|[(\[]at[)\]]"
_SEED_REGEXES = {kind: regex.compile(rule) for kind, rule in SEED_RULES.items()}
_CANDIDATE_REGEXES = {
    kind: regex.compile(rule) for kind, rule in CANDIDATE_RULES.items()
}
_PREFILTER_REGEX = regex.compile(_PREFILTER_PATTERN)
_WORD_CHAR = r"[^\s\"'<>=,;]"
_NUMBER = r"[+(]?[0-9]++(?:[\x20()./-]{1,2}[0-9]++){0,8}+(?![.:]?[\w@\[*])"
_WORD_START = regex.compile(rf"(?r){_WORD_CHAR}*")
_IDENTIFIER = regex.compile(rf"(?|({_NUMBER})|({_WORD_CHAR}*[\w*])?{_WORD_CHAR}*)")
_CONTEXT_WORD = regex.compile(r"\p{L}+")
_CONTEXT_CHARS = 48

_TEXT_BYTES = 4 << 20

_MENTION = pa.struct(
    {
        "start": pa.int64(),
        "kind": pa.int32(),
        "end": pa.int64(),
        "seed": pa.bool_(),
        "value": pa.string(),
        "patterns": pa.list_(pa.string()),
    }
)
_MENTIONS_SCHEMA = (
    "doc_id long, mentions array<struct<"
    "start long, kind int, end long, seed boolean, value string, patterns array<string>>>"
)


def find_personal_data(
    documents: DataFrame,
    min_confidence: float = 0.6,
    min_support: int = 5,
    generations: int = 5,
) -> DataFrame:
    """Return `(doc_id, spans)` per row, with each span as `(kind, start, end, seed, confidence)`.

    Offsets are zero-based code point positions, with an exclusive end. Spans are sorted by start,
    then kind. Strict rule matches are flagged as `seed` and always retained; within a kind they are
    leftmost and non-overlapping, and matches that fail validation are dropped. Discovered spans
    never overlap a seed. Once an identifier is discovered, all of its occurrences are tagged.

    A pattern is trusted for a kind if it matches at least `min_support` distinct known identifiers
    of that kind, and their total confidence relative to all identifiers it matches is at least
    `min_confidence`. Bootstrapping stops when no new identifiers are found, or after `generations`
    iterations to limit semantic drift.

    Null and empty texts have no spans. Duplicate rows and null ids are preserved, but duplicates
    add no evidence. Empty input returns no rows, and other columns are ignored.
    """
    scanned = select_texts(documents).mapInArrow(_scan, _MENTIONS_SCHEMA)
    scanned = stage_as_table(
        scanned.withColumn("row", F.monotonically_increasing_id()), "mentions"
    )
    mentions = scanned.select("row", F.inline("mentions"))
    known = _bootstrap(mentions, min_confidence, min_support, generations)

    candidates = mentions.filter(~F.col("seed")).withColumn(
        "identifier", F.struct("kind", "value")
    )
    scores = known.select(F.struct("kind", "value").alias("identifier"), "confidence")
    best_kind = F.max_by("kind", F.struct("confidence", -F.col("kind")))
    discovered = (
        join_salted(candidates.drop("patterns"), scores, "identifier", spread_by="row")
        .filter(F.col("confidence").isNotNull())
        .groupBy("row", "start", "end", "seed")
        .agg(best_kind.alias("kind"), F.max("confidence").alias("confidence"))
        .groupBy("row")
        .agg(
            F.collect_list(
                F.struct("start", "kind", "end", "seed", "confidence")
            ).alias("found")
        )
    )

    def to_seed_span(mention: Column) -> Column:
        fields = (
            mention[name].alias(name) for name in ("start", "kind", "end", "seed")
        )
        return F.struct(*fields, F.lit(1.0).alias("confidence"))

    def resolve_kind_name(span: Column) -> Column:
        fields = (
            span[name].alias(name) for name in ("start", "end", "seed", "confidence")
        )
        return F.struct(F.lit(KINDS)[span["kind"]].alias("kind"), *fields)

    seeds = F.transform(
        F.filter("mentions", lambda mention: mention["seed"]), to_seed_span
    )
    spans = F.sort_array(F.concat("seeds", F.coalesce("found", F.array())))
    return (
        scanned.select("row", "doc_id", seeds.alias("seeds"))
        .join(stage_as_table(discovered, "discovered"), "row", "left")
        .select("doc_id", F.transform(spans, resolve_kind_name).alias("spans"))
    )


def _bootstrap(
    mentions: DataFrame, min_confidence: float, min_support: int, generations: int
) -> DataFrame:
    """Return `(kind, value, confidence)` for the seeds and all identifiers discovered from them."""
    edges = mentions.select("kind", "value", F.explode("patterns").alias("pattern"))
    edges = stage_as_table(edges.distinct(), "pattern-graph")
    seeds = mentions.filter("seed").select(
        "kind", "value", F.lit(1.0).alias("confidence")
    )
    known = stage_as_table(seeds.distinct(), "identifiers")
    # Smooth with two negative pseudocounts to avoid overestimating the precision of rare patterns.
    coverage = edges.groupBy("pattern").agg(
        (F.count_distinct("value") + 2).alias("breadth")
    )
    coverage = stage_as_table(
        coverage.filter(F.col("breadth") >= min_support + 2), "patterns"
    )

    for _ in range(generations):
        trusted_patterns = (
            edges.join(known, ["kind", "value"])
            .groupBy("pattern", "kind")
            .agg(F.count("*").alias("support"), F.sum("confidence").alias("evidence"))
            .filter(F.col("support") >= min_support)
            .join(coverage, "pattern")
            .select(
                "pattern",
                "kind",
                (F.col("evidence") / F.col("breadth")).alias("precision"),
            )
            .filter(F.col("precision") >= min_confidence)
        )
        # Noisy-OR: an identifier is a false positive only if all matching patterns are wrong.
        extracted = (
            edges.join(
                stage_as_table(trusted_patterns, "trusted-patterns"),
                ["pattern", "kind"],
            )
            .groupBy("kind", "value")
            .agg((1 - F.product(1 - F.col("precision"))).alias("confidence"))
        )
        merged = known.union(extracted).groupBy("kind", "value")
        previous_count = known.count()
        known = stage_as_table(
            merged.agg(F.max("confidence").alias("confidence")), "identifiers"
        )
        if known.count() == previous_count:
            break
    return known


def _scan(batches: Batches) -> Batches:
    for batch in batches:
        for row_slice in iter_text_slices(batch["text"], _TEXT_BYTES):
            texts = batch["text"][row_slice]
            hits = pc.match_substring_regex(texts, _PREFILTER_PATTERN).to_pylist()
            extracted = [
                list(_extract_mentions(t.as_py())) if hit else []
                for t, hit in zip(texts, hits)
            ]
            mentions = pa.array(extracted, pa.list_(_MENTION))
            yield pa.record_batch(
                {"doc_id": batch["doc_id"][row_slice], "mentions": mentions}
            )


def _extract_mentions(text: str) -> Iterator[tuple]:
    """Yield the seed mentions in a text, then each other identifier once per candidate kind."""
    seed_mask = bytearray(len(text))
    for kind, name in enumerate(KINDS):
        for match in _SEED_REGEXES[name].finditer(text):
            if _is_valid(name, match[0]):
                start, end = match.span()
                seed_mask[start:end] = b"\1" * (end - start)
                yield start, kind, end, True, match[
                    0
                ].lower(), _extract_context_patterns(text, start, end)

    for start, end in _find_identifier_spans(text):
        value = text[start:end]
        kinds = [
            kind
            for kind, name in enumerate(KINDS)
            if _CANDIDATE_REGEXES[name].fullmatch(value)
        ]
        if kinds and seed_mask.find(1, start, end) < 0:
            patterns = _extract_context_patterns(text, start, end)
            yield from (
                (start, kind, end, False, value.lower(), patterns) for kind in kinds
            )


def _is_valid(kind: str, value: str) -> bool:
    if kind == "email":
        return True
    if kind == "ip":
        octets = (octet.lstrip("0") for octet in value.split("."))
        return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)
    digits = [int(character) for character in value if character.isdigit()]
    if kind == "phone":
        return 9 <= len(digits) <= 15
    luhn_sum = sum(digits[-1::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _find_identifier_spans(text: str) -> Iterator[tuple[int, int]]:
    offset = 0
    while prefilter_match := _PREFILTER_REGEX.search(text, offset):
        start = _WORD_START.match(text, offset, prefilter_match.start()).start()
        word_match = _IDENTIFIER.match(text, start)
        if word_match[1]:
            yield word_match.span(1)
        offset = word_match.end()


def _extract_context_patterns(text: str, start: int, end: int) -> list[str]:
    """Return a span's same-line context patterns, with `_` as a placeholder for the span."""
    before = text[max(0, start - _CONTEXT_CHARS) : start].rpartition("\n")[2]
    after = text[end : end + _CONTEXT_CHARS].partition("\n")[0]
    left = _CONTEXT_WORD.findall(before.lower())
    right = _CONTEXT_WORD.findall(after.lower())
    return [
        " ".join([*left[len(left) - n_left :], "_", *right[:n_right]])
        for n_left, n_right in ((1, 0), (2, 0), (1, 1), (0, 2))
        if len(left) >= n_left and len(right) >= n_right
    ]
