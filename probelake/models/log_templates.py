"""Unsupervised template mining for client logs.

A template is a message with its variable words masked as `<*>`. Words containing a digit are masked
up front. Messages that differ only in one word, or in their two or three rarest words, form a
cluster (`family`). Each large enough cluster is merged into one template, until none remain.
Messages are grouped by a digest of their shared words, which avoids pairwise comparisons.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from probelake.functions.times import CLOCK_PATTERN, utc_date
from probelake.operators.attempts import select_runs
from probelake.operators.flat import rename_country_column
from probelake.operators.joins import with_group_aggregates
from probelake.workspace import stage_as_table

WILDCARD = "<*>"
FRAGMENT = "<fragment>"

_LEADING_TIME = rf"\A\d{{4}}-\d{{2}}-\d{{2}} {CLOCK_PATTERN} "
# Skips whole words without digits, so that the text is scanned only once.
_NEXT_WORD_WITH_DIGIT = r"\G((?:[^\s\d]*+\s++)*+)[^\s\d]*+\d\S*+"


def mine_log_templates(measurements: DataFrame, min_variants: int = 4) -> DataFrame:
    """Count the message templates in the logs of failed direct attempts, per country.

    Each row has the template's line count and its first and last upload dates, which help identify
    new failure modes. A line without a leading timestamp was truncated and is counted under the
    template `<fragment>`.
    """
    line = F.col("line")
    message = F.when(
        line.rlike(_LEADING_TIME), F.regexp_replace(line, _LEADING_TIME, "")
    )
    lines = (
        select_runs(measurements)
        .filter(~F.col("success"))
        .select(
            "country", "bucket_date", F.explode(F.split("tor_log", "\n")).alias("line")
        )
        .filter(line.rlike(r"\S"))
    )
    return _count_templates(
        lines, message.otherwise(FRAGMENT), F.col("bucket_date"), min_variants
    )


def mine_client_log_templates(
    client_logs: DataFrame, min_variants: int = 4
) -> DataFrame:
    """Count templates per country in the deduplicated verbose logs of failed start attempts."""
    failure_logs = rename_country_column(client_logs).filter(
        ~F.col("success") & F.col("message").rlike(r"\S")
    )
    lines = failure_logs.dropDuplicates(["attempt_id", "line_no"])
    return _count_templates(
        lines, F.col("message"), utc_date(F.col("logged_at")), min_variants
    )


def _count_templates(
    lines: DataFrame, message: Column, day: Column, min_variants: int
) -> DataFrame:
    def aggregate_counts(df: DataFrame) -> DataFrame:
        totals = df.groupBy("country", "words").agg(
            F.sum("line_count").alias("line_count"),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
        )
        return stage_as_table(
            totals.withColumn(
                "digest", _xor(F.transform("words", _positional_word_hash))
            ),
            "log-templates",
        )

    def mask_variable_word(word: Column, place: Column) -> Column:
        return F.when(F.array_contains("places", place), WILDCARD).otherwise(word)

    masked_message = F.regexp_replace(message, _NEXT_WORD_WITH_DIGIT, f"$1{WILDCARD}")
    words = F.regexp_extract_all(masked_message, F.lit(r"\S+"), 0)
    initial_columns = {
        "words": words,
        "line_count": F.lit(1),
        "first_date": day,
        "last_date": day,
    }
    counts = aggregate_counts(lines.withColumns(initial_columns))
    while not (
        variable_positions := stage_as_table(
            _find_variable_positions(counts, min_variants), "families"
        )
    ).isEmpty():
        joined = counts.join(variable_positions, "digest", "left")
        counts = aggregate_counts(
            joined.withColumn("words", F.transform("words", mask_variable_word))
        )
    template = F.array_join("words", " ").alias("template")
    return counts.select("country", template, "line_count", "first_date", "last_date")


def _find_variable_positions(counts: DataFrame, min_variants: int) -> DataFrame:
    """Return the word positions to mask as `(digest, places)`, using each template's largest cluster.

    Templates with no cluster of size `min_variants` or more are omitted.
    """
    templates = counts.select("digest", "words").distinct()
    place = F.col("place")
    word = F.col("word")
    ranked = F.col("ranked")
    literal_words = templates.select(
        "digest", F.posexplode("words").alias("place", "word")
    )
    literal_words = with_group_aggregates(
        literal_words.filter(word != WILDCARD),
        ["word"],
        [F.count("*").alias("support")],
        spread_by="digest",
    )
    hash_delta = (
        _positional_word_hash(word, place)
        .bitwiseXOR(_positional_word_hash(F.lit(WILDCARD), place))
        .alias("swap")
    )
    rarest_first = F.sort_array(
        F.collect_list(F.struct("support", place, hash_delta))
    ).alias("ranked")
    multi_word_masks = (
        F.when(F.size(ranked) > 2 * size, F.slice(ranked, 1, size)) for size in (2, 3)
    )
    single_word_masks = F.transform(ranked, lambda entry: F.array(entry))
    candidate_masks = F.concat(
        single_word_masks, F.array_compact(F.array(*multi_word_masks))
    )
    members = (
        literal_words.groupBy("digest")
        .agg(rarest_first)
        .select("digest", F.explode(candidate_masks).alias("blank"))
        .select(
            "digest",
            F.col("digest").bitwiseXOR(_xor(F.col("blank.swap"))).alias("family"),
            F.col("blank.place").alias("places"),
            F.lit(1).alias("votes"),
        )
    )
    # Existing templates get `min_variants` votes, so any matching message can merge into them.
    existing_templates = templates.select(
        "digest", "digest", F.lit(None), F.lit(min_variants)
    )
    eligible_members = with_group_aggregates(
        stage_as_table(members.union(existing_templates), "family-members"),
        keys=["family"],
        aggregates=[F.sum("votes").alias("size")],
        spread_by="digest",
        having=F.col("size") >= min_variants,
    )
    best_positions = F.max(F.struct("size", -F.size("places"), "places"))[
        "places"
    ].alias("places")
    return (
        eligible_members.dropna(subset="places").groupBy("digest").agg(best_positions)
    )


def _positional_word_hash(word: Column, place: Column) -> Column:
    """Hash a word and its position. Template digests XOR these, so replacing a word is O(1)."""
    return F.xxhash64(place, word)


def _xor(hashes: Column) -> Column:
    return F.aggregate(
        hashes, F.lit(0).cast("bigint"), lambda acc, x: acc.bitwiseXOR(x)
    )
