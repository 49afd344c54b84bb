"""DuckDB SQL fragments shared across queries."""

TARGETS = (
    "('http_requests', 'meek_fronted_requests_test', 'psiphon', 'tor', 'vanilla_tor')"
)

TARGET_KEY_PREDICATE = "regexp_matches(object_key, 'http_requests|meek_fronted_requests_test|psiphon|tor|vanilla_tor')"

# Each line with its list of parsed records: empty for blank lines, null for malformed lines.
LINES = """(
    SELECT *, CASE
        WHEN trim(line_text, ' ' || chr(9)) = '' THEN []::JSON[]
        WHEN NOT json_valid(line_text) THEN NULL
        WHEN json_type(line_text) = 'OBJECT' THEN [line_text::JSON]
        WHEN json_type(line_text) = 'ARRAY'
            AND list_has_all(['OBJECT'], json_type(line_text, '$[*]'))
            THEN json_extract(line_text, '$[*]')
    END AS items
    FROM archive_lines)"""

RECORDS = f"(SELECT object_key, unnest(items) AS record FROM {LINES})"

RECORDS_AND_BROKEN = (
    f"(SELECT object_key, unnest(coalesce(items, [NULL::JSON])) AS record FROM {LINES})"
)

RUNS = """(
    SELECT * EXCLUDE (annotations, test_keys), probe_cc AS country, annotations.platform,
        unnest(test_keys), (measurement_start_time AT TIME ZONE 'UTC')::DATE AS measured_on
    FROM measurements)"""

DIRECT_RUNS = f"(SELECT * FROM {RUNS} WHERE test_name = 'vanilla_tor')"

ATTEMPTS = f"(SELECT * FROM {DIRECT_RUNS} WHERE success IS NOT NULL)"

OUTCOME_AGGREGATES = "count(*) AS count, avg(test_runtime) AS avg_test_runtime"


def text(path: str, json_expr: str = "record") -> str:
    """Build SQL that extracts a JSON field as a string."""
    return f"json_extract_string({json_expr}, '$.{path}')"


def typed_field(path: str, sql_type: str, json_expr: str = "record") -> str:
    """Build SQL that casts a JSON field to BOOLEAN, BIGINT or DOUBLE (null on type mismatch)."""
    json_types = {
        "BOOLEAN": "'BOOLEAN'",
        "BIGINT": "'BIGINT', 'UBIGINT'",
        "DOUBLE": "'BIGINT', 'UBIGINT', 'DOUBLE'",
    }
    return (
        f"CASE WHEN json_type({json_expr}, '$.{path}') IN ({json_types[sql_type]}) "
        f"THEN TRY_CAST({text(path, json_expr)} AS {sql_type}) END"
    )


def day(expr: str) -> str:
    """Build SQL that casts a string to a date (null unless it is a valid yyyy-MM-dd)."""
    return (
        rf"CASE WHEN regexp_full_match({expr}, '\d{{4}}-\d\d-\d\d') AND {expr} > '0001' "
        f"THEN TRY_CAST({expr} AS DATE) END"
    )


def glob(
    keyword_expr: str,
    timestamp_expr: str = "'20200528T[^/]{4}'",
    folder_pattern: str = "2020-05-28",
) -> str:
    """Build a predicate that matches `object_key` against the report keys for a keyword.

    `keyword_expr` and `timestamp_expr` are SQL expressions that evaluate to regex fragments.
    `folder_pattern` is an unquoted regex fragment.
    """
    return (
        f"regexp_full_match(object_key, 'autoclaved/jsonl/{folder_pattern}/' || {timestamp_expr} || '[^/]*-' "
        rf"|| {keyword_expr} || '[^/]*-0\.2\.0-probe\.json')"
    )


def with_key_parts(relation: str) -> str:
    """Build a subquery that parses `object_key` into a `part` struct (null for irregular keys)."""
    return rf"""(
    SELECT * EXCLUDE (piece, folder, stamp),
        CASE WHEN folder IS NOT NULL AND stamp IS NOT NULL
            THEN struct_insert(piece, folder_date := folder, stamp_time := stamp) END AS part
    FROM (
        SELECT *,
            regexp_extract(object_key, '^autoclaved/jsonl/([^/]*)/(\d{{8}}T\d{{6}}Z)'
                || repeat('-([^-/]+)', 5) || '-probe\.json$',
                ['day', 'time', 'cc', 'asn', 'test', 'report', 'version']) AS piece,
            {day("piece['day']")} AS folder,
            try_strptime(piece['time'], '%Y%m%dT%H%M%SZ') AS stamp
        FROM {relation}))"""


BASE_FIELDS = (
    f"{text('id')} AS id, {day(text('bucket_date'))} AS bucket_date, "
    f"{text('probe_cc')} AS probe_cc, {text('test_name')} AS test_name"
)

TARGET_RECORDS = f"(SELECT object_key, {BASE_FIELDS} FROM {RECORDS} WHERE {text('test_name')} IN {TARGETS})"

OUTCOME_FIELDS = (
    f"{text('probe_cc')} AS country, {text('annotations.platform')} AS platform, "
    f"{typed_field('test_keys.success', 'BOOLEAN')} AS success, "
    f"{typed_field('test_runtime', 'DOUBLE')} AS test_runtime"
)
