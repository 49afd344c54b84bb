"""Default job settings. Each can be overridden through the job's arguments."""

# Archive layout: the root prefix of the daily folders, the key prefix for one year, and the date
# prefixes that together cover May 2020.
PREFIX_ROOT = "autoclaved/jsonl/"
YEAR_PREFIX = "autoclaved/jsonl/2020-"
POSTFIXES = ("2020-05-0", "2020-05-1", "2020-05-2", "2020-05-3")

# Circumvention tool tests included in manifests and counts.
TARGET_TESTS = (
    "http_requests",
    "meek_fronted_requests_test",
    "psiphon",
    "tor",
    "vanilla_tor",
)

# Single-day scans: the upload date, the glob pattern for timestamps on that date, the keywords
# that match each test's objects, and the report filename suffix.
REPORT_DAY = "2020-05-28"
REPORT_STAMP = "20200528T????"
KEYWORDS = ("meek_fronted_requests", "tor", "bridge_reachability", "vanilla_tor")
REPORT_SUFFIX = "-0.2.0-probe.json"

# Countries included in the country-filtered outcome report.
COUNTRIES = ("DE", "RU", "US")
