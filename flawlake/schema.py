"""Schemas and keys for advisory documents and the two published tables."""

# Default source feeds, used unless a job overrides them.
SOURCES = ("Bitnami", "Hex", "Go", "GIT")

# Top-level keys required to pass validation. A key with a null value counts as present.
REQUIRED_KEYS = ("id", "aliases", "affected", "modified")

# All leaf fields are strings. Keys that are not listed here are dropped during parsing.
DOCUMENT_SCHEMA = """struct<
    id: string,
    summary: string,
    details: string,
    aliases: array<string>,
    modified: string,
    published: string,
    database_specific: map<string, string>,
    `references`: array<struct<type: string, url: string>>,
    affected: array<struct<
        package: struct<name: string, ecosystem: string, purl: string>,
        ranges: array<struct<type: string, events: array<map<string, string>>>>,
        versions: array<string>,
        database_specific: map<string, string>>>,
    schema_version: string,
    severity: array<struct<type: string, score: string>>>"""

# Extended schema for analyses: ``DOCUMENT_SCHEMA`` plus ``withdrawn``, ``related`` and each range's ``repo``.
WIDE_DOCUMENT_SCHEMA = (
    DOCUMENT_SCHEMA.replace("events:", "repo: string, events:").removesuffix(">")
    + ", withdrawn: string, related: array<string>>"
)

ID = "vulnerability_id"

# Partition columns: the row's load date as zero-padded strings.
DAY_KEY = ("year", "month", "day")
DAY_SCHEMA = "year string, month string, day string"

# Sort key that orders an advisory's parsed records by arrival.
LOAD_ORDER = ("load_date", "record_id")

# Composite key, since the same package name may exist in several ecosystems.
PACKAGE_KEY = ("ecosystem", "package_name")
FIX_KEY = (ID, *PACKAGE_KEY, "fixed_version")
FIX_SCHEMA = "vulnerability_id string, ecosystem string, package_name string, fixed_version string"

VULNERABILITIES_SCHEMA = (
    "vulnerability_id string, summary string, details string, aliases array<string>, "
    f"modified string, published string, schema_version string, {DAY_SCHEMA}"
)
FIXED_VERSIONS_SCHEMA = (
    "vulnerability_id string, package_name string, ecosystem string, fixed_version string, "
    f"introduced_version string, {DAY_SCHEMA}"
)

# ``WIDE_DOCUMENT_SCHEMA`` fields plus ingestion metadata. ``refs`` is the document's ``references``.
ADVISORIES_SCHEMA = """
    record_id bigint, source string, load_date date,
    id string, summary string, details string, aliases array<string>, modified string, published string,
    database_specific map<string, string>,
    refs array<struct<type: string, url: string>>,
    affected array<struct<
        package: struct<name: string, ecosystem: string, purl: string>,
        ranges: array<struct<type: string, repo: string, events: array<map<string, string>>>>,
        versions: array<string>,
        database_specific: map<string, string>>>,
    schema_version string,
    severity array<struct<type: string, score: string>>,
    withdrawn string, related array<string>"""
