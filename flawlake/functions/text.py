"""Column expressions for file contents, words, hosts, repositories and package URLs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def size_and_text(content: Column) -> list[Column]:
    """Return a file's ``size_bytes`` and its unmodified text as ``value``, which is null for invalid UTF-8."""
    size = F.length(content).cast("bigint").alias("size_bytes")
    return [size, F.try_validate_utf8(content.cast("string")).alias("value")]


def digest(text: Column) -> Column:
    """Return the 32-byte SHA-256 digest, used in place of the full text in comparisons."""
    return F.unhex(F.sha2(text, 256))


def words(text: Column) -> Column:
    """Tokenize text into lowercase runs of ASCII letters and digits.

    Other characters are replaced first, because some (such as the Kelvin sign) lowercase to an ASCII letter.
    """
    return F.array_remove(
        F.split(F.lower(F.regexp_replace(text, r"\P{Alnum}+", " ")), " "), ""
    )


def url_host(url: Column) -> Column:
    """Extract the lowercase host of an HTTP or HTTPS URL, without user info or port; null for other input."""
    authority = F.regexp_extract(F.trim(url), r"(?i)\Ahttps?://([^/?#]*)", 1)
    host = F.substring_index(F.substring_index(authority, "@", -1), ":", 1)
    return F.nullif(F.lower(host), F.lit(""))


def normalize_repository_url(url: Column) -> Column:
    """Lowercase a repository URL and strip trailing slashes and the ``.git`` suffix."""
    return F.regexp_replace(F.rtrim(F.lower(url), F.lit("/")), r"\.git\z", "")


def purl_parts(purl: Column) -> list[Column]:
    """Extract ``purl_namespace`` and ``purl_name`` from ``pkg:TYPE/NAMESPACE/NAME@VERSION``, without URL decoding."""
    path = F.regexp_extract(purl, r"\Apkg:[^/]*/([^@?#]*)", 1)
    namespace = F.when(path.contains("/"), F.regexp_replace(path, r"/[^/]*\z", ""))
    return [
        namespace.alias("purl_namespace"),
        F.substring_index(path, "/", -1).alias("purl_name"),
    ]
