"""Column expressions that extract text and metadata from a web page's HTML and URL."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Country-code TLDs, keyed by the predominant language of their sites.
COUNTRY_SUFFIXES = {
    "ar": "ae eg jo sa",
    "de": "at de",
    "en": "au ie nz uk us",
    "es": "ar cl es mx pe uy ve",
    "fr": "fr mc sn",
    "it": "it sm",
    "ja": "jp",
    "ko": "kr",
    "nl": "nl",
    "pl": "pl",
    "pt": "br pt",
    "ru": "ru",
    "sv": "se",
    "tr": "tr",
    "zh": "cn tw",
}
# Second-level domains that registries use under a country-code TLD, as in example.co.uk.
_SECOND_LEVEL_DOMAINS = "ac|co|com|edu|gov|net|org"

_BOILERPLATE = r"(?is)<!--.*?(?:-->|\z)|<(script|style|nav|footer)\b.*?(?:</\1\s*>|\z)"
_TAG_OR_ENTITY = r"<[/!a-zA-Z][^<>]*+>|&#?\w++;"


def visible_text(html: Column) -> Column:
    """Strip tags, entities, comments, scripts, styles, navigation and footers from HTML."""
    return F.regexp_replace(html, f"{_BOILERPLATE}|{_TAG_OR_ENTITY}", " ")


def declared_language(html: Column) -> Column:
    """Extract ``<html lang>``, falling back to the ``<meta>`` content language, then to null."""
    value_pattern = r"""\s*=\s*["']?\s*([a-z][\w-]*)"""
    patterns = (
        rf"(?i)<html\b[^<>]*?[\s:]lang{value_pattern}",
        rf"(?i)<meta\b(?=[^<>]*content-language)[^<>]*?\scontent{value_pattern}",
    )
    return F.coalesce(*(_extract_or_null(html, pattern) for pattern in patterns))


def primary_language(tag: Column) -> Column:
    """Extract the lowercase primary subtag of a language tag, e.g. ``en`` from ``EN-gb``."""
    return _extract_or_null(F.lower(tag), r"^\s*([a-z]+)")


def host_name(url: Column) -> Column:
    """Extract the lowercase host of an absolute URL, or null if there is none."""
    return _extract_or_null(
        F.lower(url), r"^\s*[a-z][a-z0-9+.-]*://(?:[^/?#]*@)?([^/?#:]*[^/?#:.])"
    )


def registered_domain(host: Column) -> Column:
    """Extract ``example.co.uk`` from ``www.example.co.uk``. Dotless hosts are returned as is."""
    pattern = rf"(?:^|\.)([^.]+\.(?:(?:{_SECOND_LEVEL_DOMAINS})\.[a-z]{{2}}|[^.]+))$"
    return F.coalesce(_extract_or_null(host, pattern), host)


def suffix_language(host: Column) -> Column:
    """Infer the language from a host's country-code TLD, or return null if unknown."""
    pairs = [
        (tld, lang) for lang, tlds in COUNTRY_SUFFIXES.items() for tld in tlds.split()
    ]
    language_by_tld = F.create_map(*(F.lit(item) for pair in pairs for item in pair))
    return F.try_element_at(language_by_tld, _extract_or_null(host, r"\.([a-z]{2})$"))


def _extract_or_null(text: Column, pattern: str) -> Column:
    return F.get(F.array_remove(F.array(F.regexp_extract(text, pattern, 1)), ""), 0)
