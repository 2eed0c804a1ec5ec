"""URL parts, and the addresses that a page names as its own, as built-in expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from kerbheat.llm.columns import ascii_lower, bind_once

# Comments and scripts are matched only so that tags inside them are passed over.
_LINK_OR_META_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*)>)"
)
_CANONICAL_PATTERN = (
    r"""(?is)^link.*\srel\s*=\s*(?:["'](?:[^"']*\s)?)?canonical(?![\w-])"""
)
_REFRESH_PATTERN = r"""(?is)^meta.*\shttp-equiv\s*=\s*["']?refresh\b"""
_HREF_PATTERN = r"""(?i)\shref\s*=\s*["']?\s*([^"'\s]*)"""
_REFRESH_TARGET_PATTERN = (
    r"""(?i)\scontent\s*=\s*["']?[\s\d.]*[;,]\s*(?:url\s*=\s*)?["']?([^"'\s]*)"""
)
_PARENT_SEGMENT_PATTERN = (
    r"^([^?#]*?://[^/?#]*+[^?#]*?)(?:/(?!\.\./)[^/?#]*)?/\.\.(?=/)"
)


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z in lower case; empty without ``://``."""
    return ascii_lower(F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit("")))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def normalise_url(url: Column) -> Column:
    """Host, path and query: what spellings of one URL have in common. Null without a host."""
    query = F.regexp_extract(url, r"://[^?#]*(\?[^#]+)?", 1)
    return F.when(
        url_host(url) != "",
        F.concat(url_host(url), F.greatest(url_path(url), F.lit("/")), query),
    )


def parent_domains(host: Column) -> Column:
    """``host`` and every domain above it: ``a.b.org``, ``b.org`` and ``org``."""
    depths = F.sequence(F.lit(1), F.size(F.split(host, r"\.")))
    return F.transform(
        depths,
        lambda depth: F.call_function("substring_index", host, F.lit("."), -depth),
    )


def extract_declared_aliases(url: Column, html: Column) -> Column:
    """The absolute URLs in the canonical links and refresh redirects of the page at ``url``."""

    def reference(tag: Column) -> Column:
        canonical = F.when(
            tag.rlike(_CANONICAL_PATTERN), F.regexp_extract(tag, _HREF_PATTERN, 1)
        )
        written = canonical.when(
            tag.rlike(_REFRESH_PATTERN),
            F.regexp_extract(tag, _REFRESH_TARGET_PATTERN, 1),
        )
        return F.replace(written, F.lit("&amp;"), F.lit("&"))

    references = F.transform(
        F.regexp_extract_all(html, F.lit(_LINK_OR_META_PATTERN), 1), reference
    )
    return F.transform(
        F.filter(references, lambda found: found != ""),
        lambda found: resolve_url(url, found),
    )


def resolve_url(base: Column, reference: Column) -> Column:
    """The URL that ``reference`` means on the page at ``base``."""

    def after(prefix: str) -> Column:
        return F.concat(F.regexp_extract(base, prefix, 0), reference)

    folder = F.regexp_extract(base, "^(.*?://[^/?#]*+(?:[^?#]*(?=/))?)", 1)
    absolute = (
        F.when(reference.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), reference)
        .when(reference.startswith("//"), after("^.*?:"))
        .when(reference.startswith("/"), after("^.*?://[^/?#]*"))
        .when(reference.startswith("?"), after("^[^?#]*"))
        .when(reference.startswith("#"), after("^[^#]*"))
        .otherwise(F.concat(folder, F.lit("/"), reference))
    )
    return bind_once(
        F.regexp_replace(absolute, r"/\.(?=/)|([?#].*)", "$1"), _remove_parent_segments
    )


def _remove_parent_segments(url: Column) -> Column:
    steps = F.regexp_extract_all(url, F.lit(r"/\.\.(?=/)"), 0)
    return F.aggregate(
        steps,
        url,
        lambda shorter, _: F.regexp_replace(shorter, _PARENT_SEGMENT_PATTERN, "$1"),
    )
