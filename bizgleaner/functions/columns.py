"""Scalar Column functions, all built from native Spark expressions (no Python per row)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The collector's e-mail pattern: local part, '@', a domain and a dot-letters ending.
EMAIL_PATTERN = r"[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}"
# The same pattern, allowed to start only where a local part can start (or where the
# previous match ended). It finds exactly the same matches, but a long run of local-part
# characters without an '@' is scanned once instead of once per start position.
EMAIL_PATTERN_GUARDED = r"(?:\G|(?<![a-zA-Z0-9._%+-]))" + EMAIL_PATTERN
# A ZIP code or ZIP+4 at the very end of an address (or before one final line feed).
ZIP_PATTERN = r"(?d)\d{5}(-\d{4})?$"
# A list literal of single-quoted strings, as written for the emails column. The quantifiers
# are possessive, since a group that may backtrack takes stack space for every list item.
EMAIL_LIST_PATTERN = r"^\[(?:\s*+'[^']*+'\s*+(?:,\s*+'[^']*+'\s*+)*+)?\]$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def extract_emails(text) -> Column:
    """All e-mail-shaped strings of ``text``, left to right, repeats and case kept.

    Null text gives null; text without a match gives ``[]``. Nothing is validated, so
    ``logo@2x.png`` is a match.
    """
    return F.regexp_extract_all(_col(text), F.lit(EMAIL_PATTERN_GUARDED), 0)


def distinct_sorted(arr) -> Column:
    """Distinct elements sorted by code point; null becomes ``[]``."""
    return F.array_sort(F.array_distinct(F.coalesce(_col(arr), F.array().cast("array<string>"))))


def merge_emails(home, contact) -> Column:
    """Distinct, case-sensitive union of two e-mail lists, sorted; a null side adds nothing."""
    empty = F.array().cast("array<string>")
    return F.array_sort(F.array_union(F.coalesce(_col(home), empty), F.coalesce(_col(contact), empty)))


def extract_zip(address) -> Column:
    """The ZIP (or ZIP+4) at the end of an address, as a string; null when there is none.

    There is no left boundary, so ``1234567`` gives ``34567``; a trailing space means no ZIP.
    """
    return F.regexp_substr(_col(address), F.lit(ZIP_PATTERN))


def format_emails(arr) -> Column:
    """Render an e-mail list as the list literal written to CSV: ``['a@x.example', 'b@x.example']``."""
    a = _col(arr)
    quoted = F.transform(a, lambda x: F.concat(F.lit("'"), x, F.lit("'")))
    return F.when(a.isNotNull(), F.concat(F.lit("["), F.array_join(quoted, ", "), F.lit("]")))


def is_email_list(text) -> Column:
    """True when ``text`` is a bracketed list of single-quoted strings."""
    return _col(text).rlike(EMAIL_LIST_PATTERN)


def parse_emails(text) -> Column:
    """Read a list literal back into an array, order kept; ``[]`` is empty, anything else null."""
    t = _col(text)
    return F.when(is_email_list(t), F.regexp_extract_all(t, F.lit(r"'([^']*)'"), 1))


def strip_ws(text) -> Column:
    """Remove white space of every kind (tabs, line breaks, Unicode spaces) from both ends."""
    return F.regexp_replace(_col(text), r"(?U)^\s+|\s+$", "")


def search_term(industry) -> Column:
    """The search term parameter: ends stripped of white space, each inner space as ``%20``."""
    return F.replace(strip_ws(industry), F.lit(" "), F.lit("%20"))


def where_param(city, state) -> Column:
    """The search location parameter ``city,%20st``, both parts as written."""
    return F.concat(_col(city), F.lit(",%20"), _col(state))


def search_url(base, term, where) -> Column:
    """``<base>results?term=<term>&where=<where>``; ``base`` carries its own trailing slash."""
    return F.concat(_col(base), F.lit("results?term="), _col(term), F.lit("&where="), _col(where))


def output_name(city, state) -> Column:
    """The CSV file name of a searched city: ``los%20angeles`` + ``ca`` gives ``los_angeles_ca.csv``."""
    joined = F.concat(_col(city), F.lit(",%20"), _col(state))
    return F.concat(F.replace(F.replace(joined, F.lit(",%20"), F.lit("_")), F.lit("%20"), F.lit("_")), F.lit(".csv"))


def location_from_url(href, home) -> Column:
    """Split ``href`` minus the home page's URL into ``struct<state_seg, city_seg>``.

    Exactly two ``/``-separated parts are required; anything else, an href that does
    not start with the home URL, or a null href gives nulls.
    """
    h, base = _col(href), _col(home)
    rest = F.when(h.startswith(base), h.substr(F.length(base) + 1, F.lit(1 << 30)))
    parts = F.split(rest, "/", -1)
    ok = F.size(parts) == 2
    return F.struct(
        F.when(ok, F.get(parts, 0)).alias("state_seg"),
        F.when(ok, F.get(parts, 1)).alias("city_seg"),
    )


def empty_to_null(c) -> Column:
    """``''`` becomes null; other values are kept."""
    return F.nullif(_col(c), F.lit(""))


def fold_case(text) -> Column:
    """A comparison key that ignores case: full upper-casing, which maps ``ß`` to ``SS`` as
    case folding does (the optimizer would reduce a further lower-casing to ``lower`` alone)."""
    return F.upper(_col(text))
