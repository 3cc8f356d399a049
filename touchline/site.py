"""Layout of a profile site: the strings by which its pages are read.

Every site-specific string the extraction and crawl jobs use lives in one
:class:`SiteLayout`, passed to the jobs as an argument.  The site's address isn't
part of it: stored pages and ledger links carry it themselves.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


def _literal(text: str) -> str:
    """``text`` quoted for a Java regular expression."""
    return r"\Q" + text + r"\E"


def elements(html: Column, tag: str) -> Column:
    """All elements of a kind, in order: structs of ``head``, what the tag itself
    holds, and ``text``, all up to the next element of that kind.

    Tags match in any case.  :func:`content` cuts what an element encloses; few
    elements are asked for it.
    """
    pieces = F.split(html, rf"(?i)<{tag}(?![a-z0-9])")
    after = F.slice(pieces, F.lit(2), F.octet_length(html))  # there are never more pieces than bytes after the first one
    return F.transform(after, lambda piece: F.struct(F.substring_index(piece, ">", 1).alias("head"), piece.alias("text")))


def content(element: Column, tag: str) -> Column:
    """What stands between the tags of one of :func:`elements`.

    An element without an end tag ends where the next one of its kind begins.
    """
    return F.regexp_extract(element["text"], rf"(?is)\A[^>]*>(.*?)(?:</{tag}>|\z)", 1)


def attributes(head: Column, *names: str) -> Column:
    """Double-quoted values of a tag's attributes with these names, in order."""
    # Each piece ends with a value; what stands before the value ends with the attribute's name.
    pieces = F.regexp_extract_all(head, F.lit('[^"]*"[^"]*"'), F.lit(0))
    named = rf'(?i)(?:{"|".join(names)})="[^"]*"\z'
    return F.transform(F.filter(pieces, lambda piece: piece.rlike(named)), lambda piece: F.get(F.split(piece, '"'), F.lit(1)))


def origin(url: Column) -> Column:
    """Scheme and host of a URL, or ''."""
    return F.regexp_extract(url, "^(https?://[^/]+)", 1)


@dataclass(frozen=True)
class SiteLayout:
    # Search page path; the form-encoded request key is appended.
    search_path: str = "/schnellsuche/ergebnis/schnellsuche?query="
    # Path fragments that mark profile links and club links in result rows.
    profile_path: str = "/profil/spieler/"
    club_path: str = "/verein/"
    # Cell classes that mark the value cell of a result row, in the order a
    # flat page lists them.
    value_classes: tuple[str, str] = ("rechts", "hauptlink")

    def leads_to(self, link: Column, path: str) -> Column:
        """Whether an ``a`` element leads to a numbered page under ``path``."""
        page = "(?i)" + _literal(path) + "[0-9]"
        return link.head.rlike(page) & F.exists(attributes(link.head, "href"), lambda address: address.rlike(page))

    def is_value_cell(self, cell: Column) -> Column:
        """Whether the class of a ``td`` element has both words, in order."""
        first, second = self.value_classes
        both = rf"(?s)(?<!\w){_literal(first)}(?!\w).*(?<!\w){_literal(second)}(?!\w)"
        return cell.head.rlike("(?i)" + _literal(second)) & F.exists(attributes(cell.head, "class"), lambda value: F.lower(value).rlike(both))

    @property
    def profile_id_re(self) -> str:
        """Digits after the last profile path of a URL (group 1)."""
        return r".*" + _literal(self.profile_path) + r"([0-9]+)"


DEFAULT_SITE = SiteLayout()
