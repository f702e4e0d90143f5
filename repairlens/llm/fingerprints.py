"""Merkle fingerprints of documents.

A text is cut into sections (at blank lines and before Markdown headings) and
these into paragraphs (lines). Each paragraph is hashed, a section's hash covers
its paragraphs' hashes, and the root covers the sections' hashes. Equal roots
mean equal texts; where roots differ, following the differing branches leads to
the edited paragraphs. Below each section, short hashes of pieces of a few words
tell how much of two differing sections is alike. Pieces end at word borders, so
after an insertion they soon fall into step again. Short texts also keep their
runs of three characters, as they have too few pieces to compare.

All functions take and return columns, so documents are never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_SECTIONS = r"(?<=\n\n)(?!\n|\z)|(?<=\n)(?=#{1,6} )"
_PARAGRAPHS = r"(?<=\n)(?!\z)"
_PIECES = r"[^\n]{15,31}?\s|[^\n]{1,32}\n?|\n"
#: Code points up to which a text keeps its runs of characters: half of a longer one holds a whole piece.
SHORT = 80


def _joined(hashes: Column) -> Column:
    return F.sha2(F.array_join(hashes, ","), 256)


def with_value(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body names it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def merkle_tree(text: Column) -> Column:
    """``root``, ``sections`` (hash, paragraph hashes and pieces of each) and ``runs`` of a text.

    A null text counts as empty. The separators belong to the pieces they end, so
    the tree covers every character. ``runs`` is null for texts that aren't short.
    """
    whole = F.coalesce(text, F.lit(""))

    def section(part: Column) -> Column:
        paragraphs = F.transform(F.split(part, _PARAGRAPHS), lambda p: F.sha2(p, 256))
        pieces = F.transform(F.regexp_extract_all(part, F.lit(_PIECES), F.lit(0)), lambda p: F.xxhash64(p))
        return with_value(paragraphs, lambda p: F.struct(_joined(p).alias("hash"), p.alias("paragraphs"), pieces.alias("pieces")))

    framed = F.concat(F.lit("\0\0"), whole)
    starts = F.filter(F.sequence(F.lit(1), F.length(whole) + 1), lambda i: i <= F.length(whole))
    runs = F.when(F.length(whole) <= SHORT, F.transform(starts, lambda i: F.xxhash64(F.substring(framed, i, F.lit(3)))))
    return with_value(
        F.transform(F.split(whole, _SECTIONS), section),
        lambda s: F.struct(_joined(s["hash"]).alias("root"), s.alias("sections"), runs.alias("runs")),
    )


def _same_start(x: Column, y: Column) -> Column:
    """How many elements two arrays have in common from their start."""
    first = F.array_position(F.zip_with(x, y, lambda u, v: ~u.eqNullSafe(v)), True)
    return F.when(first == 0, F.size(x)).otherwise(first - 1).cast("int")


def _differing(x: Column, y: Column) -> Column:
    """``start`` and ``end``: how many elements two arrays have in common at either end, each counted once."""

    def rest(values: Column, start: Column) -> Column:
        return F.reverse(F.slice(values, start + 1, F.size(values)))

    return with_value(
        _same_start(x, y),
        lambda start: F.struct(start.alias("start"), _same_start(rest(x, start), rest(y, start)).alias("end")),
    )


def _inner(values: Column, ends: Column) -> Column:
    return F.slice(values, ends["start"] + 1, F.size(values) - ends["start"] - ends["end"])


def _shared(x: Column, y: Column, equal: Column) -> Column:
    """Share of two lists that is alike, where ``equal`` further elements of each are known to be.

    The larger of two shares: elements equal in the same place, and those that both hold anywhere, so
    that moved text counts as well.
    """
    sizes = F.size(F.array_distinct(x)) + F.size(F.array_distinct(y)) + 2 * equal
    held = (F.size(F.array_intersect(x, y)) + equal) * 2 / F.greatest(sizes, F.lit(1))
    same = F.size(F.filter(F.zip_with(x, y, lambda p, q: p == q), lambda placed: placed)) + equal
    return F.greatest(held, same / F.greatest(F.size(x) + equal, F.size(y) + equal, F.lit(1)))


def likeness(a: Column, b: Column) -> Column:
    """How much of two trees is alike, from 0 to 1 (1 only for equal texts).

    Sections with equal hashes at the start and end of both count whole; only the pieces of those
    between are compared. Two short texts are compared by their runs of characters.
    """

    def opened(ends: Column) -> Column:
        x, y = (F.flatten(_inner(tree["sections"], ends)["pieces"]) for tree in (a, b))
        return _shared(x, y, F.size(F.flatten(a["sections"]["pieces"])) - F.size(x))

    by_tree = with_value(_differing(a["sections"]["hash"], b["sections"]["hash"]), opened)
    both_short = a["runs"].isNotNull() & b["runs"].isNotNull()
    share = F.when(both_short, _shared(a["runs"], b["runs"], F.lit(0))).otherwise(by_tree)
    return F.when(a["root"] == b["root"], 1.0).otherwise(F.least(share, F.lit(1 - 1e-9)))


def edited_paragraphs(a: Column, b: Column) -> Column:
    """Paragraphs of ``b`` that ``a`` has otherwise or not at all: an array of (section, paragraph) from 0.

    Swap the trees for those that ``a`` has lost. Sections, then paragraphs, that are equal at the start
    and end of both texts are left out. If as many paragraphs remain on both sides, they are compared
    one by one; otherwise all that remain count as edited.
    """

    def numbered(tree: Column, ends: Column) -> Column:
        def places(section: Column, i: Column) -> Column:
            at = (i + ends["start"]).alias("section")
            return F.transform(section["paragraphs"], lambda p, k: F.struct(at, k.alias("paragraph"), p.alias("hash")))

        return F.flatten(F.transform(_inner(tree["sections"], ends), places))

    def compare(pair: Column) -> Column:
        def edited(ends: Column) -> Column:
            x, y = _inner(pair["x"], ends), _inner(pair["y"], ends)
            by_place = F.zip_with(x, y, lambda p, q: F.when(~p["hash"].eqNullSafe(q["hash"]), q))
            return F.when(F.size(x) == F.size(y), F.filter(by_place, lambda q: q.isNotNull())).otherwise(y)

        return with_value(_differing(pair["x"]["hash"], pair["y"]["hash"]), edited)

    found = with_value(
        _differing(a["sections"]["hash"], b["sections"]["hash"]),
        lambda ends: with_value(F.struct(numbered(a, ends).alias("x"), numbered(b, ends).alias("y")), compare),
    )
    return F.transform(found, lambda n: F.struct(n["section"].alias("section"), n["paragraph"].alias("paragraph")))
