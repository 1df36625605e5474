"""Merkle fingerprints of documents over their sections and paragraphs.

A paragraph ends with a line feed and a section with an empty line. A paragraph's digest
covers its text, a section's the digests of its paragraphs, and the root's those of all
sections; no character is left out, so equal roots mean equal texts. Where roots differ, only
branches whose digests differ need a look to find the edited paragraphs. Short spans of words
below the paragraphs measure how alike two documents are.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPAN = r"(?:[^\s]++[ \t]*+){1,8}+"


def tree(text: Column) -> Column:
    """The fingerprint tree (root, sections (digest, paragraphs), spans) of a text; null is empty.

    ``root`` covers the digests of all sections; ``spans`` are short hashes for ``likeness``.
    """
    text = F.coalesce(text, F.lit(""))

    def section(part):
        paragraphs = F.transform(F.split(part, r"(?<=\n)"), lambda p: F.sha2(p, 256))
        return F.struct(F.sha2(F.array_join(paragraphs, ""), 256).alias("digest"), paragraphs.alias("paragraphs"))

    sections = F.transform(F.split(text, r"(?<=\n\n)"), section)
    spans = F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(_SPAN), F.lit(0)), lambda s: F.hash(F.rtrim(s))))
    root = F.sha2(F.array_join(F.transform(sections, lambda s: s["digest"]), ""), 256)
    return F.struct(root.alias("root"), sections.alias("sections"), spans.alias("spans"))


def likeness(a: Column, b: Column) -> Column:
    """Share of the spans of two trees that both have, from 0 to 1; 1 for equal texts.

    Only the fields root and spans are needed.
    """
    shared = F.size(F.array_intersect(a["spans"], b["spans"]))
    total = F.size(a["spans"]) + F.size(b["spans"])
    return F.when(a["root"] == b["root"], 1.0).when(total == 0, 0.0).otherwise(2.0 * shared / total)


def edited_paragraphs(new: Column, old: Column) -> Column:
    """Places (section, paragraph), from 0, of the paragraphs of ``new`` that ``old`` lacks.

    Only sections whose digest ``old`` lacks are opened.
    """
    known = F.flatten(old["sections"]["paragraphs"])

    def opened(section, i):
        places = F.transform(section["paragraphs"], lambda p, j: F.struct(
            i.alias("section"), j.alias("paragraph"), F.array_contains(known, p).alias("kept")))
        return F.when(F.array_contains(old["sections"]["digest"], section["digest"]), F.slice(places, 1, 0)).otherwise(places)

    changed = F.filter(F.flatten(F.transform(new["sections"], opened)), lambda p: ~p["kept"])
    return F.transform(changed, lambda p: F.struct(p["section"], p["paragraph"]))
