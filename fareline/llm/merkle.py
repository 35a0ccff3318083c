"""Fingerprints of documents as Merkle trees over sections, paragraphs and short runs of characters.

Every node is the SHA-256 of the nodes below it.  The leaves are short sentences
and runs within longer ones.  Runs end at places that their own bytes choose, so
an edit changes only the leaves around it, in any script and without any spaces.
Equal roots mean equal texts; where roots differ, the branches that the other
tree lacks show what was edited.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Cuts keep their separators, so the pieces of a text always make up the whole text.
_SECTION_END = r"(?<=\n\n)(?!\n|\z)"
_PARAGRAPH_END = r"(?<=\n)(?!\n|\z)"
# Texts are cut as UTF-8 bytes, one character each.  A run of 8 bytes or more ends after one byte value in eight, at the latest after 32.
_BYTES = "ISO-8859-1"
_RUN_END = "".join(f"\\x{byte:02x}" for byte in range(4, 256, 8))
_LEAF = rf"(?s)\A\z|.{{1,7}}?(?:\z|(?<=[.!?] ))|.{{8,32}}?(?:\z|(?<=[.!?] )|(?<=[{_RUN_END}]))|.{{32}}"
_LEAF_CHARACTERS = 10


def _digest(nodes: Column) -> Column:
    return F.sha2(F.array_join(nodes, "").cast("binary"), 256)


def add_tree(docs: DataFrame, text: str, tree: str) -> DataFrame:
    """``docs`` with a struct column ``tree``: ``root`` and nested ``sections``, ``paragraphs`` and ``leaves``.

    A null text counts as empty, which is one empty leaf.  The tree depends on
    the text alone, so repeated rows have equal trees.
    """
    leaves = lambda paragraph: F.transform(F.regexp_extract_all(paragraph, F.lit(_LEAF), 0), lambda s: F.sha2(F.encode(s, _BYTES), 256))
    cut = F.transform(
        F.split(F.decode(F.coalesce(text, F.lit("")).cast("binary"), _BYTES), _SECTION_END),
        lambda section: F.transform(F.split(section, _PARAGRAPH_END), leaves),
    )
    paragraph = lambda p: F.struct(_digest(p).alias("digest"), p.alias("leaves"))
    section = lambda ps: F.struct(_digest(ps["digest"]).alias("digest"), ps.alias("paragraphs"))
    out = docs.withColumn(tree, F.transform(cut, lambda s: F.transform(s, paragraph)))
    out = out.withColumn(tree, F.transform(tree, section))
    return out.withColumn(tree, F.struct(_digest(F.col(tree)["digest"]).alias("root"), F.col(tree).alias("sections")))


def leaf_digests(tree: str) -> Column:
    """The shortened digests of all leaves of ``tree``, in order."""
    return F.transform(F.flatten(F.flatten(F.transform(f"{tree}.sections", lambda s: s["paragraphs"]["leaves"]))), lambda d: d.substr(1, _LEAF_CHARACTERS))


def fingerprint(tree: str) -> Column:
    """The tree as text: its root, then its shortened leaves."""
    return F.concat_ws(":", F.col(f"{tree}.root"), F.array_join(leaf_digests(tree), ""))


def likeness(left: Column, right: Column) -> Column:
    """Share of leaves, from 0 to 1, that two trees have in common; takes their ``leaf_digests``."""
    common = F.size(F.array_intersect(left, right))
    return common / F.greatest(F.size(F.array_distinct(left)), F.size(F.array_distinct(right)))


def edited_paragraphs(left: str, right: str) -> Column:
    """``section`` and ``paragraph`` numbers, from 0, of what ``left`` has and ``right`` lacks.

    Only sections whose digest is missing on the right are opened.
    """
    sections = F.transform(F.col(f"{left}.sections"), lambda s, i: F.struct(i.alias("at"), s.alias("node")))
    lacking = F.filter(sections, lambda s: ~F.array_contains(F.col(f"{right}.sections")["digest"], s["node"]["digest"]))
    known = F.flatten(F.transform(f"{right}.sections", lambda s: s["paragraphs"]["digest"]))
    opened = F.transform(
        lacking,
        lambda s: F.transform(
            s["node"]["paragraphs"],
            lambda p, j: F.struct(s["at"].alias("section"), j.alias("paragraph"), p["digest"].alias("digest")),
        ),
    )
    missing = F.filter(F.flatten(opened), lambda p: ~F.array_contains(known, p["digest"]))
    return F.transform(missing, lambda p: F.struct(p["section"], p["paragraph"]))
