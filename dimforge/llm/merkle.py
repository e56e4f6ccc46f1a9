"""Document fingerprints: a Merkle tree over sections, paragraphs and pieces.

Blank lines part a text into sections, line breaks part a section into
paragraphs, and a paragraph is cut into pieces, the leaves.  Where a piece ends is
decided by the characters there, so the pieces after an edit stay as they were.
Each node's hash covers its children's, so equal roots mean equal texts, and where
roots differ, the differing branches lead to the edits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A piece ends with a word whose last letter is one of these (every third of the
# alphabet, and all beyond ASCII), or after 64 characters.
PIECES = r"(?s).{0,62}?[adgjmpsvyADGJMPSVY\P{ASCII}][\s\p{P}]|.{1,64}"


def tree(text: Column) -> Column:
    """Fingerprint of a text: root, sections, paragraphs and pieces.

    ``nodes`` are the sections with their paragraphs' hashes, ``leaves`` the
    distinct hashes of all pieces.  A null text counts as empty.
    """
    sections = F.split(F.coalesce(text, F.lit("")), r"\n[ \t\r]*\n", -1)

    def paragraph(p: Column) -> Column:
        leaves = F.transform(F.regexp_extract_all(p, F.lit(PIECES), 0), lambda x: F.xxhash64(x))
        return F.struct(F.sha2(F.array_join(leaves.cast("array<string>"), " "), 256).alias("hash"), leaves.alias("leaves"))

    def section(s: Column) -> Column:
        paragraphs = F.transform(F.split(s, "\n", -1), paragraph)
        hashes = F.array_join(F.transform(paragraphs, lambda p: p["hash"]), "")
        return F.struct(F.sha2(hashes, 256).alias("hash"), paragraphs.alias("paragraphs"))

    nodes = F.transform(sections, section)
    # The separators are part of the text, so the root covers them as well.
    gaps = F.sha2(F.array_join(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(r"\n[ \t\r]*\n"), 0), "|"), 256)
    return F.struct(nodes.alias("nodes"), gaps.alias("gaps"))


def leaves(node: Column) -> Column:
    """Distinct hashes of all pieces below a text's root."""
    return F.array_distinct(
        F.flatten(F.transform(node["nodes"], lambda s: F.flatten(F.transform(s["paragraphs"], lambda p: p["leaves"]))))
    )


def root(node: Column) -> Column:
    """Hash of a whole text, as hexadecimal digits."""
    return F.sha2(F.concat(F.array_join(F.transform(node["nodes"], lambda s: s["hash"]), ""), node["gaps"]), 256)


def summary(node: Column) -> Column:
    """What the likeness of two texts is told from: root and leaves."""
    return F.struct(root(node).alias("root"), leaves(node).alias("leaves"))


def likeness(a: Column, b: Column) -> Column:
    """Share of leaves that two trees (as summaries) have in common, 0 to 1.

    Equal branches share all of their leaves, so the leaves of the differing ones
    make the difference.  It is 1 only if the roots are equal: pieces in another
    order, or other blank lines, take off about as much as one piece does.
    """
    total = F.size(a["leaves"]) + F.size(b["leaves"])
    shared = 2 * F.size(F.array_intersect(a["leaves"], b["leaves"]))
    return F.when(a["root"] == b["root"], 1.0).when(shared == total, 1 - 2 / (total + 2)).otherwise(shared / total)


def edited_paragraphs(a: Column, b: Column) -> Column:
    """Numbers (from 0) of the paragraphs of ``a`` that ``b`` doesn't have in the
    same place; only sections with differing hashes are opened."""
    pairs = F.arrays_zip(a["nodes"].alias("a"), b["nodes"].alias("b"))
    flags = F.flatten(
        F.transform(
            F.filter(pairs, lambda p: p["a"].isNotNull()),
            lambda p: F.when(
                p["a"]["hash"].eqNullSafe(p["b"]["hash"]), F.transform(p["a"]["paragraphs"], lambda x: F.lit(False))
            ).otherwise(
                F.transform(
                    p["a"]["paragraphs"], lambda x, i: ~x["hash"].eqNullSafe(F.get(p["b"]["paragraphs"], i)["hash"])
                )
            ),
        )
    )
    return F.filter(F.transform(flags, lambda f, i: F.when(f, i)), lambda i: i.isNotNull())


def compare_versions(versions: DataFrame) -> DataFrame:
    """Fingerprint texts, their edited versions and the texts after them.

    ``versions`` has doc_id, text, edited and next.  Null texts count as empty.
    Besides the fingerprints and their likeness, ``first_edit`` is the number of
    the first paragraph that the edit touched (null: none).
    """
    trees = versions.select(
        "doc_id",
        F.char_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_chars"),
        F.sha2(F.coalesce("edited", F.lit("")), 256).alias("edited_sha256"),
        tree(F.col("text")).alias("own"),
        tree(F.col("edited")).alias("changed"),
        tree(F.col("next")).alias("following"),
    )
    summaries = trees.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        F.array_min(edited_paragraphs(F.col("own"), F.col("changed"))).alias("first_edit"),
        *[summary(F.col(c)).alias(c) for c in ("own", "changed", "following")],
    )
    own, changed = F.col("own"), F.col("changed")
    return summaries.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        own["root"].alias("fingerprint"),
        changed["root"].alias("edited_fingerprint"),
        likeness(own, changed).alias("near_edited"),
        likeness(own, F.col("following")).alias("near_next"),
        "first_edit",
    )
