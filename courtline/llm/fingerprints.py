"""Document fingerprints: a Merkle tree over sections, paragraphs and their clauses.

A text is cut after blank lines into sections, these after line breaks into
paragraphs, and these after punctuation marks into clauses. Long clauses, as in
word lists, logs or scripts without spaces, are cut further after characters
that their own code chooses, so the cuts move along with the text. No character
is left out, so equal roots mean equal texts. A branch is the SHA-256 of its
parts; comparing branches from the top leads to the clauses that changed
without looking into equal ones.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

AFTER_BLANK_LINE = r"(?<=\n\n)(?!\n)"
AFTER_LINE = r"(?<=\n)(?!\n)"
AFTER_CLAUSE = r"(?<=[.,;:!?] )"
#: A clause of more bytes is cut.
CLAUSE_BYTES = 48
#: Its pieces, in hexadecimal digits: from 16 bytes on they end with the first character whose last digit is 5 or A,
#: or else at the last character that fits. Single bytes are left only where the text isn't valid UTF-8.
PIECE = rf"(?:..){{16,{CLAUSE_BYTES}}}?(?<=[5A])(?![89AB])|(?:..){{1,{CLAUSE_BYTES}}}(?![89AB])|.."


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _branch(parts: Column) -> Column:
    return F.sha2(F.array_join(parts, " "), 256)


def _pieces(clause: Column) -> Column:
    """The hashes of a clause's pieces; a short clause is one piece."""
    cut = F.transform(F.regexp_extract_all(F.hex(clause), F.lit(PIECE), F.lit(0)), lambda x: F.sha2(F.unhex(x), 256))
    return F.when(F.octet_length(clause) > CLAUSE_BYTES, cut).otherwise(F.array(F.sha2(clause, 256)))


def merkle_tree(text: Column) -> Column:
    """Root and sections of a text: ``struct<root, sections<hash, paragraphs<hash, clauses<string>>>>``.

    A null text counts as empty; an empty text is one empty clause.
    """
    def paragraph(part: Column) -> Column:
        clauses = F.flatten(F.transform(F.split(part, AFTER_CLAUSE), _pieces))
        return F.transform(F.array(clauses), lambda x: F.struct(_branch(x).alias("hash"), x.alias("clauses")))[0]

    def section(part: Column) -> Column:
        paragraphs = F.transform(F.split(part, AFTER_LINE), paragraph)
        return F.transform(F.array(paragraphs), lambda x: F.struct(_branch(x["hash"]).alias("hash"),
                                                                   x.alias("paragraphs")))[0]

    sections = F.transform(F.split(F.coalesce(text, F.lit("")), AFTER_BLANK_LINE), section)
    return F.transform(F.array(sections), lambda x: F.struct(_branch(x["hash"]).alias("root"), x.alias("sections")))[0]


def clauses(tree: Column) -> Column:
    """The first 12 digits of the hashes of a tree's clauses; those of repeated ones are followed by 1, 2, 3 and so on."""
    of_section = F.transform(tree["sections"]["paragraphs"], lambda x: F.flatten(x["clauses"]))
    hashes = F.sort_array(F.transform(F.flatten(of_section), lambda x: F.substring(x, 1, 12)))

    def numbered(x: Column) -> Column:
        firsts = F.filter(F.sequence(F.lit(0), F.size(x) - 1), lambda i: ~F.get(x, i).eqNullSafe(F.get(x, i - 1)))
        return _with(firsts, lambda at: F.flatten(F.transform(at, lambda i, k: F.concat(
            F.array(F.get(x, i)),
            F.transform(F.slice(x, i + 2, F.coalesce(F.get(at, k + 1), F.size(x)) - i - 1), lambda h, n: F.concat(h, (n + 1).cast("string")))))))

    return _with(hashes, lambda x: F.when(F.size(F.array_distinct(x)) == F.size(x), x).otherwise(numbered(x)))


def likeness(left: Column, right: Column) -> Column:
    """Twice the shared clauses over the clauses of both sides: 1 for equal clauses, 0 for nothing shared."""
    return 2.0 * F.size(F.array_intersect(left, right)) / (F.size(left) + F.size(right))


def changed_clauses(old: Column, new: Column) -> Column:
    """Places (section, paragraph, clause, from 0) of the clauses of ``new`` that ``old`` lacks.

    Only sections and paragraphs whose hash ``old`` lacks are looked into.
    """
    old_sections, old_paragraphs = old["sections"]["hash"], F.flatten(old["sections"]["paragraphs"])
    old_hashes, old_clauses = old_paragraphs["hash"], F.flatten(old_paragraphs["clauses"])

    def differing(parts: Column, hashes: Column, known: Column) -> Column:
        placed = F.transform(parts, lambda x, i: F.struct(i.alias("i"), x.alias("part"), hashes(x).alias("hash")))
        return F.filter(placed, lambda x: ~F.array_contains(known, x["hash"]))

    def in_paragraph(s: Column, p: Column) -> Column:
        return F.transform(differing(p["part"]["clauses"], lambda x: x, old_clauses),
                           lambda c: F.struct(s.alias("section"), p["i"].alias("paragraph"), c["i"].alias("clause")))

    def in_section(s: Column) -> Column:
        return F.flatten(F.transform(differing(s["part"]["paragraphs"], lambda x: x["hash"], old_hashes),
                                     lambda p: in_paragraph(s["i"], p)))

    return F.flatten(F.transform(differing(new["sections"], lambda x: x["hash"], old_sections), in_section))


def fingerprint(docs: DataFrame, text: str, name: str) -> DataFrame:
    """Add ``name`` (the root) and ``name_clauses`` (clause hashes) of a text column."""
    rest = [c for c in docs.columns if c not in (name, f"{name}_clauses", "tree")]
    trees = docs.select(*rest, merkle_tree(docs[text]).alias("tree"))
    return trees.select(*rest, trees.tree.root.alias(name), clauses(trees.tree).alias(f"{name}_clauses"))
