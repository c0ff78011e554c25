"""String helpers: Unicode trimming, Python-compatible regex classes and LIKE patterns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters Python's str.isspace() accepts, as a regex character class: tab, newline,
# vertical tab, form feed, carriage return, the four information separators, space, NEL,
# no-break space, ogham space, the en quad .. hair space range, line and paragraph
# separators, narrow no-break space, medium mathematical space and ideographic space.
WHITESPACE_CLASS = (
    r"[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)

# Python's \w, \d and \s on str are Unicode-aware; Java's and RE2's are ASCII-only.
_WORD = r"\p{L}\p{N}_"
_DIGIT = r"\p{Nd}"
_SPACE = WHITESPACE_CLASS[1:-1]


def unicode_trim(col: Column) -> Column:
    """Strip leading and trailing Unicode white space (Spark's trim removes only spaces)."""
    ws = WHITESPACE_CLASS
    return F.regexp_replace(col, rf"^{ws}+|{ws}+$", "")


def java_regex(pattern: str) -> str:
    """Rewrite a Python regex so that \\w, \\d and \\s keep Python's Unicode meaning in Java.

    Only the shorthand classes differ for the patterns this package uses; everything else
    (alternation order, greedy quantifiers, leftmost search) behaves the same in both engines.
    """
    out: list[str] = []
    in_class = False
    i = 0
    while i < len(pattern):
        ch = pattern[i]
        if ch == "\\" and i + 1 < len(pattern):
            nxt = pattern[i + 1]
            body = {"w": _WORD, "d": _DIGIT, "s": _SPACE}.get(nxt)
            if body is not None:
                out.append(body if in_class else f"[{body}]")
            elif nxt in "WDS" and not in_class:
                inner = {"W": _WORD, "D": _DIGIT, "S": _SPACE}[nxt]
                out.append(f"[^{inner}]")
            else:
                out.append(pattern[i : i + 2])
            i += 2
            continue
        if ch == "[" and not in_class:
            in_class = True
        elif ch == "]" and in_class:
            in_class = False
        out.append(ch)
        i += 1
    return "".join(out)


def first_match(col: Column, python_pattern: str) -> Column:
    """Leftmost match of a Python-syntax regex, NULL when there is none."""
    return F.regexp_substr(col, F.lit(java_regex(python_pattern)))


def contains_pattern(term: Column) -> Column:
    """The LIKE pattern '%term%'."""
    return F.concat(F.lit("%"), term, F.lit("%"))


def like_literal_key(term: Column) -> Column:
    """Longest run of literal characters in a LIKE pattern.

    Any string matching the pattern contains this run verbatim, so it serves as an equi-join
    key between patterns and the substrings of the values they are matched against. Escaped
    characters and wildcards split runs, which keeps the key a true literal.
    """
    pieces = F.split(term, r"\\.|[_%\\]")
    keyed = F.transform(pieces, lambda p: F.struct(F.length(p).alias("n"), p.alias("s")))
    return F.array_max(keyed).getField("s")
