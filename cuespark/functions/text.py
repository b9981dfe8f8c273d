"""Text expressions: whitespace, tokens, Unicode normalization."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that count as whitespace when stripping text: ASCII white space,
# the information separators U+001C..U+001F, NEL, NO-BREAK SPACE and the
# Unicode space separators and line/paragraph separators.
WHITESPACE_CLASS = (r"\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
                    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}")
_WHITESPACE = "".join(map(chr, [*range(0x09, 0x0E), *range(0x1C, 0x21), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
                                0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))
_LEADING_SPACE = rf"^[{WHITESPACE_CLASS}]+"
# A token is a maximal run of Unicode letters and numbers.
TOKEN_PATTERN = r"[\p{L}\p{N}]+"
# A content word consists of letters only.
LETTERS_ONLY = r"^\p{L}+$"
# First run of non-whitespace characters.
FIRST_WORD = rf"^[{WHITESPACE_CLASS}]*([^{WHITESPACE_CLASS}]+)"


def strip(col: Column) -> Column:
    """Remove Unicode whitespace at both ends."""
    return F.btrim(col, F.lit(_WHITESPACE))


def lstrip(col: Column) -> Column:
    return F.regexp_replace(col, _LEADING_SPACE, "")


def first_word(col: Column) -> Column:
    """First whitespace-separated word with its case and punctuation, or empty."""
    return F.regexp_extract(col, FIRST_WORD, 1)


def tokens(col: Column) -> Column:
    """Array of letter/number runs, in text order."""
    return F.regexp_extract_all(col, F.lit(TOKEN_PATTERN), 0)


def spoken_words(col: Column) -> Column:
    """Lower-cased tokens of a cue's text as it is heard: without its ``<...>`` tags; none for null."""
    plain = F.regexp_replace(nfc(F.coalesce(col, F.lit(""))), "<[^>]*>", " ")
    return F.transform(tokens(plain), F.lower)


def nfc(col: Column) -> Column:
    """Unicode NFC normalization, inside the JVM.

    Spark SQL has no normalization function, but it ships ICU4J, whose static
    ``Normalizer.compose(text, false)`` is canonical composition (NFC).  It is
    called through ``java_method``; nulls and texts of ASCII characters only are
    passed around it.
    """
    composed = F.call_function("java_method", F.lit("com.ibm.icu.text.Normalizer"), F.lit("compose"), col, F.lit(False))
    return F.when(F.octet_length(col) == F.length(col), col).when(col.isNotNull(), composed)


def code_points(col: Column) -> Column:
    """Number of Unicode code points."""
    return F.length(col).cast("long")
