"""Column expressions for raw text records.

Everything here returns a built-in Spark ``Column``, so it runs inside whole-stage
codegen on batch and streaming DataFrames alike and never leaves the JVM.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal text: optional sign, digits with an optional fraction (or a bare fraction),
# surrounded by optional whitespace. Anything else, such as "3.0M", "1d" or "Infinity",
# is not a number.
DECIMAL_TEXT = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*$"


def column(name: str) -> Column:
    """Reference a column by its exact name, even one holding dots, spaces or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def _col(c: Column | str) -> Column:
    return column(c) if isinstance(c, str) else c


def strip_trailing_cr(c: Column | str) -> Column:
    """Drop one carriage return at the very end of the text, as left by Windows line ends."""
    c = _col(c)
    return F.when(c.endswith("\r"), c.substr(F.lit(1), F.length(c) - 1)).otherwise(c)


# Bytes read as characters 0-255: whole UTF-8 sequences of two, three and four bytes, and the
# bytes that belong to none of them.
_NEXT = r"[\x80-\xBF]"
_TWO = rf"[\xC2-\xDF]{_NEXT}"
_THREE = rf"(?:\xE0[\xA0-\xBF]|[\xE1-\xEC\xEE\xEF]{_NEXT}|\xED[\x80-\x9F]){_NEXT}"
_FOUR = rf"(?:\xF0[\x90-\xBF]|[\xF1-\xF3]{_NEXT}|\xF4[\x80-\x8F]){_NEXT}{_NEXT}"
_ANY = r"[\x00-\xFF]"
_INVALID = (rf"(?!{_TWO}|{_THREE}|{_FOUR})[\xC0-\xFF]|(?<!(?={_TWO}|{_THREE}|{_FOUR}){_ANY})"
            rf"(?<!(?={_THREE}|{_FOUR}){_ANY}{_ANY})(?<!(?={_FOUR}){_ANY}{_ANY}{_ANY}){_NEXT}")


def decode_utf8(c: Column | str) -> Column:
    """Decode a binary payload as UTF-8, turning each invalid byte into U+FFFD.

    Sequences that are cut short give one U+FFFD per byte.
    """
    raw = _col(c).cast("binary")
    replacement = "\uFFFD".encode().decode("latin-1")
    marked = F.regexp_replace(F.decode(raw, "ISO-8859-1"), _INVALID, replacement)
    return F.when(F.is_valid_utf8(raw.cast("string")), raw.cast("string")).otherwise(
        F.decode(F.encode(marked, "ISO-8859-1"), "UTF-8"))


def split_plain(c: Column | str, sep: str = "\t") -> Column:
    """Split on every occurrence of ``sep``; quotes are ordinary characters.

    Empty fields stay ``''`` and trailing empty fields are kept.
    """
    return F.split(_col(c), re.escape(sep), -1)


def _token_pattern(sep: str, quote: str) -> str:
    s, q = re.escape(sep), re.escape(quote)
    # One field after its separator (the line gets one in front), captured without it: a
    # quoted run (separators allowed inside, closing quote optional) plus any text up to
    # the next separator, or plain text up to the next separator.
    return f"{s}({q}[^{q}]*{q}?[^{s}]*|[^{s}]*)"


def quoted_tokens(c: Column | str, sep: str = "\t", quote: str = '"') -> Column:
    """Split on ``sep``, keeping separators that sit inside double-quoted fields.

    Quoted tokens keep their quotes; pass each through ``unquote``. Lines without any
    quote take the cheaper plain split. Both paths are single built-in expressions, so
    they stay inside whole-stage codegen.
    """
    c = _col(c)
    tokens = F.regexp_extract_all(F.concat(F.lit(sep), c), F.lit(_token_pattern(sep, quote)), 1)
    return F.when(F.instr(c, quote) == 0, split_plain(c, sep)).otherwise(tokens)


def unquote(token: Column, quote: str = '"') -> Column:
    """The text between a token's opening quote and its closing quote; other tokens as they are.

    A token without a closing quote runs to its end; text after the closing quote is dropped.
    """
    q = re.escape(quote)
    return F.when(token.startswith(quote), F.regexp_extract(token, f"^{q}([^{q}]*)", 1)) \
        .otherwise(token)


def split_quoted(c: Column | str, sep: str = "\t", quote: str = '"') -> Column:
    """Split on ``sep``, where a field starting with ``quote`` runs to its closing quote.

    Separators inside the quotes belong to the field, and the field loses both quotes; any
    text between the closing quote and the next separator is dropped. A quote without a
    closing partner runs to the end of the line. This array form unquotes with a lambda;
    the feed parser unquotes field by field instead (``quoted_tokens`` and ``unquote``),
    which keeps it in codegen.
    """
    return F.transform(quoted_tokens(c, sep, quote), lambda t: unquote(t, quote))


def positional_fields(parts: Column, names, clean=None) -> list[Column]:
    """Name the elements of an array by position; missing elements are null, extras ignored.

    ``clean``, if given, is applied to each element (for example ``unquote``).
    """
    get = (lambda i: F.get(parts, i)) if clean is None else (lambda i: clean(F.get(parts, i)))
    return [get(i).alias(n) for i, n in enumerate(names)]


def field_count(c: Column | str, sep: str = "\t") -> Column:
    """Number of ``sep`` characters plus one, ignoring a trailing carriage return."""
    c = strip_trailing_cr(c)
    return (F.length(c) - F.length(F.replace(c, F.lit(sep), F.lit(""))) + 1).cast("int")


def parse_decimal(c: Column | str) -> Column:
    """Read decimal text as a double.

    Surrounding whitespace is ignored, the text ``NaN`` (any case) is NaN, and any other
    text is null. Unlike a plain cast this rejects forms such as ``1d`` or ``Infinity``.
    """
    c = _col(c)
    return (
        F.when(c.rlike(DECIMAL_TEXT), c.try_cast("double"))
        .when(F.lower(F.trim(c)) == "nan", F.lit(float("nan")))
    )


def reads_as_nan(c: Column | str) -> Column:
    """True where the text is ``nan`` in any case, surrounding spaces ignored."""
    return F.lower(F.trim(_col(c))) == "nan"


def is_missing(c: Column | str, data_type: str) -> Column:
    """Null, or NaN: text that reads as NaN, or a floating value that is NaN."""
    c = _col(c)
    if data_type == "string":
        return c.isNull() | F.coalesce(reads_as_nan(c), F.lit(False))
    if data_type in ("double", "float"):
        return c.isNull() | F.isnan(c)
    return c.isNull()
