"""Column functions for normalising whitespace, letter case, control characters and mis-decoded text."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    encode,
    get,
    initcap,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    regexp_replace,
    translate,
    try_validate_utf8,
    when,
)

from tidyward.functions.names import ColumnLike, as_column, built_once

# Unicode whitespace, as a regex and as literal characters.
SPACE = r"\p{IsWhite_Space}"
SPACE_CHARACTERS = "\t\n\v\f\r\x85" + "".join(
    character
    for character in map(chr, range(0x3001))
    if unicodedata.category(character).startswith("Z")
)

# Control characters other than tab, line feed and carriage return, as a regex and as literal characters.
CONTROL = r"[\p{Cc}&&[^\t\n\r]]"
CONTROL_CHARACTERS = "".join(
    chr(code)
    for code in (*range(0x20), *range(0x7F, 0xA0))
    if chr(code) not in "\t\n\r"
)

# Matches trimmed text in which every run of letters starts the string or follows a space, such as "Arritmia, grado 2".
# The range !-@ covers the ASCII digits and most punctuation.
_INITCAP_SAFE_PATTERN = r"^(?! )(?:\p{L}*+[!-@]*+ (?!\z))*+\p{L}*+[!-@]*+\z"

_LOWERCASE_NON_LETTER = r"[\p{IsLowercase}&&\P{L}]"

# Maps accented Latin letters to their base letters.
_UNACCENTED_LETTERS = {
    letter: unicodedata.normalize("NFD", letter)[0]
    for letter in map(chr, range(0xC0, 0x180))
    if not unicodedata.is_normalized("NFD", letter)
}


def first_match(text: ColumnLike, pattern: str, group: int = 1) -> Column:
    """Extract a capture group from the first match. Return null, not an empty string, if nothing matches."""
    return get(regexp_extract_all(as_column(text), lit(pattern), group), 0)


@built_once
def strip(text: ColumnLike) -> Column:
    """Remove leading and trailing Unicode whitespace, including the tabs and no-break spaces that ``trim`` leaves."""
    return btrim(as_column(text), lit(SPACE_CHARACTERS))


@built_once
def is_blank(text: ColumnLike) -> Column:
    """Return whether the text is empty or whitespace-only, or null for null input."""
    starts_with_visible_ascii = as_column(text).between("!", "~")
    return ~starts_with_visible_ascii & as_column(text).rlike(rf"^{SPACE}*+\z")


@built_once
def is_missing(text: ColumnLike) -> Column:
    """Return whether the text is null or blank."""
    return coalesce(is_blank(text), lit(True))


@built_once
def empty_to_null(text: ColumnLike) -> Column:
    """Convert empty strings to null. Whitespace-only strings are unchanged."""
    return nullif(as_column(text), lit(""))


@built_once
def without_controls(text: ColumnLike) -> Column:
    """Remove control characters, keeping tabs and line breaks."""
    text = as_column(text)
    return when(text.rlike(r"^\P{Cc}*\z"), text).otherwise(
        translate(text, CONTROL_CHARACTERS, "")
    )


def _title_case(text: Column) -> Column:
    """Title-case every run of letters, using temporary markers to control ``initcap``.

    ``initcap`` uppercases the character after a space and lowercases the rest, so each run of letters is prefixed with
    a space. Roman numerals and circled letters are not Unicode letters and must keep their case, so uppercase ones are
    prefixed with a space and lowercase ones with a dot.
    """
    spaced = regexp_replace(text, r"\p{L}+|\p{IsUppercase}", " $0")
    marked = regexp_replace(spaced, _LOWERCASE_NON_LETTER, ".$0")
    return regexp_replace(
        initcap(marked),
        rf" (?=[\p{{L}}\p{{IsUppercase}}])|\.(?={_LOWERCASE_NON_LETTER})",
        "",
    )


def _initcap_with_fallback(text: Column, fallback: Column) -> Column:
    return when(text.rlike(_INITCAP_SAFE_PATTERN), initcap(text)).otherwise(fallback)


@built_once
def label(text: ColumnLike) -> Column:
    """Strip the text and capitalise every run of letters: ``" o'HIGGINS 2b"`` becomes ``"O'Higgins 2B"``."""
    return _initcap_with_fallback(as_column(text), _title_case(strip(text)))


@built_once
def clean_label(text: ColumnLike) -> Column:
    """Normalise a label: strip and title-case it, then remove control characters."""
    return _initcap_with_fallback(
        as_column(text), regexp_replace(_title_case(strip(text)), CONTROL, "")
    )


def _redecode_as_utf8(text: Column) -> Column:
    original_bytes = when(text.rlike(r"^[\x00-\xff]*+\z"), encode(text, "ISO-8859-1"))
    return try_validate_utf8(original_bytes.cast("string"))


def repair_encoding(text: ColumnLike) -> Column:
    """Repair UTF-8 decoded as Latin-1 (mojibake): ``"Velqu\u00c3\u00a9n"`` becomes ``"Velqu\u00e9n"``.

    Surrounding whitespace is stripped if it prevents the repair. Other text is unchanged.
    """
    return coalesce(
        _redecode_as_utf8(as_column(text)),
        _redecode_as_utf8(strip(text)),
        as_column(text),
    )


def fingerprint(text: ColumnLike) -> Column:
    """Build a matching key that ignores case, accents, whitespace, control characters and mojibake."""
    normalized = regexp_replace(
        lower(repair_encoding(text)), rf"[\p{{M}}\p{{Cc}}{SPACE}]", ""
    )
    return translate(
        normalized, "".join(_UNACCENTED_LETTERS), "".join(_UNACCENTED_LETTERS.values())
    )
