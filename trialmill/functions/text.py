"""String helpers for line splitting, whitespace and case conversion."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    initcap,
    lit,
    regexp_replace,
    split,
    substr,
    when,
)

# Unicode has no whitespace characters above U+3000.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

_CASED_LETTER = r"[\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}]"


def strip(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace; ``trim`` only removes ASCII spaces."""
    return btrim(text, lit(WHITE_SPACE))


def has_content(text: Column) -> Column:
    """Return whether the text contains a non-whitespace character."""
    return strip(text) != ""


def split_lines(text: Column) -> Column:
    """Split text on LF, CRLF or CR line endings."""
    return when(text.contains("\r"), split(text, "\r\n?|\n")).otherwise(
        split(text, "\n")
    )


def split_non_blank_lines(text: Column) -> Column:
    """Split text into lines and drop the blank ones."""
    return F.filter(split_lines(text), has_content)


def strip_byte_order_mark(text: Column) -> Column:
    """Remove the leading byte order mark (BOM) that some editors add to files."""
    return when(text.startswith(BYTE_ORDER_MARK), substr(text, lit(2))).otherwise(text)


def title_case(text: Column) -> Column:
    """Capitalise every run of cased letters: ``not_graded`` becomes ``Not_Graded``.

    ``initcap`` only treats spaces as word boundaries, so a temporary space is inserted before each run.
    """
    spaced = regexp_replace(text, f"{_CASED_LETTER}+", " $0")
    return regexp_replace(initcap(spaced), f" (?={_CASED_LETTER})", "")
