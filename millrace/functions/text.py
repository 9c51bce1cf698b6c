"""Text rules applied when rows are loaded into the warehouse."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Two code points that no text may hold; they stand for a genuine U+FFFD while invalid bytes are replaced.
_KEPT = "\ufdd0\ufdd1"


def rtrim_blanks(c: Column) -> Column:
    """Drop trailing U+0020 blanks only (tabs and newlines stay)."""
    return F.rtrim(c, F.lit(" "))


def replace_invalid_utf8(c: Column, replacement: str = "^") -> Column:
    """Replace each invalid UTF-8 sequence by ``replacement``; valid text is untouched."""
    marked = F.make_valid_utf8(F.replace(c, F.lit("\ufffd"), F.lit(_KEPT)))
    fixed = F.replace(F.replace(marked, F.lit("\ufffd"), F.lit(replacement)), F.lit(_KEPT), F.lit("\ufffd"))
    return F.when(F.is_valid_utf8(c), c).otherwise(fixed)


def truncate_utf8_bytes(c: Column, max_bytes: int) -> Column:
    """Keep at most ``max_bytes`` UTF-8 bytes of valid text, never half a character.

    The cut moves back to where a character begins: the first byte left out must
    not be a continuation byte (80 to BF), of which a character has at most three.
    """
    data = c.cast("binary")
    cut = F.lit(max_bytes - 3)
    for size in (max_bytes - 2, max_bytes - 1, max_bytes):
        splits = F.hex(F.substring(data, size + 1, 1)).rlike("^[89AB]")
        cut = F.when(~splits, F.lit(size)).otherwise(cut)
    return F.when(F.octet_length(c) <= max_bytes, c).otherwise(F.substring(data, F.lit(1), cut).cast("string"))


def load_text(c: Column, max_bytes: int = 256) -> Column:
    """The warehouse's text rule: '^' for invalid UTF-8, byte width, then rtrim."""
    return rtrim_blanks(truncate_utf8_bytes(replace_invalid_utf8(c), max_bytes))


def snake_case(name: str) -> str:
    """Lower-case a name with an underscore before each capital but a leading one."""
    return re.sub(r"(?<=.)([A-Z])", r"_\1", name.lstrip("_")).lower()


def camel_case(snake: str, first_upper: bool = True) -> str:
    """Inverse of :func:`snake_case` for simple names."""
    parts = snake.split("_")
    head = parts[0].capitalize() if first_upper else parts[0]
    return head + "".join(p.capitalize() for p in parts[1:])


def snake_case_columns(df):
    """Rename every top-level column with :func:`snake_case`."""
    return df.toDF(*[snake_case(c) for c in df.columns])
