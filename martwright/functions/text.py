"""Text normalization for place names."""

from __future__ import annotations

import unicodedata
from functools import cache
from string import ascii_lowercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from martwright.functions.columns import ColumnOrName

# No character beyond the Letterlike Symbols block decomposes to a Latin letter.
_LATIN_CODE_POINTS = range(0x80, 0x2150)


def title_case(text: ColumnOrName) -> Column:
    """Capitalise each sequence of letters: "mogi-guacu d'oeste" becomes "Mogi-Guacu D'Oeste".

    The text is tokenized first because ``initcap`` only treats spaces as word boundaries.
    """
    tokens = F.regexp_extract_all(text, F.lit(r"\p{L}+|\P{L}+"), 0)
    return F.array_join(F.transform(tokens, lambda token: F.initcap(token)), "")


def place_key(state_name: ColumnOrName, city: ColumnOrName) -> Column:
    """Return the gazetteer lookup key for a city, or null if either input is null."""
    return F.concat(state_name, F.lit(","), city)


def spelling_key(text: ColumnOrName) -> Column:
    """Normalize case, accents and punctuation in a name: "São  João-del-Rei" becomes "sao joao del rei"."""
    accent_map = _build_accent_map()
    unaccented = F.regexp_replace(
        F.translate(F.lower(text), "".join(accent_map), "".join(accent_map.values())),
        r"\p{M}+",
        "",
    )
    return F.trim(F.regexp_replace(unaccented, "[^a-z0-9]+", " "))


@cache
def _build_accent_map() -> dict[str, str]:
    """Map each accented letter to its a-z base letter using NFD, since Spark has no Unicode normalization."""
    base_chars = {
        chr(code): unicodedata.normalize("NFD", chr(code))[0]
        for code in _LATIN_CODE_POINTS
    }
    return {
        letter: base for letter, base in base_chars.items() if base in ascii_lowercase
    }
