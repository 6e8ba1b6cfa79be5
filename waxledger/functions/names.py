"""Join keys for matching different spellings of an artist's name."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_union,
    length,
    lit,
    lower,
    nullif,
    overlay,
    regexp_extract_all,
    regexp_replace,
    sequence,
    sort_array,
    substring,
    transform,
    translate,
    when,
)

# Words that appear inconsistently across spellings of the same name.
_STOP_WORDS = ("the", "and", "band")

# Shorter names that are one edit apart, like Ann and Ian, are usually different names.
MIN_FUZZY_MATCH_LENGTH = 8


def _build_base_letter_map() -> dict[str, str]:
    """Map accented Latin, Greek and Cyrillic letters to their base letters."""
    letters = filter(str.islower, map(chr, range(0xC0, 0x2000)))
    decomposed = {letter: unicodedata.normalize("NFD", letter) for letter in letters}
    return {letter: parts[0] for letter, parts in decomposed.items() if len(parts) > 1}


_BASE_LETTERS = _build_base_letter_map()


def name_match_key(name: Column | str) -> Column:
    """Normalize a name to sorted lowercase words without accents, punctuation or stop words.

    Digits are kept because the catalogue disambiguates identical names with a suffix like ``(2)``.
    Return null if no words remain.
    """
    normalized = translate(
        lower(name), "".join(_BASE_LETTERS), "".join(_BASE_LETTERS.values())
    )
    unaccented = regexp_replace(normalized, r"\p{InCombiningDiacriticalMarks}", "")
    words = regexp_extract_all(unaccented, lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    filtered_words = F.filter(words, lambda word: ~word.isin(*_STOP_WORDS))
    return nullif(array_join(sort_array(filtered_words), " "), lit(""))


def deletion_variants(key: Column, min_length: int = MIN_FUZZY_MATCH_LENGTH) -> Column:
    """Return the key plus, if it has at least ``min_length`` characters, its one-letter deletions.

    Two keys that differ by one letter insertion, deletion, substitution or transposition share a
    variant.
    """

    def delete_letter_at(position: Column) -> Column:
        is_letter = substring(key, position, 1).rlike(r"\p{L}")
        return when(is_letter, overlay(key, lit(""), position, 1))

    deletions = array_compact(
        transform(sequence(lit(1), length(key)), delete_letter_at)
    )
    is_long_enough = length(key) >= min_length
    return array_union(array(key), when(is_long_enough, deletions).otherwise(array()))
