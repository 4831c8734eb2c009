"""Transliterate names to unaccented Latin letters so they can be compared across accents and scripts."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    lit,
    lower,
    regexp_replace,
    rlike,
    split,
    str_to_map,
    transform,
    when,
)

# Common English transliteration of the Russian alphabet.
_CYRILLIC_TO_LATIN = (
    "а:a б:b в:v г:g д:d е:e ё:e ж:zh з:z и:i й:j к:k л:l м:m н:n о:o п:p р:r с:s т:t у:u ф:f х:h ц:ts ч:ch ш:sh "
    "щ:shch ъ: ы:y ь: э:e ю:yu я:ya"
)
# Latin letters with no Unicode decomposition into a base letter and a diacritic.
_NON_DECOMPOSABLE_LATIN = "ß:ss æ:ae ð:d ø:o þ:th đ:d ł:l œ:oe"
# Overrides for kana whose Hepburn romanization differs from their Unicode name.
_HEPBURN = {
    "si": "shi",
    "zi": "ji",
    "ti": "chi",
    "di": "ji",
    "tu": "tsu",
    "du": "zu",
    "hu": "fu",
}
_LONG_VOWEL_MARK = "ー"

# Small kana modify an adjacent syllable. They are first mapped to one of two placeholders, which these rules resolve.
_DOUBLING, _GLIDE = "\x01", "\x02"
_SMALL_KANA_RULES = (
    (f"(sh|ch|j)i{_GLIDE}y", "$1"),
    (f"(?<![a-z&&[^aiueo]])u{_GLIDE}", "w"),
    (f"[aiueo]?{_GLIDE}", ""),
    (f"{_DOUBLING}ch", "tch"),
    (f"{_DOUBLING}([a-z&&[^aiueo]]?)", "$1$1"),
)

_ACCENTED_LATIN_CODE_POINTS = (*range(0x00C0, 0x0250), *range(0x1E00, 0x1F00))
_KANA_CODE_POINTS = (*range(0x3041, 0x3097), *range(0x30A1, 0x30FB))


def is_latin(text: Column | str) -> Column:
    """Check whether the text contains at least one Latin letter."""
    return rlike(text, lit(r"\p{IsLatin}"))


def romanize(text: Column | str) -> Column:
    """Lowercase the text, strip accents and transliterate Cyrillic and kana. Other scripts are not transliterated."""
    char_map = str_to_map(lit(_build_transliteration_table()), lit(" "), lit(":"))
    lowercased = lower(text)
    mapped_chars = transform(
        split(lowercased, ""), lambda char: coalesce(char_map[char], char)
    )
    romanized = regexp_replace(
        array_join(mapped_chars, ""), r"\p{InCombiningDiacriticalMarks}", ""
    )
    for pattern, replacement in _SMALL_KANA_RULES:
        romanized = regexp_replace(romanized, pattern, replacement)
    return when(lowercased.rlike(r"\P{ASCII}"), romanized).otherwise(lowercased)


def _build_transliteration_table() -> str:
    accented = [
        chr(code)
        for code in _ACCENTED_LATIN_CODE_POINTS
        if chr(code).islower() and unicodedata.decomposition(chr(code))
    ]
    latin_entries = [
        f"{letter}:{unicodedata.normalize('NFKD', letter)}" for letter in accented
    ]
    kana_entries = [
        f"{chr(code)}:{_romanize_kana(chr(code))}" for code in _KANA_CODE_POINTS
    ]
    return " ".join(
        [
            _CYRILLIC_TO_LATIN,
            _NON_DECOMPOSABLE_LATIN,
            *latin_entries,
            *kana_entries,
            f"{_LONG_VOWEL_MARK}:",
        ]
    )


def _romanize_kana(kana: str) -> str:
    *qualifiers, syllable = unicodedata.name(kana).lower().split()
    if "small" not in qualifiers or syllable in ("ka", "ke"):
        return _HEPBURN.get(syllable, syllable)
    return _DOUBLING if syllable == "tu" else _GLIDE + syllable
