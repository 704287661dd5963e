"""Normalize common text obfuscations: case, accents, homoglyphs and leetspeak."""

import re
import unicodedata

# Maps each Latin letter to its Cyrillic, Greek and other homoglyphs.
HOMOGLYPHS = {
    "a": "аαɑ",
    "b": "вβь",
    "c": "сϲ",
    "d": "ԁđ",
    "e": "еεє",
    "g": "ɡ",
    "h": "нһΗ",
    "i": "іιı",
    "j": "ј",
    "k": "кκ",
    "l": "ӏł",
    "m": "мΜ",
    "n": "пηΝ",
    "o": "оοσø",
    "p": "рρ",
    "q": "ԛ",
    "r": "г",
    "s": "ѕ",
    "t": "тτ",
    "u": "υμ",
    "v": "νѵ",
    "w": "ԝω",
    "x": "хχ",
    "y": "уγΥ",
    "z": "Ζ",
}

# Maps leetspeak digits and symbols to letters. "1" can also stand for "l"; see
# ``spelling_variants``.
SUBSTITUTES = str.maketrans("01345789@$!", "oieastbgasi")

_LATIN = {glyph: letter for letter, glyphs in HOMOGLYPHS.items() for glyph in glyphs}
_SUBSTITUTED = re.compile(r"[0-9@$!]+")


class _FoldTable(dict):
    """A ``str.translate`` table that lazily computes and caches each character's mapping."""

    def __missing__(self, code_point: int) -> str:
        self[code_point] = _LATIN.get(chr(code_point)) or "".join(
            map(_fold_character, unicodedata.normalize("NFKD", chr(code_point)))
        )
        return self[code_point]


_FOLD_TABLE = _FoldTable()


def fold(text: str) -> str:
    """Normalize text to plain lowercase words, with a single space before and after each."""
    normalized = _SUBSTITUTED.sub(_decode_leetspeak, f" {text.translate(_FOLD_TABLE)} ")
    return " ".join(["", *normalized.split(), ""])


def spelling_variants(folded: str) -> set[str]:
    """Return a term and its folded forms when one or every "l" is written as "1"."""
    positions = (match.start() for match in re.finditer("l", folded))
    single_substitutions = (f"{folded[:pos]}i{folded[pos + 1 :]}" for pos in positions)
    return {folded, folded.replace("l", "i"), *single_substitutions}


def _fold_character(character: str) -> str:
    category = unicodedata.category(character)
    if category in ("Mn", "Cf"):
        return ""
    if category[0] not in "LMN" and character not in "@$!":
        return " "
    lower = character.casefold()
    return _LATIN.get(character) or _LATIN.get(lower, lower)


def _decode_leetspeak(match: re.Match[str]) -> str:
    """Decode leetspeak, keeping standalone numbers and dropping punctuation at word boundaries."""
    chars = match[0]
    ends_word = match.string[match.end()] == " "
    starts_word = match.string[match.start() - 1] == " "
    if starts_word and ends_word:
        return chars.strip("@$!")
    if starts_word:
        chars = chars.lstrip("@!")
    if ends_word:
        chars = chars.rstrip("@!$" if "$$$" in chars else "@!")
    return chars.translate(SUBSTITUTES)
