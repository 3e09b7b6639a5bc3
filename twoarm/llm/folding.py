"""Normalize obfuscated words: case, homoglyphs, leetspeak and invisible characters."""

import re
import unicodedata

# Cyrillic and Greek homoglyphs, keyed by the Latin letter they resemble.
HOMOGLYPHS = {
    "a": "аАαΑ",
    "b": "вВβΒ",
    "c": "сСϲ",
    "d": "ԁ",
    "e": "еЕεΕ",
    "h": "һнНΗ",
    "i": "іІιΙı",
    "j": "јЈ",
    "k": "кКκΚ",
    "l": "ӏ",
    "m": "мМΜ",
    "n": "ηΝ",
    "o": "оОοΟ",
    "p": "рРρΡ",
    "q": "ԛ",
    "s": "ѕЅ",
    "t": "тТτΤ",
    "u": "υ",
    "v": "ν",
    "w": "ԝω",
    "x": "хХχΧ",
    "y": "уУΥ",
    "z": "Ζ",
}
# Leetspeak digits and symbols, mapped to the letters they replace.
SUBSTITUTES = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "i",
}
SUBSTITUTE_SYMBOLS = "".join(char for char in SUBSTITUTES if not char.isdigit())

_HOMOGLYPH_TO_LATIN = {
    glyph: latin for latin, glyphs in HOMOGLYPHS.items() for glyph in glyphs
}
_SUBSTITUTE_TABLE = str.maketrans(SUBSTITUTES)
_SUBSTITUTE_RUN = re.compile(f"[{re.escape(''.join(SUBSTITUTES))}]+")


class _LazyFoldingTable(dict):
    """A ``str.translate`` table that folds and caches each character on first lookup."""

    def __missing__(self, code_point: int) -> str:
        character = chr(code_point)
        category = unicodedata.category(character)
        if category == "Cf" or unicodedata.name(character, "").startswith("COMBINING"):
            folded = ""
        elif category[0] in "LMN" or character in SUBSTITUTES:
            folded = _HOMOGLYPH_TO_LATIN.get(character) or character.lower()
        else:
            folded = " "
        self[code_point] = folded
        return folded


_FOLDING_TABLE = _LazyFoldingTable()


def normalize_words(text: str) -> list[str]:
    """Split text into words of lowercase letters, digits and substitute symbols, keeping accents."""
    return unicodedata.normalize("NFKC", text).translate(_FOLDING_TABLE).split()


def to_skeleton(line: str) -> str:
    """Replace each substitute in a normalized line with its letter.

    Also maps ``l`` to ``i``, because ``1`` can represent either.
    """
    for char, letter in (*SUBSTITUTES.items(), ("l", "i")):
        line = line.replace(char, letter)
    return line


def split_on_substitutes(line: str) -> str:
    """Replace the substitutes in a normalized line with word separators."""
    separated, num_replacements = _SUBSTITUTE_RUN.subn(" ", line)
    return " ".join(separated.split()) if num_replacements else line


def deobfuscate_words(text: str) -> list[str]:
    """Return the most likely plain spelling of each word.

    Numbers are preserved, and trailing symbols are stripped as punctuation.
    """
    words = (
        word if word.isalpha() else _replace_substitutes(word)
        for word in normalize_words(text)
    )
    return list(filter(None, words))


def _replace_substitutes(word: str) -> str:
    word = word.rstrip(SUBSTITUTE_SYMBOLS)
    return word.translate(_SUBSTITUTE_TABLE) if any(map(str.isalpha, word)) else word
