"""Normalize common text obfuscations: mixed case, homoglyphs, leetspeak and stray combining marks.

Accented letters are preserved, since in many languages they distinguish a harmless word from an
offensive one.
"""

import unicodedata

import numpy as np

from starloom.llm.words import changes

# Maps lowercase Cyrillic and Greek letters, and Latin variants, to the Latin letter they resemble.
HOMOGLYPHS = {
    **dict(zip("авекмнорстухѕіјһԁԛԝ", "abekmhopctyxsijhdqw")),
    **dict(zip("αβεηικμνορτυχω", "abenikmvoptuxw")),
    **dict(zip("ıłøđħɡ", "ilodhg")),
}
# Digits and symbols used in place of letters.
LEET_SUBSTITUTIONS = dict(zip("0134578@$!|", "oieastbasii"))
# 1 and | can mean either l or i, so both letters are normalized to i.
MERGED_LETTERS = {"l": "i"}

_SPACE, _DROPPED = ord(" "), 0
_TABLE_SIZE = 0x10000


class TextNormalizer:
    """Converts a text to normalized words, with a single space before, between and after them."""

    def __init__(self):
        self._letters = np.array(
            [_fold(chr(code)) for code in range(_TABLE_SIZE)], np.uint32
        )
        self._substitutes = np.zeros(128, np.uint32)
        self._substitutes[list(map(ord, LEET_SUBSTITUTIONS))] = list(
            map(ord, LEET_SUBSTITUTIONS.values())
        )

    def __call__(self, texts: list[str | None]) -> list[str]:
        padded_texts = [
            f" {unicodedata.normalize('NFKC', text or '')} " for text in texts
        ]
        ends = np.cumsum([len(text) for text in padded_texts], dtype=np.int64)
        codes = np.frombuffer("".join(padded_texts).encode("utf-32-le"), np.uint32)
        codes = np.where(
            codes < _TABLE_SIZE, self._letters.take(codes, mode="clip"), codes
        )
        codes, ends = _drop_code_points(codes, ends, codes == _DROPPED)
        self._substitute(codes)

        is_extra_space = (codes == _SPACE) & ~changes(codes)
        is_extra_space[ends[:-1]] = False
        codes, ends = _drop_code_points(codes, ends, is_extra_space)
        normalized = codes.tobytes().decode("utf-32-le")
        return [normalized[start:end] for start, end in zip([0, *ends], ends)]

    def _substitute(self, codes: np.ndarray) -> None:
        """Decode runs of leetspeak next to a letter, in place, and replace other runs with spaces.

        ``!`` is decoded only if its run is followed by a letter.
        """
        positions = np.flatnonzero(self._substitutes.take(codes, mode="clip"))
        is_run_start = changes(positions - np.arange(len(positions)))
        run_ids = np.cumsum(is_run_start) - 1
        after_letter = (codes[positions[is_run_start] - 1] != _SPACE)[run_ids]
        before_letter = (codes[positions[np.roll(is_run_start, -1)] + 1] != _SPACE)[
            run_ids
        ]
        should_decode = before_letter | (after_letter & (codes[positions] != ord("!")))
        codes[positions] = np.where(
            should_decode, self._substitutes[codes[positions]], _SPACE
        )


def _fold(character: str) -> int:
    category = unicodedata.category(character)
    if category in ("Mn", "Me", "Cf"):
        return _DROPPED
    if category[0] not in "LMN" and character not in LEET_SUBSTITUTIONS:
        return _SPACE
    letter = character.lower()[0]
    letter = HOMOGLYPHS.get(letter, letter)
    return ord(MERGED_LETTERS.get(letter, letter))


def _drop_code_points(
    codes: np.ndarray, ends: np.ndarray, drop_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return codes[~drop_mask], ends - np.flatnonzero(drop_mask).searchsorted(ends)
