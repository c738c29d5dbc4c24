"""Token ids of whole texts with a public tokenizer file, as packed little-endian unsigned 32-bit integers.

Texts are cut between a non-blank and a blank character, where no token of a
word-splitting tokenizer can reach across, and each distinct piece is encoded
once, plain words by the tokenizer's model alone.  The ids are those of encoding the whole text.
"""

from __future__ import annotations

import os
import re
from array import array
from itertools import product

import numpy as np

from fleetscope.llm.common import Remembered, kept_for_step

# Blanks as Unicode's White_Space property has them; Python's \s also counts the separators 1C to 1F.
_BLANK, _OTHER = "[^\\S\x1c-\x1f]", "[\\S\x1c-\x1f]"
# A run of Latin letters before a blank or a plain sign, else all up to the next blank, each with the blanks before it.
PIECE = re.compile(f"{_BLANK}*+[A-Za-zÀ-ÖØ-öø-ÿ]++(?=[.,;:!?|$%&#*]|{_BLANK}|$)|{_BLANK}*{_OTHER}+|{_BLANK}+")
# New pieces are encoded together, divided by a sign that becomes one id of its own.
DIVIDERS = ("\n", " \x01")
# Words of Latin letters only can go straight to the tokenizer's model, in the letters that stand for their bytes there.
LATIN_WORD = re.compile("([ \n]?)([A-Za-zÀ-ÖØ-öø-ÿ]+)")
AS_BYTES = {c: "Ã" + chr(0x143 if c == 0xED else c + 0x62 if c <= 0xE0 else c - 0x40) for c in range(0xC0, 0x100)}
TRIED_WORDS = ("a", "Ab", "aB", "HELLO", "helloWorld", "ABCdefGHi", "été", "Übergrößen", "ÀÈÍñÿ", "don", "xq" * 40)
CACHED_PIECES = 800_000
LONGEST_CACHED = 64
TEXTS_AT_ONCE = 50


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class TextEncoder:
    """Encodes whole texts with a ``tokenizers`` file, to the ids that the library gives as it comes.

    So the string of a special token, such as ``<|endoftext|>``, becomes that
    token; the few texts that hold one are encoded without being cut.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(definition)
        self._special = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._ids = Remembered(self._latin_word, CACHED_PIECES, LONGEST_CACHED)
        self._divider, self._divider_id = None, None
        for divider in DIVIDERS:
            one, ids = self._plain([" a"])[0], self._plain([f" a{divider} a"])[0]
            if len(ids) == 2 * len(one) + 4 and ids.startswith(one) and ids.endswith(one):
                self._divider, self._divider_id = divider, int.from_bytes(ids[len(one) : len(one) + 4], "little")
                break
        self._model = self._tokenizer.model
        self._openings = {before: self._opening(before) for before in ("", " ", "\n")}

    def _word(self, word: str, sign: str, lower: bool) -> bytes:
        """Ids that the tokenizer's model gives a word of Latin letters."""
        word = word.lower() if lower else word
        return array("I", [t.id for t in self._model.tokenize(sign + (word if word.isascii() else word.translate(AS_BYTES)))]).tobytes()

    def _opening(self, before: str) -> tuple[bytes, str, bool] | None:
        """How a word after this blank reaches the model: ids of the blank, a sign in the word for it, and whether letters become small."""
        expected = self._plain([before + word for word in TRIED_WORDS])
        for ids, sign, lower in product(dict.fromkeys([b"", *self._plain([before])]), ("", "Ġ"), (False, True)):
            if [ids + self._word(word, sign, lower) for word in TRIED_WORDS] == expected:
                return ids, sign, lower
        return None

    def _plain(self, pieces: list[str]) -> list[bytes]:
        return [array("I", e.ids).tobytes() for e in self._tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]

    def _latin_word(self, piece: str) -> bytes | None:
        """Ids of a piece that is a plain word; none for others, which are encoded many at once."""
        if (match := LATIN_WORD.fullmatch(piece)) is None:
            return None
        before, word = match.groups()
        opening = self._openings[before]
        return opening[0] + self._word(word, opening[1], opening[2]) if opening else None

    def _encode_others(self, pieces: list[str]) -> dict[str, bytes]:
        sign = (self._divider or "").strip(" ")
        joint = [p for p in pieces if self._divider and p[0] == " " and sign not in p and p.count(" ") == 1 and p != " "]
        alone = pieces if len(joint) < 2 else [p for p in pieces if p[0] != " " or sign in p or p.count(" ") > 1 or p == " "]
        found = dict(zip(alone, self._plain(alone))) if alone else {}
        for i in range(0, len(joint) if len(joint) > 1 else 0, 2_000):
            part = joint[i : i + 2_000]
            text = self._plain([self._divider.join(part)])[0]
            cuts = (np.flatnonzero(np.frombuffer(text, "<u4") == self._divider_id) * 4).tolist()
            ends = [*cuts, len(text)]
            if len(ends) != len(part):
                found.update(zip(part, self._plain(part)))
            else:
                found.update(zip(part, [text[a:b] for a, b in zip([0, *[c + 4 for c in cuts]], ends)]))
        return found

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text, 4 bytes each; none for a null or empty text."""
        out = []
        for i in range(0, len(texts), TEXTS_AT_ONCE):
            out += self._encode_together(texts[i : i + TEXTS_AT_ONCE])
        return out

    def _encode_together(self, texts: list[str | None]) -> list[bytes]:
        whole = {i: self._plain([t])[0] for i, t in enumerate(texts) if t and any(token in t for token in self._special)}
        pieces = [[] if i in whole else PIECE.findall(t or "") for i, t in enumerate(texts)]
        ids = [list(map(self._ids.__getitem__, own)) for own in pieces]
        gaps = [i for i, own in enumerate(ids) if None in own]
        others = self._encode_others(list({p for i in gaps for p, x in zip(pieces[i], ids[i]) if x is None}))
        for i in gaps:
            ids[i] = [others[p] if x is None else x for p, x in zip(pieces[i], ids[i])]
        for piece, own in others.items():
            self._ids.remember(piece, own)
        return [whole[i] if i in whole else b"".join(own) for i, own in enumerate(ids)]


@kept_for_step
def encoder(definition: str) -> TextEncoder:
    """One encoder per worker process, step and tokenizer, so that tasks share what it has learned."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return TextEncoder(definition)


def read_definition(path: str) -> str:
    """The JSON text of a tokenizer file, read where the job is planned and sent to the workers with it."""
    with open(path, encoding="utf-8") as file:
        return file.read()
