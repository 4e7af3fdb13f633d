"""Fast token ids for whole documents with a byte-level BPE from the tokenizers library.

Byte-level BPE never merges across the start of a space-led word, so a text can be cut
before every single space that a visible character follows and each piece encoded on its
own.  Running text repeats most of its words, so pieces are encoded once per task and
looked up afterwards.  Texts where such a cut could change the result (runs of spaces,
a space before other white space, spelled-out special tokens) are encoded whole.
"""

from __future__ import annotations

import os
import sys
from types import ModuleType

import numpy as np
from tokenizers import Tokenizer

ID_BYTES = 4


def read_definition(path: str | None = None) -> str:
    """The JSON text of a tokenizer file; by default ``byte_bpe_50k.json`` in the folder
    that the environment variable ``TOKENIZER_DIR`` names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


class TextEncoder:
    """Turns texts into little-endian unsigned 32-bit token ids, as bytes.

    With ``plain_specials``, the strings of special tokens are ordinary text.
    """

    def __init__(self, definition: str, max_words: int = 1_000_000, plain_specials: bool = False):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = plain_specials
        self._max_words = max_words
        self._words: dict[str, bytes | None] = {}
        self._ends: dict[str, bytes] = {}
        self._special = [] if plain_specials else [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        vocabulary = self._tokenizer.get_vocab()
        self._space_led = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self._space_led[[i for token, i in vocabulary.items() if token.startswith("Ġ")]] = True

    def _whole(self, text: str) -> bytes:
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def _learn(self, words: set[str]) -> None:
        """Encode new words together and cut the ids before each space-led token.

        Commas and full stops behind a letter or digit are always tokens of their own, so
        a word is encoded without them and shared by all its punctuated forms.
        """
        special = {w for s in self._special for w in words if s in w}
        unsafe = {w for w in words if not w or w[0].isspace()} | special
        bare = {w: w.rstrip(",.") for w in words - unsafe}
        bare = {w: b if b[-1:].isalnum() else w for w, b in bare.items()}
        new = sorted(set(bare.values()).difference(self._words))
        parts = [new[at : at + 100] for at in range(0, len(new), 100)]
        encoded = self._tokenizer.encode_batch_fast([" " + " ".join(p) for p in parts], add_special_tokens=False)
        for part, encoding in zip(parts, encoded):
            ids = np.array(encoding.ids, dtype="<u4")
            cuts = [*(np.flatnonzero(self._space_led[ids]) * ID_BYTES).tolist(), len(ids) * ID_BYTES]
            data = ids.tobytes()
            if len(cuts) == len(part) + 1:
                self._words.update(zip(part, [data[a:b] for a, b in zip(cuts, cuts[1:])]))
            else:
                self._words.update((w, self._whole(" " + w)) for w in part)
        for word, b in bare.items():
            if word is not b:
                end = word[len(b) :]
                if end not in self._ends:
                    self._ends[end] = self._whole(end)
                self._words[word] = self._words[b] + self._ends[end]
        self._words.update(dict.fromkeys(unsafe))

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text; null and empty texts have none."""
        if len(self._words) > self._max_words:
            self._words.clear()
        cut = [text.split(" ") if text else [""] for text in texts]
        new = set().union(*(words[1:] for words in cut)).difference(self._words)
        self._learn(new)
        out = []
        for text, (first, *words) in zip(texts, cut):
            found = list(map(self._words.__getitem__, words))
            if None in found or any(s in first for s in self._special):
                out.append(self._whole(text))
            else:
                out.append((self._whole(first) if first else b"") + b"".join(found))
        return out


def task_encoder(definition: str, max_words: int = 1_000_000) -> TextEncoder:
    """The Python worker's encoder, kept with the words it has learned for later tasks.

    ``max_words`` bounds its memory; a million words take about 300 MB.

    Functions reach the workers by value, so their modules' globals last for one task
    only; a module of the worker's own holds what should last longer.
    """
    kept = sys.modules.setdefault("weft_task_encoders", ModuleType("weft_task_encoders")).__dict__
    if definition not in kept:
        kept[definition] = TextEncoder(definition, max_words)
    return kept[definition]
