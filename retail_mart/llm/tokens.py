"""Token ids of texts by a public tokenizer whose words never join across white space."""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

WORDS_HELD = 300_000


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


# Words of ASCII and accented Latin letters skip the tokenizer's normaliser and splitter, which take most of its time:
# in lower case they are in normal form, and this pattern splits them as the tokenizer's own does. A line feed ends a word.
PLAIN = re.compile("[!-~À-ÖØ-öø-ÿ]+")
PARTS = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|\n|[^a-z0-9ß-öø-ÿ\n]+")


class WordTokenizer:
    """Token ids of whole texts, packed as numbers of an ``array`` type.

    Each distinct word of a stretch of texts is looked up once, and the parts of new words are given to the tokenizer only
    if they are new too.
    """

    def __init__(self, path: str, form: str, plain: bool, words_held: int = WORDS_HELD):
        """``plain``: the strings of special tokens, where a text has them, are ordinary text.

        ``words_held`` bounds memory: about so many words, and twice as many word parts, are remembered, and texts of so many
        short words are looked up together. A longer text is looked up alone.
        """
        self.words_held, self.parts_held, self.bytes_held = words_held, 2 * words_held, 28 * words_held
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = plain
        self.model = self.tokenizer.model
        self.form = form
        split = self.tokenizer.pre_tokenizer.pre_tokenize_str
        letters = [c for c in map(chr, range(0x21, 0x100)) if PLAIN.fullmatch(c)]
        self.bytes_of = {ord(c): "".join(part for part, _ in split(c)) for c in letters}
        self.between = b"\xff" * array(form).itemsize  # stands between words; no id has it, whole or across two ids
        self.words: dict[bytes, bytes] = {}
        self.parts = {"\n": self.between}

    def encode(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text (binary, null for empty)."""
        sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
        found, at = [], 0
        while at < len(texts):
            end = max(at + 1, int(np.searchsorted(sizes, (sizes[at - 1] if at else 0) + self.bytes_held, side="right")))
            found += self._look_up(texts.slice(at, end - at))
            at = end
        return found

    def _look_up(self, texts: pa.Array) -> list[bytes]:
        split = pc.ascii_split_whitespace(pc.fill_null(texts, b"").view(pa.string()))
        numbered = split.flatten().dictionary_encode()
        words = numbered.dictionary.view(pa.binary()).to_pylist()
        if len(self.words) > self.words_held:
            self.words = {w: self.words[w] for w in words if w in self.words}
        new = [w for w in words if w not in self.words]
        self.words.update(zip(new, self._ids(new)))
        ids = pa.array(map(self.words.__getitem__, words), pa.binary()).take(numbered.indices)
        # The ids of a text's words lie next to each other.
        ends = np.frombuffer(ids.buffers()[1], dtype=np.int32)[ids.offset:ids.offset + len(ids) + 1]
        cuts = ends[split.offsets.to_numpy() - split.offsets[0].as_py()].tolist()
        data = memoryview(ids.buffers()[2] or b"")
        return [bytes(data[a:b]) for a, b in zip(cuts, cuts[1:])]

    def _ids(self, words: list[bytes]) -> list[bytes]:
        """Ids of each word, as the tokenizer gives them."""
        texts = b"\n".join(words).decode("utf-8", "replace").split("\n") if words else []
        plain = [(text.isascii() and text.isprintable() or PLAIN.fullmatch(text) is not None) and "<|" not in text for text in texts]
        parts = PARTS.findall("\n".join([*compress(texts, plain), ""]).lower())
        if len(self.parts) > self.parts_held:
            self.parts = {"\n": self.between}
        for part in set(parts).difference(self.parts):
            self.parts[part] = array(self.form, [token.id for token in self.model.tokenize(part.translate(self.bytes_of))]).tobytes()
        of_plain = iter(b"".join(map(self.parts.__getitem__, parts)).split(self.between))
        return [next(of_plain) if simple else array(self.form, self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
                for text, simple in zip(texts, plain)]


@lru_cache(maxsize=2)
def word_tokenizer(path: str, form: str, plain: bool, words_held: int = WORDS_HELD) -> WordTokenizer:
    """One per Python worker and use, so that the words it knows serve later tasks too."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return WordTokenizer(path, form, plain, words_held)
