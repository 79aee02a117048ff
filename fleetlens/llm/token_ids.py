"""Encode texts with a tokenizer file, a slice at a time, inside Spark tasks."""

from __future__ import annotations

import json
import os
import re
import string
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

# Words whose ids a Python worker remembers before it starts anew.
REMEMBERED_WORDS = 1_600_000
SLICE_CHARS = 2_000_000
LETTERS = string.ascii_letters + "".join(c for c in map(chr, range(0xC0, 0x100)) if c.isalpha())


def tokenizer_json(name: str, folder: str | None = None) -> str:
    """The content of a tokenizer file, by default from ``$TOKENIZER_DIR``.

    Tasks receive the content, so executors need no copy of the file.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def _has_wide_gap(text: str) -> bool:
    """Whether white space touches white space or an end of the text."""
    if text[0].isspace() or text[-1].isspace():
        return True
    if text.isascii() and not any(c in text for c in "\t\r\x0b\x0c\x1c\x1d\x1e\x1f"):
        return "  " in text or " \n" in text or "\n " in text or "\n\n" in text
    return re.search(r"\s\s", text) is not None


class TextEncoder:
    """Turns texts into ids, exactly as the tokenizer does on the whole text.

    Tokenizers are slow and words repeat, so ids are remembered by word. That
    is exact where the tokenizer itself never joins characters across white
    space. Two kinds do so: those that drop white space, and byte-level ones
    that attach a single space to the word after it. Other texts, those that
    spell out a special token, and other tokenizers are encoded whole.
    """

    def __init__(self, content: str):
        self.tokenizer = Tokenizer.from_str(content)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.code = "H" if self.dtype.itemsize == 2 else "I"
        self.words: dict[str, bytes] = {"": b""}
        self.endings: dict[str, bytes] = {"": b""}
        self.specials = [t.content.lower() for t in self.tokenizer.get_added_tokens_decoder().values()]
        spec = json.loads(content)
        split = spec.get("pre_tokenizer") or {}
        steps = split.get("pretokenizers", [split])
        self.drops_space = steps[0].get("type") == "Split" and steps[0].get("behavior") == "Removed"
        self.leads_with_space = split.get("type") == "ByteLevel" and split.get("use_regex") and not split.get("add_prefix_space")
        # What the vocabulary calls each letter: plain words can go to the model
        # directly, which takes half the time of the whole tokenizer.
        self.all_letters = re.compile(f"[{LETTERS}]+").fullmatch
        self.spelling = {ord(c): self._spelled(c) for c in LETTERS} if self.drops_space or self.leads_with_space else {}
        self.prefix = self._spelled(" ") if self.leads_with_space else ""

    def _spelled(self, char: str) -> str:
        normal = self.tokenizer.normalizer.normalize_str(char) if self.tokenizer.normalizer else char
        return "".join(part for part, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(normal))

    def _encode_all(self, texts: list[str]) -> list[bytes]:
        return [array(self.code, e.ids).tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _parts(self, text: str) -> tuple[list[str], int] | None:
        """The text's words, and how many leading ids to drop, or None."""
        folded = text.lower()
        if any(special in folded for special in self.specials):
            return None
        if self.drops_space:
            return text.replace("\n", " ").split(" "), 0
        if self.leads_with_space and text and not _has_wide_gap(text):
            # A line feed before the first word keeps it apart from words that
            # follow a space; its own id is dropped again.
            return ("\n" + text).replace("\n", " \n").split(" ")[1:], 1
        return None

    def _learn(self, words: list[str]) -> None:
        """Remember the ids of new words.

        Both kinds of tokenizer part closing marks from a letter or digit, so
        "tea," takes the ids of "tea" and those of the comma.
        """
        stems = {}
        for word in words:
            stem = word.rstrip(string.punctuation)
            stems[word] = stem if "0" <= stem[-1:] <= "\u00ff" and stem[-1].isalnum() else word
        new, model = [], self.tokenizer.model.tokenize
        for stem in set(stems.values()):
            if stem not in self.words:
                if self.all_letters(stem):
                    ids = [t.id for t in model(self.prefix + stem.translate(self.spelling))]
                    self.words[stem] = array(self.code, ids).tobytes()
                else:
                    new.append(stem)
        spaced = new if self.drops_space else [w if w[0] == "\n" else " " + w for w in new]
        self.words.update(zip(new, self._encode_all(spaced), strict=True))
        endings = [end for end in {word[len(stem) :] for word, stem in stems.items()} if end not in self.endings]
        self.endings.update(zip(endings, self._encode_all(endings), strict=True))
        self.words.update((word, self.words[stem] + self.endings[word[len(stem) :]]) for word, stem in stems.items())

    def encode(self, texts: list[str]) -> list[bytes]:
        """Little-endian ids of each text, in the width of ``dtype``."""
        if len(self.words) + len(self.endings) > REMEMBERED_WORDS:
            self.words, self.endings = {"": b""}, {"": b""}
        parts = [self._parts(text) for text in texts]
        found = set().union(*(p[0] for p in parts if p))
        self._learn([word for word in found if word not in self.words])
        ids, encoded = self.words.__getitem__, []
        for text, part in zip(texts, parts, strict=True):
            if part is None:
                encoded += self._encode_all([text])
            else:
                encoded.append(b"".join(map(ids, part[0]))[part[1] * self.dtype.itemsize :])
        return encoded


@lru_cache(maxsize=1)
def text_encoder(content: str) -> TextEncoder:
    """The encoder of this Python worker; it outlives a task."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return TextEncoder(content)


def slices(texts: list[str | None]) -> Iterator[tuple[int, list[str]]]:
    """Split a batch into runs of about SLICE_CHARS characters; null is empty."""
    start, chars = 0, 0
    for end, text in enumerate(texts, 1):
        chars += len(text or "")
        if chars >= SLICE_CHARS or end == len(texts):
            yield start, [t or "" for t in texts[start:end]]
            start, chars = end, 0
