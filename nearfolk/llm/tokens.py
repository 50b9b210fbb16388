"""Token ids of many texts, equal to those of a BPE tokenizer file but found several times faster."""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from tokenizers import Tokenizer

#: How byte-level tokenizers cut texts unless their file names a pattern.
BYTE_LEVEL = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Words from this length on are left to ``tokenizers``: the time ``tiktoken`` takes grows with their square.
LONG_WORD = 5000


class WordTokenizer:
    """Encodes texts as unsigned 32-bit ids by the vocabulary and merges of a ``tokenizers`` file.

    The file holds a byte-level BPE model, either one that joins a space to the
    word after it or one that folds case, drops white space and marks the ends
    of words.  Both encode each word between two spaces by itself, and natural
    text repeats its words.  The different words of a block of texts are
    therefore merged once, by ``tiktoken``, and their ids put together in the
    order of the texts.  Texts with added tokens, NUL characters or very long
    words are left to ``tokenizers`` itself.
    """

    def __init__(self, path: str):
        # Spark's tasks already use every core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        config = json.loads(self.tokenizer.to_str())
        suffix = config["model"]["end_of_word_suffix"] or ""
        byte = {char: value for value, char in enumerate(_byte_characters())}
        self.apart = [*(token["content"] for token in config["added_tokens"]), "\0"]
        ranks = {}
        for token, rank in config["model"]["vocab"].items():
            if token not in self.apart:
                # A NUL byte marks the end of a word.
                end = bool(suffix) and token.endswith(suffix)
                ranks[bytes(byte[c] for c in token[: len(token) - end * len(suffix)]) + b"\0" * end] = rank
        self.parts = regex.compile(config["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]) if suffix else None
        pattern = r"[^\x00]*\x00" if suffix else BYTE_LEVEL
        self.merger = tiktoken.Encoding(path, pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
        #: Ids that begin a word: those with a space in front, or the lone NUL put between words.
        self.begins = np.zeros(max(ranks.values()) + 1, bool)
        self.begins[[rank for token, rank in ranks.items() if token == b"\0" or (not suffix and token[:1] == b" ")]] = True

    def encode(self, texts: list[str], block: int = 1 << 24) -> Iterator[np.ndarray]:
        """The ids of each text in order; works on about ``block`` characters at a time."""
        first = held = 0
        for i, text in enumerate(texts):
            held += len(text)
            if held >= block or i == len(texts) - 1:
                yield from self._encode_block(texts[first : i + 1])
                first, held = i + 1, 0

    def _encode_block(self, texts: list[str]) -> Iterator[np.ndarray]:
        split = pc.split_pattern(pa.array(texts, pa.large_string()), " ")
        found = split.values.dictionary_encode()
        words = found.dictionary.to_pylist()
        odd = np.array([self._is_odd(word) for word in words], bool)
        ids, starts = self._encode_words(["" if is_odd else word for word, is_odd in zip(words, odd)])
        order, ends = found.indices.to_numpy(), split.offsets.to_numpy()
        for text, begin, end in zip(texts, ends.tolist(), ends[1:].tolist()):
            # No space stands before the first word.
            held = order[begin + 1 : end]
            if end - begin < 2 or odd[held].any() or odd[order[begin]]:
                yield self.encode_one(text)
                continue
            sizes = starts[held + 1] - starts[held]
            places = np.repeat(starts[held] - np.cumsum(sizes) + sizes, sizes)
            places += np.arange(len(places))
            yield np.concatenate([self.encode_one(words[order[begin]]), ids[places]])

    def _is_odd(self, word: str) -> bool:
        """Whether the word's ids may depend on what surrounds it, or are left to ``tokenizers``."""
        edges = self.parts is None and (not word or word[0].isspace() or word[-1].isspace())
        return edges or len(word) >= LONG_WORD or any(part in word for part in self.apart)

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all ``words``, each after a space, and where those of each word begin (one more at the end)."""
        if self.parts:
            joined = "\0" + "\0".join(["\0".join([*self.parts.findall(_fold(word)), ""]) for word in words])
            ids = self.merger.encode_to_numpy(joined)
        else:
            ids = self.merger.encode_to_numpy("".join([" " + (word or "x") for word in words]))
        begins = self.begins[ids]
        starts = np.append(np.flatnonzero(begins), len(ids))
        if self.parts:
            starts -= np.arange(len(starts))
            ids = ids[~begins]
        return ids, starts

    def encode_one(self, text: str) -> np.ndarray:
        if not text:
            return np.zeros(0, np.uint32)
        if any(part in text for part in self.apart) or max(map(len, text.split()), default=LONG_WORD) >= LONG_WORD:
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)
        return self.merger.encode_to_numpy("\0".join([*self.parts.findall(_fold(text)), ""]) if self.parts else text)


def _fold(text: str) -> str:
    text = unicodedata.normalize("NFC", text)
    # By character: in a whole word, the lower case of its last sigma is another letter.
    return "".join(map(str.lower, text)) if "Σ" in text else text.lower()


def _byte_characters() -> list[str]:
    """The character that stands for each byte in vocabularies: itself if it can be printed, else one from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(value if value in printable else next(others)) for value in range(256)]
