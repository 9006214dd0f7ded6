"""Token ids of whole texts, with each distinct word encoded once per worker."""

from __future__ import annotations

from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from immolake.llm.texts import ragged, text_bytes

#: Distinct words that a worker remembers; when full, it starts anew.
REMEMBERED = 300_000
#: New words encoded as one text: those of letters alone, and others.
LETTERS_TOGETHER, TOGETHER = 10_000, 100

_SPACE = r"[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]"
#: Stands where texts are cut; a text that holds it itself is encoded in one piece.
_CUT = "\0"


class WordEncoder:
    """Encodes texts word by word with a byte-pair tokenizer file.

    Byte-pair merges never cross the border before a single space, so the
    ids of a text are those of its words, each with the space before it, one
    after the other.  Only texts with longer runs of white space are encoded
    in one piece.
    """

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True
        self._special = {t.content: i for i, t in self._tokenizer.get_added_tokens_decoder().items() if t.special}
        parts = self._tokenizer.pre_tokenizer
        self._cuts_stops = bool(parts) and [text for text, _ in parts.pre_tokenize_str("a, b.")][1::2] == [",", "."]
        # Tokens that only the start of a spaced word has, or else only the end of a word.
        self._suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self._tokenizer.get_vocab()
        self._borders = np.zeros(max(vocabulary.values()) + 1, bool)
        self._borders[[i for t, i in vocabulary.items() if (t.endswith(self._suffix) if self._suffix else t.startswith("Ġ"))]] = True
        self._forget()

    def _forget(self) -> None:
        self._words = pa.array([], pa.string())
        self._lengths = np.zeros(0, np.int64)
        self._ids = np.zeros(0, np.int32)

    def _encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        # The library returns large objects, so only a few texts are held at once.
        ids, lengths = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)]
        for at in range(0, len(texts), 10_000):
            found = [x.ids for x in self._tokenizer.encode_batch_fast(texts[at : at + 10_000], add_special_tokens=False)]
            lengths.append(np.fromiter(map(len, found), np.int64, len(found)))
            ids.append(np.fromiter(chain.from_iterable(found), np.int32, int(lengths[-1].sum())))
        return np.concatenate(ids), np.concatenate(lengths)

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Like ``_encode``, for many short texts: they are joined by a special token, across which nothing merges."""
        if not self._special:
            return self._encode(words)
        border, border_id = next(iter(self._special.items()))
        groups = [words[at : at + TOGETHER] for at in range(0, len(words), TOGETHER)]
        ids, lengths = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)]
        for group in groups:
            text = border.join(group)
            # A word may itself spell a special token, which is ordinary text there.
            if text.count(border) >= len(group) or any(t in text for t in self._special if t != border):
                found, sizes = self._encode(group)
            else:
                self._tokenizer.encode_special_tokens = False
                found = np.array(self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.int32)
                self._tokenizer.encode_special_tokens = True
                at = found == border_id
                sizes = np.diff(np.flatnonzero(at), prepend=-1, append=len(found)) - 1
                found = found[~at]
            ids.append(found)
            lengths.append(sizes)
        return np.concatenate(ids), np.concatenate(lengths)

    def _encode_letters(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Like ``_encode``, for words of a space and letters: they are laid end to end, and their tokens show the borders."""
        ids, lengths = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)]
        for at in range(0, len(words), LETTERS_TOGETHER):
            group = words.slice(at, LETTERS_TOGETHER)
            text = text_bytes(group)[0].tobytes().decode()
            found = np.array(self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.int32)
            borders = np.flatnonzero(self._borders[found])
            sizes = np.diff(borders, prepend=-1) if self._suffix else np.diff(borders, append=len(found))
            # A letter whose lower case ends in a mark, for one, parts a word.
            if len(sizes) != len(group) or sizes.sum() != len(found):
                found, sizes = self._encode_words(group.to_pylist())
            ids.append(found)
            lengths.append(sizes)
        return np.concatenate(ids), np.concatenate(lengths)

    def _codes_of(self, words: pa.Array) -> np.ndarray:
        """Positions of the distinct words in the store, which takes up those not seen before."""
        if len(self._words) > REMEMBERED:
            self._forget()
        codes = pc.fill_null(pc.index_in(words, value_set=self._words), -1).to_numpy().astype(np.int64)
        unseen = np.flatnonzero(codes < 0)
        if len(unseen):
            new = words.take(pa.array(unseen))
            plain = pc.match_substring_regex(new, r"^ \p{L}+$").to_numpy(zero_copy_only=False)
            order = np.concatenate([np.flatnonzero(plain), np.flatnonzero(~plain)])
            codes[unseen[order]] = len(self._words) + np.arange(len(order))
            new, count = new.take(pa.array(order)), int(plain.sum())
            ids, lengths = zip(self._encode_letters(new.slice(0, count)), self._encode_words(new.slice(count).to_pylist()))
            self._words = pa.concat_arrays([self._words, new])
            self._lengths = np.concatenate([self._lengths, *lengths])
            self._ids = np.concatenate([self._ids, *ids])
        return codes

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and the number of ids of each text."""
        texts = pc.fill_null(texts, "")
        whole = pc.match_substring_regex(texts, f"{_SPACE} ({_SPACE}|$)|\\x00").to_numpy(zero_copy_only=False)
        cut = pc.if_else(pa.array(whole), "", texts)
        if self._cuts_stops:
            cut = pc.replace_substring_regex(cut, r"([A-Za-zà-öø-ÿ])([.,])(\s|$)", rf"\1{_CUT}\2\3")
            cut = pc.replace_substring_regex(cut, r"([!-~])\n([!-~])", f"\\1{_CUT}\n{_CUT}\\2")
        lists = pc.split_pattern(pc.replace_substring(cut, " ", f"{_CUT} "), _CUT)
        if isinstance(lists, pa.ChunkedArray):
            lists = lists.combine_chunks()
        counts = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
        firsts = np.cumsum(counts) - counts
        words = lists.flatten().dictionary_encode()
        codes = self._codes_of(words.dictionary)[words.indices.to_numpy()]
        ends = np.cumsum(self._lengths)
        lengths = self._lengths[codes]
        ids = self._ids[ragged(ends[codes] - lengths, lengths)]
        per_text = np.add.reduceat(lengths, firsts) if len(firsts) else counts
        if whole.any():
            at = np.flatnonzero(whole)
            more, more_lengths = self._encode(texts.take(pa.array(at)).to_pylist())
            bounds = np.concatenate([[0], np.cumsum(per_text)])
            pieces, taken, start = [], 0, 0
            for i, n in zip(at, more_lengths):
                pieces += [ids[bounds[start] : bounds[i]], more[taken : taken + n]]
                taken, start = taken + n, i + 1
            ids = np.concatenate([*pieces, ids[bounds[start] :]])
            per_text[at] = more_lengths
        return ids, per_text


@lru_cache(maxsize=2)
def encoder(path: str) -> WordEncoder:
    """The worker's encoder for a tokenizer file."""
    return WordEncoder(path)
