"""Turning batches of texts into token ids inside a task."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from starcast.llm.batches import split_words
from starcast.operators import arrays

# The steps of a lower-casing word BPE. None of them looks across white space, and a run of
# letters is a piece of its own.
PRE_TOKENIZER_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": PRE_TOKENIZER_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# To a stem of Latin-1 letters, these steps do nothing but lower-case it, cut it off from the rest
# of its word, and write each byte as a character.
STEM_SUFFIX_PATTERN = "^(?P<stem>[A-Za-zÀ-ÖØ-öø-ÿ]+)(?P<rest>[!-@]*)$"
MAX_CACHE_BYTES = 2**26


class TextEncoder:
    """Gives the ids that the `tokenizers` library gives, without adding its special tokens.

    A word BPE is asked once per distinct word, which is several times faster. Any other
    tokenizer is given the whole texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _is_word_bpe(self._tokenizer)
        self._stems = _BoundedCache()
        self._rests = _BoundedCache()
        if self._by_word and hasattr(self._tokenizer.model, "_resize_cache"):
            self._tokenizer.model._resize_cache(0)

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of non-null texts end to end, each closed by `end_id`, and each text's count."""
        if self._by_word:
            words, codes, counts = split_words(texts.cast(pa.string()))
            pieces = self._encode_words(words).take(codes)
            ends = arrays.values(pieces.offsets)[np.cumsum(counts)]
        else:
            pieces = self._ask(texts)
            ends = arrays.values(pieces.offsets)[1:]
        return (
            np.insert(arrays.elements(pieces), ends, end_id),
            np.diff(ends, prepend=0) + 1,
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """A word without such a stem is all rest."""
        stems, rests = pc.extract_regex(words, STEM_SUFFIX_PATTERN).flatten()
        halves = [
            self._stems.recall(pc.utf8_lower(stems.fill_null("")), self._ask_model),
            self._rests.recall(pc.coalesce(rests, words), self._ask),
        ]
        in_turn = pa.concat_arrays(halves).take(
            np.arange(2 * len(words)).reshape(2, -1).T.ravel()
        )
        return pa.ListArray.from_arrays(
            arrays.values(in_turn.offsets)[::2], in_turn.values
        )

    def _ask(self, texts: pa.Array) -> pa.ListArray:
        return _to_id_list_array(
            encoding.ids
            for some in batched(texts.to_pylist(), 256)
            for encoding in self._tokenizer.encode_batch_fast(
                some, add_special_tokens=False
            )
        )

    def _ask_model(self, stems: pa.Array) -> pa.ListArray:
        """Stems need no normalising or splitting, which would take two thirds of the time."""
        alphabet = sorted(ByteLevel.alphabet())
        unprintable = sorted(set(map(chr, range(256))) - set(alphabet))
        spelled = (
            " ".join(stems.to_numpy(zero_copy_only=False)).encode().decode("latin-1")
        )
        for byte, stand_in in zip(unprintable, alphabet[-len(unprintable) :]):
            spelled = spelled if byte.isascii() else spelled.replace(byte, stand_in)
        tokenize = self._tokenizer.model.tokenize
        return _to_id_list_array(
            [token.id for token in tokenize(stem)] for stem in spelled.split(" ")
        )


class _BoundedCache:
    """Asks about each string once, and remembers answers up to a fixed size."""

    def __init__(self):
        self._known = pa.array([], pa.string())
        self._answers = _to_id_list_array([])

    def recall(
        self, strings: pa.Array, ask: Callable[[pa.Array], pa.ListArray]
    ) -> pa.ListArray:
        encoded = strings.dictionary_encode()
        distinct = encoded.dictionary
        answers = self._answers
        needed_at = arrays.values(
            pc.index_in(self._known, value_set=distinct).fill_null(-1)
        )
        source = np.full(len(distinct), -1)
        source[needed_at[needed_at >= 0]] = np.flatnonzero(needed_at >= 0)
        if len(new := distinct.filter(source < 0)):
            source[source < 0] = len(answers) + np.arange(len(new))
            answers = pa.concat_arrays([answers, ask(new)])
            if self._known.nbytes + answers.nbytes < MAX_CACHE_BYTES:
                self._known, self._answers = (
                    pa.concat_arrays([self._known, new]),
                    answers,
                )
        return answers.take(source[arrays.values(encoded.indices)])


def _to_id_list_array(lists: Iterable[list[int]]) -> pa.ListArray:
    ids, ends = [], [0]
    for own in lists:
        ids += own
        ends.append(len(ids))
    return pa.ListArray.from_arrays(
        np.array(ends, np.int32), pa.array(ids, pa.uint32())
    )


def _is_word_bpe(tokenizer: Tokenizer) -> bool:
    def steps(stage, name: str) -> list[dict] | None:
        """None, and so plain encoding, unless the library describes its stages as JSON."""
        state = None if stage is None else stage.__getstate__()
        return json.loads(state).get(name) if isinstance(state, bytes) else None

    added = [token.content for token in tokenizer.get_added_tokens_decoder().values()]
    return (
        steps(tokenizer.normalizer, "normalizers") == WORD_NORMALIZERS
        and steps(tokenizer.pre_tokenizer, "pretokenizers") == WORD_PRE_TOKENIZERS
        and getattr(tokenizer.model, "dropout", True) is None
        and all(token.startswith("<") and token.split() == [token] for token in added)
    )
