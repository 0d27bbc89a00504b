"""Encoding and decoding texts with a word-level BPE vocabulary, as a stream.

For every position of a word there is exactly one token that can end there,
and it depends only on the token before it. So a word is encoded left to
right, one table row per position. No token is longer than the longest one
that the merge list builds, which is the lookahead: whatever follows, the
final cut passes one of the last ``lookahead`` positions. Tokens before the
point where the paths from all these positions meet are stable and leave at
once, so memory stays constant however long a word is. Decoding turns token
bytes into text with a state machine that holds back unfinished characters.
"""

from __future__ import annotations

import codecs
import json
import math
import re
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

#: Entries a worker remembers before it starts afresh.
MEMO_SIZE = 400_000
SEPARATORS = re.compile("[\x1c-\x1f]")


def byte_alphabet() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = {*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)}
    spare = iter(range(256, 512))
    return [chr(b if b in plain else next(spare)) for b in range(256)]


class WordCodec:
    """Encoder and decoder for one tokenizer file (NFC, lower case, split words, word ends)."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        model = spec["model"]
        vocab, suffix = model["vocab"], model["end_of_word_suffix"]
        self.ends = {t.removesuffix(suffix): i for t, i in vocab.items() if t.endswith(suffix)}
        self.inner = {t: i for t, i in vocab.items() if not t.endswith(suffix)}
        pairs = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        self.merges = {(vocab[a], vocab[b]): (rank, vocab[a + b]) for rank, (a, b) in enumerate(pairs)}
        self.made = {new: (rank, pair) for pair, (rank, new) in self.merges.items()}
        self.left: dict[int, list[tuple[int, float]]] = {}
        self.right: dict[int, list[tuple[int, float]]] = {}
        self.lookahead = max(len(t.removesuffix(suffix)) for t in vocab)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.symbols = {i: [self.inner[c] for c in t] for t, i in self.inner.items()}
        self.symbols |= {i: [*(self.inner[c] for c in t[:-1]), self.ends[t[-1]]] for t, i in self.ends.items() if t}
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")["pattern"]["Regex"]
        self.words = regex.compile(split.replace(r"\s", r"\p{White_Space}"))
        self.special_or_text = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.alphabet = byte_alphabet()
        self.fits: dict[tuple[int, int], bool] = {}
        self.memo: dict[str, bytes] = {}
        self.word_memo: dict[str, list[int]] = {}
        names = {i: t for t, i in vocab.items()} | {i: t for t, i in self.special.items()}
        joined = spec.get("decoder") is None
        if not joined and spec["decoder"]["type"] != "ByteLevel":
            raise ValueError(f"unknown decoder {spec['decoder']['type']}")
        byte_of = {c: b for b, c in enumerate(self.alphabet)}
        # Without a decoder, the text of tokens is their names with a space between.
        self.between = b" " if joined else b""
        self.pieces = {i: t.encode() if joined or i in self.special.values() else bytes(byte_of[c] for c in t) for i, t in names.items()}

    def _merged(self, ids: list[int]) -> list[int]:
        """``ids`` after applying the merge list in rank order."""
        ids = list(ids)
        while len(ids) > 1:
            found = [(self.merges[p][0], k) for k, p in enumerate(zip(ids, ids[1:], strict=False)) if p in self.merges]
            if not found:
                break
            _, k = min(found)
            ids[k : k + 2] = [self.merges[ids[k], ids[k + 1]][1]]
        return ids

    def _alone(self, token: int) -> bool:
        """Whether the merge list ever builds ``token`` from its characters, and leaves it whole."""
        return self._merged(self.symbols[token]) == [token]

    def _edges(self, token: int, side: int) -> list[tuple[int, float]]:
        """The symbols at the left (0) or right (1) edge while ``token`` is built, and the rank that absorbs each."""
        found: list[tuple[int, float]] = [(token, math.inf)]
        while token in self.made:
            rank, pair = self.made[token]
            token = pair[side]
            found.append((token, rank))
        return found[::-1]

    def _fit(self, before: int, token: int) -> bool:
        """Whether the merge list leaves ``token`` whole right after ``before`` (-1: at a word's start).

        Both tokens grow from their characters by rank. They stay apart unless
        the symbols that touch at some moment merge before either is absorbed.
        Between equal merges, the leftmost goes first.
        """
        known = self.fits.get((before, token))
        if known is None:
            if len(self.fits) >= 4 * MEMO_SIZE:
                self.fits.clear()
            if before < 0:
                known = self._alone(token)
            else:
                if token not in self.left:
                    self.left[token] = self._edges(token, 0) if self._alone(token) else []
                if before not in self.right:
                    self.right[before] = self._edges(before, 1)
                left, right = self.right[before], self.left[token]
                known, i, k = bool(right), 0, 0
                while known:
                    (a, absorbed), (b, taken) = left[i], right[k]
                    rank = self.merges.get((a, b), (math.inf,))[0]
                    if rank < absorbed and rank <= taken:
                        known = False
                    elif absorbed == taken == math.inf:
                        break
                    elif absorbed <= taken:
                        i += 1
                    else:
                        k += 1
            self.fits[before, token] = known
        return known

    def encode_word(self, word: str) -> Iterator[int]:
        """The tokens of one word, given in the byte alphabet, each as soon as it is stable."""
        whole = self.ends.get(word)
        if whole is not None and self._fit(-1, whole):
            yield whole
            return
        done, size, reach = 0, len(word), self.lookahead
        last, cut = {0: -1}, {0: 0}  # by position: the token that ends there, and where it starts
        known, inner = self.fits, self.inner
        for end in range(1, size + 1):
            tokens = self.ends if end == size else inner
            for start in range(end - 1, max(done, end - reach) - 1, -1):
                token = tokens.get(word[start:end])
                if token is not None and start in last:
                    before = last[start]
                    fit = known.get((before, token))
                    if fit or fit is None and self._fit(before, token):
                        last[end], cut[end] = token, start
                        break
            if end == size:
                yield from self._path(last, cut, done, end)
            elif end - done >= 8 * reach:
                live = {p for p in range(end - reach + 1, end + 1) if p in last}
                while len(live) > 1:
                    latest = max(live)
                    live.remove(latest)
                    live.add(cut[latest])
                stable = live.pop()
                yield from self._path(last, cut, done, stable)
                done = stable
                last = {p: t for p, t in last.items() if p >= done}
                cut = {p: max(s, done) for p, s in cut.items() if p >= done}

    @staticmethod
    def _path(last: dict[int, int], cut: dict[int, int], start: int, end: int) -> list[int]:
        path = []
        while end > start:
            path.append(last[end])
            end = cut[end]
        return path[::-1]

    def encode_chunk(self, chunk: str) -> bytes:
        """Token ids (little-endian, 32 bits) of a text without white space between words."""
        ids: list[int] = []
        for part in self.special_or_text.split(chunk):
            if part in self.special:
                ids.append(self.special[part])
                continue
            # Each character is lower-cased by itself, so a final sigma gets no special form.
            text = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
            for word in self.words.findall(text):
                found = self.word_memo.get(word)
                if found is None:
                    found = [*self.encode_word("".join(map(self.alphabet.__getitem__, word.encode())))]
                    if len(self.word_memo) >= MEMO_SIZE:
                        self.word_memo.clear()
                    if len(word) <= 64:
                        self.word_memo[word] = found
                ids.extend(found)
        return np.array(ids, "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        """Token ids (little-endian, 32 bits) of a whole text."""
        # str.split also cuts at the four separator controls, which are no white space here.
        chunks = regex.split(r"\p{White_Space}+", text) if SEPARATORS.search(text) else text.split()
        memo, found = self.memo, []
        for chunk in chunks:
            ids = memo.get(chunk)
            if ids is None:
                ids = self.encode_chunk(chunk)
                if len(memo) >= MEMO_SIZE:
                    memo.clear()
                if len(chunk) <= 64:
                    memo[chunk] = ids
            found.append(ids)
        return b"".join(found)

    def decode(self, parts: Iterable[bytes]) -> Iterator[str]:
        """Text of the token ids in ``parts``, each piece as soon as its characters are complete."""
        state, between = codecs.getincrementaldecoder("utf-8")("replace"), b""
        for part in parts:
            ids = np.frombuffer(part, "<u4").tolist()
            if ids:
                yield state.decode(between + self.between.join(map(self.pieces.__getitem__, ids)))
                between = self.between
        yield state.decode(b"", final=True)


@lru_cache(maxsize=1)
def _codec(tokenizer_json: str) -> WordCodec:
    return WordCodec(tokenizer_json)


def tokenize(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """One row per document: ``doc_id, token_ids, decoded``.

    ``token_ids`` holds the ids of the whole text as little-endian unsigned
    32-bit integers, as the tokenizer file defines them without added start or
    end tokens; ``decoded`` is their text. A null or empty text has no ids.
    Repeated rows give equal results, an empty table none; other columns are
    ignored. The file is read where the job starts and sent to the workers.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        spec = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(spec.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                rows = batch.slice(start, 256)
                ids = [codec.encode(text or "") for text in rows.column("text").to_pylist()]
                texts = ["".join(codec.decode([i])) for i in ids]
                columns = [rows.column("doc_id"), pa.array(ids, pa.binary()), pa.array(texts, pa.string())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "token_ids", "decoded"])

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, token_ids binary, decoded string"
    return docs.select("doc_id", "text").mapInArrow(run, schema)
