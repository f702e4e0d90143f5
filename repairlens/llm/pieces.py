"""SentencePiece encoding and decoding with a batched Viterbi search in numpy.

The tokens equal those of the sentencepiece library for BPE models. Such a
model merges neighbouring pieces by score, and its result has a property that
a search can use: a sequence of pieces is the encoding of its text exactly when
every two neighbours are the encoding of theirs. So each prefix of a word has
one last piece, and the search finds it from the last pieces of shorter
prefixes:

1. Words are cut where no piece could span the border. Distinct parts of equal
   length advance together, one character at a time.
2. Hashes of all substrings probe the sorted hashes of the vocabulary.
3. A piece may follow another if undoing both pieces' merges, latest first,
   meets no earlier merge across the border. The maximum over the piece's
   length stores the way back.

Runs of spaces are merged after all words, as their pieces have the least
scores. Characters outside the vocabulary become bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import chain, groupby

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from repairlens.llm.hashing import few_rows

SPACE = "▁"  # stands for a space in pieces
_BASE = np.uint64(0x9E3779B97F4A7C15)
_NEVER = np.int64(1 << 40)
_SIEVED = np.uint64(44)  # a hash without this many last bits is its place in the sieve
#: Words whose tokens a task remembers, and characters that one search step holds.
_REMEMBERED = 500_000
_STEP = 1 << 18
_TEXT_RUN = 1 << 21


def _codes(words: list[str], length: int) -> np.ndarray:
    return np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).reshape(-1, length)


def _pairs(codes: np.ndarray) -> np.ndarray:
    """A 20-bit hash of every two neighbouring characters."""
    return (codes[:-1] * np.uint32(0x9E3779B1) + codes[1:] * np.uint32(0x85EBCA6B)) >> np.uint32(12)


def _prefix_hashes(codes: np.ndarray) -> np.ndarray:
    """Hash of every prefix; column 0 is the empty one."""
    out = np.zeros((codes.shape[0], codes.shape[1] + 1), np.uint64)
    for i in range(codes.shape[1]):
        out[:, i + 1] = out[:, i] * _BASE + codes[:, i] + np.uint64(1)
    return out


@dataclass
class Vocabulary:
    """A BPE model's pieces as arrays; ``load`` reads a model file."""

    pieces: list[str]
    scores: np.ndarray
    byte_ids: np.ndarray  # id of each byte's piece
    special: frozenset[int]  # ids that stand for no text
    dummy_prefix: bool
    keys: np.ndarray = field(init=False)  # sorted hashes of mergeable pieces
    ids: np.ndarray = field(init=False)  # their ids
    hashes: np.ndarray = field(init=False)
    lengths: np.ndarray = field(init=False)
    rank: np.ndarray = field(init=False)  # order of the merge that makes a piece; -1 for single characters
    left: np.ndarray = field(init=False)  # the two pieces of that merge
    right: np.ndarray = field(init=False)
    longest: int = field(init=False)

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        n = model.get_piece_size()
        pieces = [model.id_to_piece(i) for i in range(n)]
        byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        special = {i for i in range(n) if model.is_control(i) or model.is_unknown(i) or model.is_unused(i)}
        scores = np.array([model.get_score(i) for i in range(n)])
        return cls(pieces, scores, byte_ids, frozenset(special), model.encode("a", out_type=str)[0].startswith(SPACE))

    def __post_init__(self) -> None:
        n = len(self.pieces)
        leave = self.special | set(self.byte_ids.tolist())
        runs = {i for i, p in enumerate(self.pieces) if len(p) > 1 and not p.strip(SPACE)}
        normal = np.array([i for i in range(n) if i not in leave and i not in runs])
        if any(SPACE in self.pieces[i].removeprefix(SPACE) for i in normal):
            raise ValueError("a piece holds a space after its first character; such models are not supported")
        if runs and max(self.scores[i] for i in runs) >= min(self.scores[i] for i in normal if len(self.pieces[i]) > 1):
            raise ValueError("pieces of spaces must have the least scores")
        self.space_runs = {len(self.pieces[i]): (-self.scores[i], i) for i in runs}
        self.characters = {self.pieces[i] for i in normal if len(self.pieces[i]) == 1}
        self.lengths = np.array([len(p) for p in self.pieces])
        self.longest = int(self.lengths[normal].max())
        self.hashes = np.zeros(n, np.uint64)
        for size in range(1, self.longest + 1):
            of = normal[self.lengths[normal] == size]
            if len(of):
                self.hashes[of] = _prefix_hashes(_codes([self.pieces[i] for i in of], size))[:, -1]
        order = np.argsort(self.hashes[normal])
        self.keys, self.ids = self.hashes[normal][order], normal[order]
        self.sieve = np.zeros(1 << 20, bool)
        self.sieve[self.keys >> _SIEVED] = True
        inside = [self.pieces[i] for i in normal if len(self.pieces[i]) > 1]
        # Pairs of characters that a piece may hold; that a few others share their hashes only means fewer cuts.
        self.neighbours = np.zeros(1 << 20, bool)
        for piece in inside:
            self.neighbours[_pairs(_codes([piece], len(piece))[0])] = True
        self.known = np.zeros(0x110000, bool)
        self.known[[ord(c) for c in self.characters]] = True
        self.powers = np.cumprod(np.full(self.longest + 1, _BASE, np.uint64), dtype=np.uint64) * np.uint64(
            pow(int(_BASE), -1, 1 << 64)
        )
        self.left, self.right = np.full(n, -1), np.full(n, -1)
        self.rank = np.full(n, _NEVER)
        single = normal[self.lengths[normal] == 1]
        merged = normal[self.lengths[normal] > 1]
        self.rank[merged] = np.unique(-self.scores[merged], return_inverse=True)[1]
        made = np.zeros(n, bool)  # pieces that merging their own text gives back
        made[single] = True
        wanted, self.rank[single] = self.rank.copy(), -1
        for size in range(2, self.longest + 1):
            of = merged[self.lengths[merged] == size]
            if not len(of):
                continue
            prefixes = _prefix_hashes(_codes([self.pieces[i] for i in of], size))
            for cut in range(1, size):
                a = self.find(prefixes[:, cut])
                b = self.find(prefixes[:, size] - prefixes[:, cut] * self.powers[size - cut])
                can = (a >= 0) & (b >= 0) & made[a] & made[b]
                can[can] = self._may_follow(a[can], b[can], wanted[of[can]])
                self.left[of[can]], self.right[of[can]] = a[can], b[can]
            made[of] = self.left[of] >= 0
        self.made = made

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Ids of the pieces with these hashes; -1 for none."""
        out = np.full(hashes.shape, -1)
        likely = self.sieve[hashes >> _SIEVED]  # few other hashes share their first bits with a piece's
        some = hashes[likely]
        at = np.minimum(np.searchsorted(self.keys, some), len(self.keys) - 1)
        out[likely] = np.where(self.keys[at] == some, self.ids[at], -1)
        return out

    def _may_follow(self, a: np.ndarray, b: np.ndarray, limit: np.ndarray) -> np.ndarray:
        """Whether merging the text of a and b leaves these two, up to the merge ``limit``."""
        fine = np.ones(len(a), bool)
        at = np.arange(len(a))
        while len(at):
            across = self.find(self.hashes[a] * self.powers[self.lengths[b]] + self.hashes[b])
            crossed = (across >= 0) & (self.rank[across] < limit)
            fine[at[crossed]] = False
            go = ~crossed & ((self.rank[a] >= 0) | (self.rank[b] >= 0))
            at, a, b = at[go], a[go], b[go]
            undo_b = self.rank[b] >= self.rank[a]  # of equal merges the left one comes first
            # A merge across the border precedes an equal one to its right, not one to its left.
            limit = np.where(undo_b, self.rank[b] + 1, self.rank[a])
            a, b = np.where(undo_b, a, self.right[a]), np.where(undo_b, self.left[b], b)
        return fine

    def _search(self, words: list[str], length: int) -> list[np.ndarray]:
        """Tokens of words of one length, all of whose characters are in the vocabulary."""
        prefixes = _prefix_hashes(_codes(words, length))
        n = len(words)
        last = np.full((n, length + 1), -1)
        for end in range(1, length + 1):
            sizes = np.arange(1, min(self.longest, end) + 1)
            starts = end - sizes
            found = self.find(prefixes[:, end, None] - prefixes[:, starts] * self.powers[sizes])
            before = last[:, starts]
            can = (found >= 0) & self.made[found] & ((before >= 0) | (starts == 0))
            check = can & (starts > 0)
            can[check] = self._may_follow(before[check], found[check], np.full(int(check.sum()), _NEVER))
            best = np.argmax(can * sizes, axis=1)
            last[:, end] = np.where(can.any(axis=1), found[np.arange(n), best], -1)
        place, at, steps = np.full(n, length), np.arange(n), []
        while len(at):
            token = last[at, place[at]]
            steps.append((at, token))
            place[at] -= self.lengths[token]
            at = at[place[at] > 0]
        who, token = (np.concatenate([s[k] for s in reversed(steps)]) for k in (0, 1))
        token = token[np.argsort(who, kind="stable")].astype(np.int32)
        ends = np.cumsum(np.bincount(who, minlength=n)).tolist()
        return [token[a:b] for a, b in zip([0, *ends], ends, strict=False)]

    def encode_words(self, words: list[str], done: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of all words, end to end, and how many each word has.

        Words are cut between characters that are neighbours in no piece, where
        no merge can happen. Many words share such parts, so fewer are searched,
        and text without spaces gets cut too. ``done`` remembers the parts.
        """
        joined = "".join(words)
        codes = _codes([joined], len(joined))[0]
        strange = ~self.known[codes]
        apart = ~self.neighbours[_pairs(codes)] | strange[:-1] | strange[1:]
        ends = np.cumsum([len(w) for w in words])
        apart[ends[:-1] - 1] = True
        cuts = np.concatenate(([0], np.flatnonzero(apart) + 1, [len(joined)]))
        places = cuts.tolist()
        parts = [joined[a:b] for a, b in zip(places, places[1:], strict=False)]
        new = set(parts) - done.keys()
        for part in [p for p in new if p[0] not in self.characters]:
            data = np.frombuffer(part.encode("utf-8", "surrogatepass"), np.uint8)
            done[part] = self.byte_ids[data].astype(np.int32)
        for length, group in groupby(sorted(new - done.keys(), key=len), len):
            same = list(group)
            step = max(1, _STEP // (length * self.longest))
            for i in range(0, len(same), step):
                done.update(zip(same[i : i + step], self._search(same[i : i + step], length), strict=True))
        found = list(map(done.__getitem__, parts))
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        return np.concatenate(found), np.add.reduceat(sizes, np.searchsorted(cuts, ends - [len(w) for w in words]))

    def spaces(self, n: int) -> list[int]:
        """Tokens of a run of n spaces: the best pair merges first, of equals the leftmost."""
        sizes = [1] * n
        low = 0  # left of here nothing can merge
        levels = {score for score, _ in self.space_runs.values()}
        while True:
            merges = (
                (self.space_runs[a + b][0], i)
                for i, (a, b) in enumerate(zip(sizes[low:], sizes[low + 1 :], strict=False), low)
                if a + b in self.space_runs
            )
            best = next(merges, None) if len(levels) == 1 else min(merges, default=None)
            if best is None:
                break
            i = best[1]
            sizes[i : i + 2] = [sizes[i] + sizes[i + 1]]
            low = max(0, i - 1) if len(levels) == 1 else 0
        alone = int(self.find(self.hashes[[self.pieces.index(SPACE)]])[0])
        return [alone if s == 1 else self.space_runs[s][1] for s in sizes]


class Encoder:
    """Encodes texts with a vocabulary; remembers the tokens of recent words.

    A word is what follows a space, and has the space in front. The first word
    of a text has none if the model adds none; its key starts with the mark.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        self.parts: dict[str, np.ndarray] = {}
        self.runs: dict[int, list[int]] = {}
        self._forget()

    def _forget(self) -> None:
        self.words: dict[str, int] = {SPACE: 0}  # each word's place; an empty start has no tokens
        self.ends = np.zeros(2, np.int64)  # word i has the tokens from ends[i] to ends[i + 1]
        self.tokens = np.empty(0, np.int32)

    def _learn(self, words: list[str]) -> None:
        tokens, sizes = self.vocabulary.encode_words([w[1:] if w[0] == SPACE else SPACE + w for w in words], self.parts)
        self.words.update(zip(words, range(len(self.words), len(self.words) + len(words)), strict=True))
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(sizes)])
        self.tokens = np.concatenate([self.tokens, tokens])

    def _of(self, word: str) -> np.ndarray:
        i = self.words[word]
        return self.tokens[self.ends[i] : self.ends[i + 1]]

    def _spaces(self, n: int) -> list[int]:
        if n not in self.runs:
            self.runs[n] = self.vocabulary.spaces(n)
        return self.runs[n]

    def _spaced(self, words: list[str]) -> np.ndarray:
        """Tokens of words among which some are empty, so that spaces stand side by side."""
        out, run = [], 0
        alone = self.vocabulary.spaces(1)[0]
        for word in words:
            if word and word[0] == SPACE:
                out.append(self._of(word))
                continue
            run += 1
            if word:
                tokens = self._of(word)
                joined = tokens[0] != alone
                if run > joined:
                    out.append(np.array(self._spaces(run - joined), np.int32))
                out.append(tokens if joined else tokens[1:])
                run = 0
        if run:
            out.append(np.array(self._spaces(run), np.int32))
        return np.concatenate(out)

    def encode(self, texts: list[str | None]) -> Iterator[np.ndarray]:
        """Tokens of each text; none for null and empty texts."""
        first, size = 0, 0
        for i, text in enumerate(texts):
            size += len(text or "")
            if size >= _TEXT_RUN or i == len(texts) - 1:
                yield from self._encode(texts[first : i + 1])
                first, size = i + 1, 0

    def _encode(self, texts: list[str | None]) -> Iterator[np.ndarray]:
        split = [text.replace(" ", SPACE).split(SPACE) if text else [] for text in texts]
        if not self.vocabulary.dummy_prefix:
            for words in filter(None, split):
                words[0] = SPACE + words[0]
        if len(self.words) > _REMEMBERED:
            self._forget()
        if len(self.parts) > _REMEMBERED:
            self.parts.clear()
        new = set().union(*split) - self.words.keys() - {""}
        if new:
            self._learn(list(new))
        # Texts without neighbouring spaces are put together at once: every word's tokens are copied to their place.
        plain = [words if "" not in words else [] for words in split]
        places = np.fromiter(map(self.words.__getitem__, chain.from_iterable(plain)), np.int64)
        sizes = self.ends[places + 1] - self.ends[places]
        until = np.concatenate(([0], np.cumsum(sizes)))
        tokens = self.tokens[np.repeat(self.ends[places] - until[:-1], sizes) + np.arange(until[-1])]
        last = until[np.cumsum([len(words) for words in plain])].tolist()
        for words, fast, a, b in zip(split, plain, [0, *last], last, strict=False):
            yield tokens[a:b] if fast or not words else self._spaced(words)


class Decoder:
    """Turns tokens back into text; the mark for a space reads as a space."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.drop = vocabulary.dummy_prefix
        self.table = [p.replace(SPACE, " ").encode("utf-8", "surrogatepass") for p in vocabulary.pieces]
        for i in vocabulary.special:
            self.table[i] = b""
        for byte, i in enumerate(vocabulary.byte_ids):
            self.table[i] = bytes([byte])

    def decode(self, tokens: np.ndarray) -> str:
        text = b"".join(map(self.table.__getitem__, tokens.tolist())).decode("utf-8", "replace")
        return text[1:] if self.drop and text.startswith(" ") else text


def encode_texts(documents: DataFrame, model_path: str, check: bool = False) -> DataFrame:
    """``id``, ``tokens`` and ``n_tokens`` of every row's whole ``text``; none for null and empty texts.

    ``model_path`` is read once, by the calling process; the vocabulary then goes to every task.
    With ``check``, tokens are decoded again and ``restored`` says whether they give the text back.
    """
    shared = documents.sparkSession.sparkContext.broadcast(Vocabulary.load(model_path))

    def encode(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, decoder = Encoder(shared.value), Decoder(shared.value)
        for some in few_rows(rows):
            texts = some["text"].to_pylist()
            tokens = list(encoder.encode(texts))
            out = {
                "id": some["id"],
                "tokens": pa.array(tokens, pa.list_(pa.int32())),
                "n_tokens": pa.array([len(t) for t in tokens], pa.int64()),
            }
            if check:
                out["restored"] = pa.array([decoder.decode(x) == (t or "") for x, t in zip(tokens, texts, strict=True)], pa.bool_())
            yield pa.RecordBatch.from_pydict(out)

    id_type = documents.schema["id"].dataType.simpleString()
    schema = f"id {id_type}, tokens array<int>, n_tokens long" + ", restored boolean" * check
    return documents.select("id", "text").mapInArrow(encode, schema)


def decode_tokens(encoded: DataFrame, model_path: str) -> DataFrame:
    """``id`` and ``text`` of every row's ``tokens``; null tokens read as an empty text."""
    shared = encoded.sparkSession.sparkContext.broadcast(Vocabulary.load(model_path))

    def decode(rows: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        decoder = Decoder(shared.value)
        for frame in rows:
            texts = ["" if t is None else decoder.decode(np.asarray(t, np.int32)) for t in frame["tokens"]]
            yield pd.DataFrame({"id": frame["id"], "text": texts})

    id_type = encoded.schema["id"].dataType.simpleString()
    return encoded.select("id", "tokens").mapInPandas(decode, f"id {id_type}, text string")
