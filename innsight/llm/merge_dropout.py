"""Encoding to SentencePiece ids by merges with seeded dropout, and decoding back without loss."""

from __future__ import annotations

import heapq
import math
import re
from collections.abc import Iterator
from functools import cached_property, lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from innsight.llm.common import map_rows
from innsight.llm.windows import mixed
from innsight.session import ship_package

SPACE = "▁"
# No piece holds a space mark behind another character, so merges never reach over these chunks.
CHUNK = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
# Chunks in the store of a worker, and characters of the longest chunk stored.
MOST_HELD, LONGEST_HELD = 300_000, 40
# Characters encoded at a time.
BATCH_CHARS = 500_000
NEVER = np.iinfo(np.int64).max
MASK = (1 << 64) - 1
GOLDEN = 0x9E3779B97F4A7C15


def _mix(x: int) -> int:
    """Spread every bit of a number over 64 bits."""
    x = ((x & MASK) ^ (x & MASK) >> 30) * 0xBF58476D1CE4E5B9 & MASK
    x = (x ^ x >> 27) * 0x94D049BB133111EB & MASK
    return x ^ x >> 31


class MergeEncoder:
    """Segments text into the pieces of a merge-type vocabulary file.

    An agenda holds every pair of neighbours that forms a piece, best score first. Each merge is
    skipped with probability ``dropout``, independently of all others: the number of merges up to the
    next skip is drawn from a hash of seed, document, copy, place in the text and the merge counted from.
    With dropout 0 the ids are those of the SentencePiece library. No draw depends on process or machine.

    Only the pieces of chunks without skips are stored. All chunks of a batch of texts that have
    skips are merged side by side, in arrays.
    """

    def __init__(self, path: str, dropout: float, seed: int):
        import sentencepiece

        self.model = model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        special = {i for i in ids if model.is_byte(i) or model.is_control(i) or model.is_unknown(i)}
        self.pieces = {model.id_to_piece(i): (-model.get_score(i), i) for i in ids if i not in special}
        self.rank = {piece: score for piece, (score, _) in self.pieces.items()}
        self.byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.inner_byte = np.isin(ids, self.byte_ids[0x80:0xC0])
        self.shown = [b"" if i in special else model.id_to_piece(i).replace(SPACE, " ").encode() for i in ids]
        for b, i in enumerate(self.byte_ids):
            self.shown[i] = bytes([b])
        self.seed = seed
        # Merges up to a skip are the logarithm of a uniform number times this.
        self.dropout, self.scale = dropout, 1 / math.log1p(-dropout) if 0 < dropout < 1 else 0.0
        self._forget()

    def _forget(self) -> None:
        """Empty the store: the number of each chunk, and by number its merges, its pieces' end and all pieces in turn."""
        self.held: dict[str, int] = {}
        self.merges, self.ends, self.stored = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int32)

    @cached_property
    def pairs(self) -> tuple[np.ndarray, ...]:
        """Every pair of pieces that forms a piece, as one sorted number, with that piece's rank and id; then the piece of each character."""
        _, rank = np.unique([score for score, _ in self.pieces.values()], return_inverse=True)
        found = []
        for (piece, (_, i)), place in zip(self.pieces.items(), rank.tolist()):
            for k in range(1, len(piece)):
                if (left := self.pieces.get(piece[:k])) and (right := self.pieces.get(piece[k:])):
                    found.append((left[1] << 32 | right[1], place, i))
        keys, ranks, ids = np.array(sorted(found), np.int64).reshape(-1, 3).T.copy()
        characters = np.full(0x110000, -1, np.int32)
        for piece, (_, i) in self.pieces.items():
            if len(piece) == 1:
                characters[ord(piece)] = i
        return np.append(keys, NEVER), np.append(ranks, 0), np.append(ids, 0), characters

    def _merge(self, chunk: str, skips: Iterator[int] = iter(())) -> tuple[int, tuple[int, ...]]:
        """How many merges came up, and the pieces, if those with the given ascending numbers are skipped."""
        merges, parts = (self._merge_short if len(chunk) <= LONGEST_HELD else self._merge_long)(chunk, skips)
        out: list[int] = []
        for part in parts:
            if found := self.pieces.get(part):
                out.append(found[1])
            else:
                out.extend(self.byte_ids[b] for b in part.encode())
        return merges, tuple(out)

    def _merge_short(self, chunk: str, skips: Iterator[int]) -> tuple[int, list[str]]:
        """Looks through all pairs for each merge, which is faster than an agenda for a few characters."""
        rank, parts, merge, skip = self.rank.get, list(chunk), 0, next(skips, -1)
        agenda = [rank(a + b, math.inf) for a, b in zip(parts, parts[1:])]
        while agenda and (best := min(agenda)) < math.inf:
            i = agenda.index(best)
            merge += 1
            if merge - 1 == skip:
                skip, agenda[i] = next(skips, -1), math.inf
                continue
            parts[i] += parts.pop(i + 1)
            del agenda[i]
            if i < len(agenda):
                agenda[i] = rank(parts[i] + parts[i + 1], math.inf)
            if i:
                agenda[i - 1] = rank(parts[i - 1] + parts[i], math.inf)
        return merge, parts

    def _merge_long(self, chunk: str, skips: Iterator[int]) -> tuple[int, list[str]]:
        pieces, parts, n = self.pieces, list(chunk), len(chunk)
        before, after, agenda = list(range(-1, n - 1)), list(range(1, n + 1)), []
        for i in range(n - 1):
            if found := pieces.get(joined := parts[i] + parts[i + 1]):
                agenda.append((found[0], i, i + 1, joined))
        heapq.heapify(agenda)

        def offer(left: int, right: int) -> None:
            if found := pieces.get(joined := parts[left] + parts[right]):
                heapq.heappush(agenda, (found[0], left, right, joined))

        merge, skip = 0, next(skips, -1)
        while agenda:
            _, left, right, joined = heapq.heappop(agenda)
            if not parts[left] or not parts[right] or after[left] != right or parts[left] + parts[right] != joined:
                continue
            merge += 1
            if merge - 1 == skip:
                skip = next(skips, -1)
                continue
            parts[left], parts[right] = joined, ""
            after[left] = follower = after[right]
            if follower < n:
                before[follower] = left
                offer(left, follower)
            if before[left] >= 0:
                offer(before[left], left)
        return merge, [part for part in parts if part]

    def _hold(self, chunks: list[str]) -> None:
        """Store the pieces of chunks without skips; the library finds them where it can be given the chunk alone."""
        alone = [c for c in chunks if len(c) > 1 and c[0] == SPACE]
        found = self.model.encode([c[1:].replace(SPACE, " ") for c in alone], num_threads=1)
        others = [c for c in chunks if len(c) < 2 or c[0] != SPACE]
        found += [self._merge(c)[1] if c else [self.byte_ids[b] for b in SPACE.encode()] for c in others]
        self.held.update(zip(alone + others, range(len(self.merges), len(self.merges) + len(chunks))))
        ids = np.fromiter(chain.from_iterable(found), np.int32)
        ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)))
        # Each merge makes one piece of two, and a character without a piece has one for each of its bytes.
        pieces = np.diff(np.append(0, np.cumsum(~self.inner_byte[ids]))[ends], prepend=0)
        self.merges = np.append(self.merges, np.fromiter(map(len, chain(alone, others)), np.int64, len(chunks)) - pieces)
        self.ends = np.append(self.ends, len(self.stored) + ends)
        self.stored = np.append(self.stored, ids)

    def _skips(self, key: int, skip: int) -> Iterator[int]:
        """The numbers of the merges to skip at one place, from the first one on."""
        while True:
            yield skip
            skip += 1 + int(math.log(((_mix(key + (skip + 1) * GOLDEN) >> 11) + 1) * 2.0 ** -53) * self.scale)

    def _until_skip(self, hashes: np.ndarray) -> np.ndarray:
        return (np.log(((mixed(hashes) >> np.uint64(11)) + np.uint64(1)) * 2.0 ** -53) * self.scale).astype(np.int64)

    def _joined(self, left: np.ndarray, right: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For pairs of pieces: rank and place as one number, the least for the next merge, and the piece that they form."""
        keys, ranks, ids, _ = self.pairs
        sought = left.astype(np.int64) << 32 | right
        at = np.searchsorted(keys, sought)
        return np.where(keys[at] == sought, ranks[at] << 32 | place, NEVER), ids[at]

    def _vary(self, chunks: list[str], keys: np.ndarray, skip: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The pieces of all chunks in turn and how many each has. Every turn settles the next merge of every chunk.

        The chunks come longest first and consist of characters that are pieces.
        """
        sizes = np.fromiter(map(len, chunks), np.int64, len(chunks))
        ends = np.cumsum(sizes)
        starts, n = ends - sizes, int(ends[-1])
        # The last place stands for what is beyond either end of a chunk.
        piece = np.append(self.pairs[3][np.frombuffer("".join(chunks).encode("utf-32-le"), np.uint32)], -1)
        before, after, stays = np.arange(-1, n), np.arange(1, n + 2), np.ones(n, bool)
        before[starts], after[ends - 1], after[n] = n, n, n
        agenda, formed = self._joined(piece, piece[after], np.arange(n + 1))
        merge, skip, live = np.zeros(len(chunks), np.int64), skip.copy(), len(chunks)
        while live:
            best = np.minimum.reduceat(agenda[:ends[live - 1]], starts[:live])
            rows = np.flatnonzero(best < NEVER)
            live = int(rows[-1]) + 1 if len(rows) else 0
            place = best[rows] & 0xFFFFFFFF
            skipped = merge[rows] == skip[rows]
            merge[rows] += 1
            agenda[place[skipped]] = NEVER
            again = rows[skipped]
            skip[again] += 1 + self._until_skip(keys[again] + (skip[again] + 1).astype(np.uint64) * np.uint64(GOLDEN))
            left = place[~skipped]
            right = after[left]
            follower = after[right]
            piece[left], stays[right], agenda[right], after[left], before[follower] = formed[left], False, NEVER, follower, left
            changed, beside = np.concatenate([before[left], left]), np.concatenate([left, follower])
            agenda[changed], formed[changed] = self._joined(piece[changed], piece[beside], changed)
        return piece[:n][stays], np.add.reduceat(stays, starts, dtype=np.int64)

    def _varied(self, chunks: list[str], keys: np.ndarray, skip: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The pieces of chunks with skips, in an order of their own, how many each chunk has, and that order."""
        known = self.pairs[3]
        sizes = np.fromiter(map(len, chunks), np.int64, len(chunks))
        strange = np.logical_or.reduceat(known[np.frombuffer("".join(chunks).encode("utf-32-le"), np.uint32)] < 0, np.cumsum(sizes) - sizes)
        single = np.flatnonzero(strange | (sizes > LONGEST_HELD))
        order = np.argsort(-sizes, kind="stable")
        order = order[~(strange | (sizes > LONGEST_HELD))[order]]
        ids, counts = self._vary([chunks[i] for i in order.tolist()], keys[order], skip[order]) if len(order) else (np.zeros(0, np.int32), np.zeros(0, np.int64))
        others = [self._merge(chunks[i], self._skips(int(keys[i]), int(skip[i])))[1] for i in single.tolist()]
        return (np.append(ids, np.fromiter(chain.from_iterable(others), np.int32)), np.append(counts, np.array([len(o) for o in others], np.int64)),
                np.append(order, single))

    def encode_all(self, texts: list[tuple[str, int, int]]) -> list[np.ndarray]:
        """Ids of each text; the document's id and the number of its copy vary what is skipped."""
        chunks: list[str] = []
        ends, keys = [], []
        for text, doc_id, copy in texts:
            # A space mark in the text itself, here an empty chunk, is spelt by its bytes, as decoding would make it a space.
            for k, plain in enumerate((" " + text).split(SPACE) if text else ()):
                chunks += [""] * (k > 0) + CHUNK.findall(plain.replace(" ", SPACE))
            ends.append(len(chunks))
            keys.append(_mix(_mix(_mix(self.seed) + doc_id) + copy))
        if not chunks:
            return [np.zeros(0, np.int32) for _ in texts]
        lacking = set(chunks).difference(self.held)
        if len(self.held) + len(lacking) > MOST_HELD or len(self.stored) > 8 * MOST_HELD:
            self._forget()
            lacking = set(chunks)
        if lacking:
            self._hold(list(lacking))
        numbers = np.fromiter(map(self.held.__getitem__, chunks), np.int64, len(chunks))
        for chunk in lacking:
            if len(chunk) > LONGEST_HELD:
                del self.held[chunk]
        first = np.append(0, self.ends)[numbers]
        sizes, pieces = self.ends[numbers] - first, self.stored
        if self.dropout > 0:
            # Places are counted from each text's start, without the marks.
            place = np.append(0, np.cumsum(np.fromiter(map(bool, chunks), np.int64, len(chunks))))
            counts = np.diff(ends, prepend=0)
            place = place[:-1] - np.repeat(place[np.array(ends) - counts], counts)
            keys = mixed(np.repeat(np.array(keys, np.uint64), counts) + place.astype(np.uint64) * np.uint64(GOLDEN))
            skip = self._until_skip(keys)
            varied = np.flatnonzero(skip < self.merges[numbers])
            if len(varied):
                ids, n, order = self._varied([chunks[i] for i in varied.tolist()], keys[varied], skip[varied])
                first[varied[order]], sizes[varied[order]] = len(pieces) + np.cumsum(n) - n, n
                pieces = np.append(pieces, ids)
        done = np.append(0, np.cumsum(sizes))
        ids = pieces[np.arange(done[-1]) + np.repeat(first - done[:-1], sizes)]
        return np.split(ids, done[ends[:-1]])

    def encode(self, text: str, doc_id: int = 0, copy: int = 0) -> list[int]:
        """Ids of one text."""
        return self.encode_all([(text, doc_id, copy)])[0].tolist()

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.shown.__getitem__, ids)).decode("utf-8", "replace")[1:]


@lru_cache(maxsize=2)
def encoder(path: str, dropout: float = 0.0, seed: int = 0) -> MergeEncoder:
    return MergeEncoder(path, dropout, seed)


def encode_documents(docs: DataFrame, vocabulary: str, dropout: float = 0.1, seed: int = 0) -> DataFrame:
    """Piece ids of every whole text: doc_id, n_pieces, ids. The same seed gives the same ids.

    If ``docs`` has a column ``copy``, it numbers the copies of a document, and each is segmented in its
    own way. Rows alike in these columns are encoded alike; extra columns are ignored. A null or empty
    text has no pieces.
    """
    def rows(texts: Iterator[tuple]) -> Iterator[tuple]:
        encode, held, size = encoder(vocabulary, dropout, seed).encode_all, [], 0

        def encoded() -> Iterator[tuple]:
            for (_, doc_id, _), ids in zip(held, encode([(text or "", doc_id or 0, copy or 0) for text, doc_id, copy in held])):
                yield doc_id, len(ids), ids

        for doc_id, text, copy in texts:
            held.append((text, doc_id, copy))
            size += len(text or "")
            if size >= BATCH_CHARS or len(held) >= 1000:
                yield from encoded()
                held, size = [], 0
        yield from encoded()

    copy = F.col("copy") if "copy" in docs.columns else F.lit(0)
    return map_rows(docs.select("doc_id", "text", copy.alias("copy")), rows, "doc_id bigint, n_pieces bigint, ids array<int>", chunk=250)


def decode_documents(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """Add the ``text`` that the ids of each row spell; null or no ids spell an empty text."""
    ship_package(encoded.sparkSession)
    schema = StructType.fromDDL("doc_id bigint, n_pieces bigint, ids array<int>, text string")
    target = to_arrow_schema(schema)

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = encoder(vocabulary).decode
        for batch in batches:
            for start in range(0, batch.num_rows, 250):
                # Ids stay in Arrow's arrays, which is much faster than a list of numbers for each row.
                part = batch.slice(start, 250)
                ids, ends = part.column(2).flatten().to_numpy(), np.cumsum(part.column(2).value_lengths().fill_null(0).to_numpy())
                texts = [decode(own.tolist()) for own in np.split(ids, ends[:-1])]
                columns = [c.cast(f.type) for c, f in zip(part.columns, target)]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(texts, target.field("text").type)], schema=target)

    return encoded.select("doc_id", "n_pieces", "ids").mapInArrow(decoded, schema)
