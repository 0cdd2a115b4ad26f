"""Language-model scores from a subword lattice: a text's probability over all its segmentations.

Pieces come from an existing SentencePiece vocabulary. Its file ranks merges and has no
probabilities, so these are estimated here: by expected counts over the training words, in which
every segmentation takes part by its likelihood. A piece never reaches over a word's end, so the
forward recursion runs once per distinct word, and a text's score is a sum over its words.

A word seen in training is a unit of its own beside its pieces: every such word gives ``DISCOUNT`` of
its count to the lattice, and its probability is its remaining share plus the lattice's.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innsight.llm.common import WORD, map_rows, stored

END = ""  # the end of a text, counted as a token; no word is empty
LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
# Words whose figures are held by every task; all others are joined.
HELD_WORDS = 200_000
DISCOUNT = 0.75
FLUSH = 300_000


def tokens_of(text: str) -> list[str]:
    """The words of a text with A-Z in lower case, and its end."""
    return [*WORD.findall(text.encode().translate(LOWER).decode()), END]


class Lattice:
    """Segmentations of a word into pieces, each piece with a natural log probability."""

    def __init__(self, scores: dict[str, float], byte_score: float):
        self.byte_score = byte_score
        self.scores = dict.fromkeys((p[:i] for p in scores for i in range(1, len(p))), None) | scores

    def edges(self, word: str) -> list[tuple[int, int, str, float]]:
        """(start, end, piece, score) by start; a character that is no piece is spelt by its bytes."""
        find, n, out = self.scores.get, len(word), []
        for i in range(n):
            for j in range(i + 1, n + 1):
                score = find(part := word[i:j], 0.0)
                if score:
                    out.append((i, j, part, score))
                    continue
                if j == i + 1:
                    out.append((i, j, part, self.byte_score * len(part.encode())))
                if score is not None:
                    break
        return out

    def forward(self, word: str, edges: list[tuple] | None = None) -> list[float]:
        """Log probability of each prefix, summed over its segmentations in log space."""
        reach = [0.0] + [-math.inf] * len(word)
        for i, j, _, score in edges or self.edges(word):
            new, old = reach[i] + score, reach[j]
            if new < old:
                new, old = old, new
            reach[j] = new + math.log1p(math.exp(old - new)) if old - new > -40 else new
        return reach

    def expected_pieces(self, word: str, weight: float, counts: dict[str, float]) -> None:
        """Add each piece's expected number of uses in ``weight`` occurrences of the word."""
        edges = self.edges(word)
        reach, back = self.forward(word, edges), [-math.inf] * len(word) + [0.0]
        for i, j, _, score in reversed(edges):
            new, old = back[j] + score, back[i]
            if new < old:
                new, old = old, new
            back[i] = new + math.log1p(math.exp(old - new)) if old - new > -40 else new
        for i, j, part, score in edges:
            if (share := reach[i] + score + back[j] - reach[-1]) > -20:
                counts[part] = counts.get(part, 0.0) + weight * math.exp(share)


def vocabulary_pieces(path: str) -> list[str]:
    """The pieces of a SentencePiece file other than control and byte pieces and runs of spaces."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    kept = (i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_byte(i) or model.is_unknown(i)))
    return [p for i in kept if len(p := model.id_to_piece(i)) < 2 or p[1] != "▁"]


def word_counts(docs: DataFrame) -> DataFrame:
    """Every distinct word of all texts with its count among the training texts; END counts texts."""
    def rows(texts: Iterator[tuple]) -> Iterator[tuple]:
        trained, seen = Counter(), set()
        for text, held_out in texts:
            words = tokens_of(text)
            seen.update(words) if held_out else trained.update(words)
            if len(trained) + len(seen) > FLUSH:
                yield from trained.items()
                yield from ((w, 0) for w in seen - trained.keys())
                trained, seen = Counter(), set()
        yield from trained.items()
        yield from ((w, 0) for w in seen - trained.keys())

    return map_rows(docs.select("text", "held_out"), rows, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def fit_lattice(words: DataFrame, pieces: list[str], passes: int = 2) -> tuple[Lattice, float]:
    """Piece probabilities by expectation-maximisation over all training words, and the end's score.

    Each pass sums expected counts on the executors; the driver receives one number per piece of the
    vocabulary. Pieces without use keep a small probability.
    """
    used = words.filter("n > 0 and word != ''").select("word", "n")
    ends = words.filter("word = ''").agg(F.sum("n")).first()[0] or 0
    known = set(pieces)
    lattice = Lattice(dict.fromkeys(pieces, -math.log(len(pieces) + 256)), -math.log(len(pieces) + 256))
    for _ in range(passes):
        def rows(counted: Iterator[tuple], lattice=lattice) -> Iterator[tuple]:
            sums: dict[str, float] = {}
            for word, n in counted:
                lattice.expected_pieces("▁" + word, n, sums)
            other = sum(n * len(p.encode()) for p, n in sums.items() if p not in known)
            yield from ((p, n) for p, n in sums.items() if p in known)
            yield None, other

        expected = dict(map_rows(used, rows, "piece string, n double").groupBy("piece").agg(F.sum("n")).collect())
        spelt = (expected.pop(None, 0.0) or 0.0) + 1.0
        total = math.log(sum(expected.values()) + 0.01 * len(pieces) + spelt + ends + 1)
        lattice = Lattice({p: math.log(expected.get(p, 0.0) + 0.01) - total for p in pieces}, math.log(spelt / 256) - total)
        end = math.log(ends + 1) - total
    return lattice, end


def score_documents(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Word-frequency and lattice scores of every text, learnt from the rows with ``held_out`` false.

    ``docs`` has doc_id (unique), text and held_out. Tokens are the words, A-Z in lower case, and one
    end of text. Returns doc_id, held_out, n_tokens, n_known (tokens seen in training), train_tokens,
    base_score (add-one word frequencies) and score (the lattice model), both as log10 probabilities.
    The scores of texts in training are no measure of the model; those of held-out texts are.
    A null text counts as an empty one: it has only its end. Extra columns are ignored.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), "held_out")
    counted = stored(word_counts(docs), "lm-words")
    tokens, distinct = counted.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.when(F.col("n") > 0, 1))).first()
    lattice, end = fit_lattice(counted, vocabulary_pieces(vocabulary))

    spare = DISCOUNT * distinct / tokens if tokens else 1.0

    def score_words(rows: Iterator[tuple]) -> Iterator[tuple]:
        for word, n in rows:
            score = math.log(spare) + (lattice.forward("▁" + word)[-1] if word else end)
            if n:
                own = math.log((n - DISCOUNT) / tokens)
                score = max(own, score) + math.log1p(math.exp(-abs(own - score)))
            yield word, n, score / math.log(10)

    scored = stored(map_rows(counted, score_words, "word string, n bigint, score double"), "lm-scores")
    held = {w: (math.log10(n + 1), int(n > 0), s) for w, n, s in scored.orderBy(F.desc("n"), "word").limit(HELD_WORDS).collect()}

    def sums(rows: Iterator[tuple]) -> Iterator[tuple]:
        """One row per text with the sums over held words, and one per other distinct word of it."""
        for doc_id, text, held_out in rows:
            words = Counter(tokens_of(text))
            base = known = score = 0
            for word, times in words.items():
                if found := held.get(word):
                    base, known, score = base + times * found[0], known + times * found[1], score + times * found[2]
                else:
                    yield doc_id, None, word, times, None, None, None
            yield doc_id, held_out, None, words.total(), float(base), known, float(score)

    parts = map_rows(docs, sums, "doc_id bigint, held_out boolean, word string, times bigint, base double, known bigint, score double")
    parts = stored(parts, "lm-parts")
    rare = (parts.filter("word is not null").select("doc_id", "word", "times").join(scored, "word")
            .groupBy("doc_id").agg(F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("base"),
                                   F.sum(F.when(F.col("n") > 0, F.col("times")).otherwise(0)).alias("known"),
                                   F.sum(F.col("times") * F.col("score")).alias("score"))
            .select(F.col("doc_id").alias("_id"), F.col("base").alias("_base"), F.col("known").alias("_known"), F.col("score").alias("_score")))
    whole = parts.filter("word is null").join(rare, F.col("doc_id") == F.col("_id"), "left")
    plus = lambda name: F.col(name) + F.coalesce(F.col(f"_{name}"), F.lit(0))
    return whole.select("doc_id", "held_out", F.col("times").alias("n_tokens"), plus("known").alias("n_known"),
                        F.lit(tokens).cast("bigint").alias("train_tokens"),
                        (plus("base") - F.col("times") * math.log10(tokens + distinct + 1)).alias("base_score"), plus("score").alias("score"))
