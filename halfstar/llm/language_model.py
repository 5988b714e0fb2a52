"""Scores of texts under a word model that is learned from the corpus itself."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.llm.tables import stored

BLOCK_BYTES = 16 << 20              # text that one task handles at a time
END = xxhash.xxh3_64_intdigest(b"\n")  # the token after the last word; no word is a line feed
WORDS, PAIRS, TRIPLES = 1, 2, 3
NO_ARC = 1.0                        # weights are logarithms of probabilities, so never above 0


def _tokens(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens of all texts, and the number of tokens of each text."""
    found = [np.empty(0, np.uint64)]
    for text in texts:
        words = (text or "").encode().lower().split()
        found.append(np.fromiter((*map(xxhash.xxh3_64_intdigest, words), END), np.uint64, len(words) + 1))
    return np.concatenate(found), np.array([len(f) for f in found[1:]], np.int64)


def _keys(tokens: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For words, pairs and triples of neighbours: the different keys, ascending, and each token's place among them.

    A token's pair and triple are those that end with it. What stands before a text is an end token, whichever text
    comes before it, so the keys don't depend on the order of the texts.
    """
    key = tokens
    for kind in (WORDS, PAIRS, TRIPLES):
        if kind > WORDS:
            history = np.concatenate([np.array([END], np.uint64), key[:-1]])
            history[np.cumsum(sizes) - sizes] = END
            key = history * np.uint64(0x9E3779B97F4A7C15) + tokens
            key = (key ^ (key >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
            key = (key ^ (key >> np.uint64(32))) & ~np.uint64(0xFF)
        yield kind, *np.unique(key, return_inverse=True)


def _packed(numbers: np.ndarray) -> bytes:
    """Whole numbers, byte by byte: the zeros at the top of small ones lie together and take no room."""
    return zstandard.compress(numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def _unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), np.uint8).reshape(8, -1).T.copy().view("<u8").ravel()


def _count_block(rows: pd.DataFrame, parts_log2: int) -> pd.DataFrame:
    """The block's keys with their counts in training texts, as one row for each range of keys."""
    tokens, sizes = _tokens(rows["text"].tolist())
    learn = np.repeat(rows["learn"].to_numpy(bool), sizes)
    out = []
    for kind, keys, place in _keys(tokens, sizes):
        if kind == TRIPLES:
            learn[np.cumsum(sizes) - sizes] = False  # the first token has one token before it
        n = np.bincount(place[learn], minlength=len(keys))
        part = (keys >> np.uint64(64 - parts_log2)).astype(np.int64) if parts_log2 else np.zeros(len(keys), np.int64)
        edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(keys)]
        out += [(rows["block"].iloc[0], kind, part[a], _packed(np.diff(keys[a:b], prepend=np.uint64(0))), _packed(n[a:b]))
                for a, b in zip(edges, edges[1:])]
    return pd.DataFrame(out, columns=["block", "kind", "part", "keys", "counts"])


def _sum_range(rows: pd.DataFrame) -> pd.DataFrame:
    """Each block's keys of one range again, with their counts over all blocks, and how many keys have which count.

    Counts over 1000 are rounded to the nearest power of 1.1 in that statistic, which keeps it short.
    """
    keys = [np.cumsum(_unpacked(k), dtype=np.uint64) for k in rows["keys"]]
    ends = np.cumsum([len(k) for k in keys])
    place = np.unique(np.concatenate(keys), return_inverse=True)[1]
    del keys
    totals = np.bincount(place, weights=np.concatenate([_unpacked(c) for c in rows["counts"]])).astype(np.int64)
    known = totals[totals > 0]
    seen, n_keys = np.unique(np.where(known > 1000, 1.1 ** np.round(np.log(known) / np.log(1.1)), known), return_counts=True)
    none = [[]] * (len(rows) - 1)
    return rows[["block", "kind", "part"]].assign(
        totals=[_packed(t) for t in np.split(totals[place], ends[:-1])], tokens=[int(totals.sum())] + [0] * len(none),
        seen=[seen.tolist(), *none], n_keys=[n_keys.tolist(), *none])


def _discount(seen: dict[float, int]) -> float:
    """What each count gives up for what training didn't show, from the keys seen once and twice."""
    once, twice = seen.get(1, 0), seen.get(2, 0)
    return once / (once + 2 * twice) if once and twice else 0.5


def _growth(histories: dict[float, int], followed: int) -> float:
    """The power g for which histories seen c times, with c ** g different followers each, have ``followed`` in all."""
    low, high = 0.0, 1.0
    for _ in range(40):
        g = (low + high) / 2
        low, high = (g, high) if sum(n * c ** g for c, n in histories.items()) < followed else (low, g)
    return low


def _arcs(words: np.ndarray, pairs: np.ndarray, triples: np.ndarray, model: dict) -> np.ndarray:
    """For each token of a text: the weights of the arcs for it from the empty state, from that of the last word and from
    that of the last two, and of the failure arcs of the last two states. Counts are those of training."""
    n, discount = model["tokens"], model["discount"]
    lower = np.where(words > 0, words - discount[WORDS], discount[WORDS] * model["types"]) / n
    arcs, failures = [np.log10(lower)], []
    for kind, counts, before in ((PAIRS, pairs, np.append(model["ends"], words[:-1])), (TRIPLES, triples, np.append(0, pairs[:-1]))):
        seen = np.maximum(before, 1)
        back = np.where(before > 0, discount[kind] * seen ** (model["growth"][kind] - 1.0), 1.0)
        lower = (1 - back) * counts / seen + back * lower
        arcs.append(np.where(counts > 0, np.log10(lower), NO_ARC))
        failures.append(np.log10(back))
    return np.stack(arcs + failures, axis=1)


def _walk(arcs: np.ndarray) -> float:
    """Carry the state through one text from left to right and add up the weights of the arcs taken.

    A state is the last two words, the last word or nothing. If it has no arc for a token, its failure arc leads to the
    state that forgets the oldest word. An arc leads to the longest state that training knows.
    """
    total, state = 0.0, 1  # the state is told by its number of words; a text starts after an end
    for at in range(0, len(arcs), 1 << 16):
        for word, pair, triple, fail_one, fail_two in arcs[at:at + (1 << 16)].tolist():
            if state == 2:
                if triple != NO_ARC:
                    total += triple
                    continue
                total += fail_two
            if pair != NO_ARC:
                total += pair
                state = 2
            else:
                total += fail_one + word
                state = 1  # the failure arc of a word that training doesn't know costs nothing
    return total


def score_texts(docs: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every whole text by a weighted back-off automaton, learned from the rows for which ``learn`` is true.

    A-Z are lower-cased, words end at ASCII white space, and every text ends with an end token. The states are all
    histories of up to two words that training has. Arcs are the words that followed them there, weighted by counts
    that are discounted and mixed with those of shorter histories. A state's failure arc is dearer, the more often the
    state was seen. The probabilities of all words and one unknown word add up to 1 in each state.

    Texts are dealt to blocks by a hash. Each block asks for the counts of its own words, pairs and triples, summed over
    all blocks, and builds the part of the automaton that its texts pass, so no task holds the whole model. Words
    are told apart by 64-bit hashes, pairs and triples by 56-bit ones: among 10^12 of them, one lookup in 70,000 finds
    the count of another.

    Returns ``doc_id``, ``learned`` (from this row), ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (the log10 probability by single words with one added to each count) and
    ``score`` (that of the model). A null text counts as empty and has the end token alone. Repeated rows count each
    time. If nothing is learned from, all scores are 0. An empty table gives an empty result.
    """
    # Ids pass through pandas as text, which keeps large integers next to nulls exact.
    rows = docs.select(F.col(f"`{id_col}`").cast("string").alias("id"), F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("text"),
                       F.coalesce(learn, F.lit(False)).alias("learn"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    parts_log2 = (blocks // 2).bit_length()
    dealt = rows.withColumn("block", F.pmod(F.xxhash64("id", "text"), F.lit(blocks)))

    counted = dealt.groupBy("block").applyInPandas(lambda pdf: _count_block(pdf, parts_log2),
                                                   "block long, kind int, part long, keys binary, counts binary")
    totals = stored(counted.groupBy("kind", "part").applyInPandas(
        _sum_range, "block long, kind int, part long, totals binary, tokens long, seen array<double>, n_keys array<long>"), "word-counts")
    n = totals.where(F.col("kind") == WORDS).agg(F.sum("tokens")).first()[0]
    if n is None:
        return _typed(_empty(rows), docs, id_col)
    seen: dict[int, dict[float, int]] = {WORDS: {}, PAIRS: {}, TRIPLES: {}}
    each = totals.select("kind", F.explode(F.arrays_zip("seen", "n_keys")).alias("of"))
    for r in each.groupBy("kind", "of.seen").agg(F.sum("of.n_keys").alias("n")).collect():
        seen[r["kind"]][r["seen"]] = r["n"]
    types = {kind: sum(counts.values()) for kind, counts in seen.items()}
    model = {
        "tokens": n, "types": types[WORDS], "ends": rows.where("learn").count(),
        "discount": {kind: _discount(counts) for kind, counts in seen.items()},
        "growth": {kind: _growth(seen[kind - 1], types[kind]) for kind in (PAIRS, TRIPLES)},
    }

    def score(texts: pd.DataFrame, counts: pd.DataFrame) -> pd.DataFrame:
        if texts.empty:
            return pd.DataFrame(columns=list(names))
        tokens, sizes = _tokens(texts["text"].tolist())
        counts = counts.sort_values(["kind", "part"])
        seen = {kind: np.concatenate([_unpacked(t) for t in counts.loc[counts["kind"] == kind, "totals"]]).astype(np.int64)[place]
                for kind, _, place in _keys(tokens, sizes)}
        first = np.cumsum(sizes) - sizes
        base = np.log10((seen[WORDS] + 1) / (n + model["types"] + 1))
        return pd.DataFrame({
            "doc_id": texts["id"], "learned": texts["learn"], "n_tokens": sizes,
            "n_known": np.add.reduceat((seen[WORDS] > 0).astype(np.int64), first), "train_tokens": n,
            "base_score": np.add.reduceat(base, first),
            "score": [_walk(_arcs(*[seen[kind][a:a + size] for kind in (WORDS, PAIRS, TRIPLES)], model)) if n else 0.0
                      for a, size in zip(first, sizes)]})

    names = _empty(rows).columns
    scored = (dealt.groupBy("block").cogroup(totals.select("block", "kind", "part", "totals").groupBy("block"))
              .applyInPandas(score, _empty(rows).schema))
    return _typed(scored, docs, id_col)


def _typed(scored: DataFrame, docs: DataFrame, id_col: str) -> DataFrame:
    return scored.withColumn("doc_id", F.col("doc_id").cast(docs.schema[id_col].dataType))


def _empty(rows: DataFrame) -> DataFrame:
    return rows.select(F.col("id").alias("doc_id"), F.col("learn").alias("learned"), *[F.lit(None).cast("long").alias(c) for c in (
        "n_tokens", "n_known", "train_tokens")], F.lit(None).cast("double").alias("base_score"), F.lit(None).cast("double").alias("score")).limit(0)
