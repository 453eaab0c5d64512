"""Language model by deleted interpolation, trained on and applied to a corpus.

A word's probability after the word before it mixes the frequency of the pair,
the frequency of the word and uniform shares. The mixture weights depend on how
often the word before was seen and are learned by expectation-maximisation on
counts of held-out documents. Every pair of words of the corpus is counted.

Most pairs occur once. A training text that asks for a pair knows that it occurs,
so pairs counted once need no row: what no table holds has a count of one.

Pairs are shuffled as packed numbers. A pair of common words is a number of 40
bits, of which 32 are sent; the bucket that it is sent to tells the others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.repeats import in_small_batches, key_filter, may_hold
from tarmac.llm.tables import stored
from tarmac.llm.words import word_hashes

#: Words and pairs, the most frequent ones, that reach every task; the others are joined.
_COMMON_WORDS = 1 << 20
_COMMON_PAIRS = 1 << 20
#: Texts whose words a task counts before it sends the counts.
_TEXTS_AT_ONCE = 1 << 10
#: Tokens that a task holds to count equal pairs before it sends them.
_COUNTED_AT_ONCE = 1 << 19
_WORD_BITS = 20
_PAIR_BITS = 2 * _WORD_BITS
#: Multiplying by an odd number deals pairs evenly over buckets and can be undone.
_MIX = 0x9E3779B97F4A7C15
_UNMIX = pow(_MIX, -1, 1 << 64)
_BUCKETS = 64
END = 0x5EED0FE4D
_PARTS = ("main", "held", "other")


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The tokens of all texts in a row, and how many each text has."""
    found = [np.append(word_hashes(t.as_py() or b""), np.uint64(END)) for t in texts]
    return np.concatenate([np.zeros(0, np.uint64), *found]), np.array([len(t) for t in found], np.int64)


def _placed(keys: np.ndarray, asked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each asked key stands among the sorted `keys`, and whether it does."""
    if not len(keys):
        return np.zeros(len(asked), np.int64), np.zeros(len(asked), bool)
    order = np.argsort(asked)  # neighbours are found faster
    place = np.empty(len(asked), np.int64)
    place[order] = np.searchsorted(keys, asked[order])
    place = np.minimum(place, len(keys) - 1)
    return place, keys[place] == asked


def _multiplied(numbers: np.ndarray, by: int) -> np.ndarray:
    """The product, of which the lowest 40 bits are kept."""
    return (numbers.view(np.uint64) * np.uint64(by)).view(np.int64) & ((1 << _PAIR_BITS) - 1)


def _pair_keys(tokens: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A key for each token and the one before it; a text starts after the end of another.

    Pairs of common words are numbered by their places in `words`, others have a
    hash below zero. Also returns the tokens' places and which are common.
    """
    place, common = _placed(words, tokens)
    before = np.roll(tokens, 1)
    exact = _multiplied((np.roll(place, 1) << _WORD_BITS) | place, _MIX)
    hashed = ((before << np.uint64(1)) | (before >> np.uint64(63))) ^ tokens | np.uint64(1 << 63)
    return np.where(common & np.roll(common, 1), exact, hashed.view(np.int64)), place, common


def _words_of(pair: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places of both words of pairs of common words."""
    places = _multiplied(pair, _UNMIX)
    return places >> _WORD_BITS, places & ((1 << _WORD_BITS) - 1)


def _bucket_bits(tokens: int) -> int:
    """Bits of the number of buckets: at most four million tokens each, on average."""
    return max(_PAIR_BITS - 32, (tokens >> 22).bit_length())


def _packed(pairs: np.ndarray, bits: int, columns: dict[str, np.ndarray], of_rare: dict[str, np.ndarray]) -> pa.RecordBatch:
    """One row for each bucket, with its pairs and what the columns hold for them.

    `of_rare` is kept for pairs with a hash only. The first column is sorted,
    so that it takes little room.
    """
    bucket = np.where(pairs < 0, ~(pairs & ((1 << bits) - 1)), pairs >> (_PAIR_BITS - bits))
    order = np.lexsort((next(iter(columns.values())), bucket))
    starts = np.flatnonzero(np.diff(bucket[order], prepend=np.iinfo(np.int64).min))
    buckets = bucket[order[starts]]
    places = np.split(order, starts[1:])[:len(starts)]
    keys = [(pairs[p] if b < 0 else pairs[p].astype(np.uint32)).tobytes() for b, p in zip(buckets, places)]
    return pa.RecordBatch.from_arrays(
        [pa.array(buckets), pa.array(keys, pa.binary()),
         *[pa.array([c[p].tobytes() for p in places], pa.binary()) for c in columns.values()],
         *[pa.array([c[p].tobytes() if b < 0 else b"" for b, p in zip(buckets, places)], pa.binary()) for c in of_rare.values()]],
        ["bucket", "pairs", *columns, *of_rare])


def _joined(rows: pa.Table, name: str, kind: type = np.int64) -> np.ndarray:
    return np.frombuffer(b"".join(rows[name].to_pylist()), kind)


def _pairs_of(rows: pa.Table, bits: int) -> np.ndarray:
    """The pairs in packed rows of one bucket."""
    bucket = rows["bucket"][0].as_py() if len(rows) else 0
    if bucket < 0:
        return _joined(rows, "pairs")
    return _joined(rows, "pairs", np.uint32).astype(np.int64) | (bucket >> (bits - _PAIR_BITS + 32) << 32)


def _sums() -> list[Column]:
    return [F.sum(c).alias(c) for c in _PARTS]


def _by_part(place: np.ndarray, part: np.ndarray, many: int) -> list[pa.Array]:
    return [pa.array(np.bincount(place[part == k], minlength=many)) for k in range(3)]


def _word_counts(docs: DataFrame) -> DataFrame:
    """How often each word occurs in the texts of (part, text), by part.

    Part 0 is learned from, part 1 held out for the weights and part 2 only scored.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(k, _TEXTS_AT_ONCE) for b in batches for k in range(0, b.num_rows, _TEXTS_AT_ONCE)):
            tokens, sizes = _tokens(batch.column(1))
            if len(tokens):
                part = np.repeat(batch.column(0).to_numpy(), sizes)
                words, place = np.unique(tokens, return_inverse=True)
                yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), *_by_part(place, part, len(words))], ["word", *_PARTS])

    return docs.mapInArrow(count, "word long, main long, held long, other long").groupBy("word").agg(*_sums())


def _pair_counts(docs: DataFrame, vocabulary, bits: int) -> DataFrame:
    """How often each word follows each other, by part. `before` and `word` name
    the two words where at least one is not common.

    A pair of common words met once, in part 0, goes without a row.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = {part: [] for part in range(len(_PARTS))}

        def counted(part: int) -> pa.RecordBatch:
            tokens, pairs = map(np.concatenate, zip(*held[part]))
            held[part].clear()
            pairs, first, counts = np.unique(pairs, return_index=True, return_counts=True)
            rows = _packed(pairs, bits, {"counts": counts}, {"before": tokens[first - 1], "word": tokens[first]})
            return pa.RecordBatch.from_arrays([*rows.columns, pa.array(np.full(len(rows), part, np.int32))], [*rows.schema.names, "part"])

        for batch in in_small_batches(batches):
            parts = batch.column(0).to_numpy()
            for part in np.unique(parts):
                tokens, _ = _tokens(batch.column(1).filter(pa.array(parts == part)))
                held[part].append((tokens, _pair_keys(tokens, vocabulary.value)[0]))
                if sum(len(t) for t, _ in held[part]) >= _COUNTED_AT_ONCE:
                    yield counted(part)
        yield from (counted(part) for part in held if held[part])

    def add_up(rows: pa.Table) -> pa.Table:
        part = np.repeat(rows["part"].to_numpy(), [len(c) // 8 for c in rows["counts"].to_pylist()])
        pairs, first, place = np.unique(_pairs_of(rows, bits), return_index=True, return_inverse=True)
        main, held, other = (np.bincount(place, np.where(part == k, _joined(rows, "counts"), 0), len(pairs)).astype(np.int64) for k in range(3))
        names = [pa.array(_joined(rows, c)[first]) if pairs[0] < 0 else pa.nulls(len(pairs), pa.int64()) for c in ("before", "word")]
        table = pa.table([pa.array(pairs), *names, *map(pa.array, (main, held, other))], ["pair", "before", "word", *_PARTS])
        return table.filter(pa.array((pairs < 0) | (main != 1) | (held + other > 0)))

    packed = docs.mapInArrow(pack, "bucket long, pairs binary, counts binary, before binary, word binary, part int")
    return packed.groupBy("bucket").applyInArrow(add_up, "pair long, before long, word long, main long, held long, other long")


def _frequent(table: DataFrame, most: int) -> Column:
    """Whether a row is among the most frequent ones; true for at most `most` rows."""
    total = sum((F.col(c) for c in _PARTS), F.lit(0))
    steps = table.groupBy(F.least(total, F.lit(1 << 12)).alias("total")).count().toPandas().sort_values("total", ascending=False)
    fits = steps["total"][steps["count"].cumsum() <= most]
    everything = table.agg(F.coalesce(F.sum(total), F.lit(0))).first()[0]
    return total >= (int(fits.min()) if len(fits) else everything / most)


def mixture_weights(estimates: np.ndarray, counts: np.ndarray, bucket: np.ndarray, buckets: int, rounds: int = 25) -> np.ndarray:
    """Weights per bucket under which held-out `counts` are likeliest.

    `estimates` has a row per event and a column per model. A bucket without
    held-out events keeps equal weights.
    """
    models = estimates.shape[1]
    weights = np.full((buckets, models), 1 / models)
    for _ in range(rounds):
        share = estimates * weights[bucket]
        share *= (counts / np.maximum(share.sum(1), 1e-300))[:, None]
        sums = np.stack([np.bincount(bucket, share[:, m], buckets) for m in range(models)], 1) + 1e-3
        weights = sums / sums.sum(1, keepdims=True)
    return weights


def _estimates(pair: np.ndarray, before: np.ndarray, word: np.ndarray, tokens: int, kinds: int) -> np.ndarray:
    """A word's probability by its pair, by itself, among all types, and as the type of all unseen words."""
    alone = word / max(tokens, 1)
    return np.stack([np.where(before > 0, pair / np.maximum(before, 1), alone), alone,
                     np.full(len(word), 1 / (kinds + 1)), (word == 0).astype(float)], 1)


def _bucket(before: np.ndarray) -> np.ndarray:
    return np.log2(before + 1.0).astype(np.int64)


def _learned_weights(pairs: DataFrame, word_counts, tokens: int, kinds: int) -> np.ndarray:
    """Mixture weights per bucket of contexts, from all held-out pairs.

    `word_counts` tells how often common words occur; `pairs` tells it of others.

    Pairs whose estimates agree within a tenth are added up first, so that the
    number of events does not grow with the corpus.
    """
    names = ["by_pair", "alone", "uniform", "unseen"]

    def events(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pair, main, held, *counts = (c.to_numpy() for c in batch.columns)
            before, word = counts if not len(word_counts.value) else (
                np.where(pair < 0, count, word_counts.value[np.where(pair < 0, 0, place)]) for count, place in zip(counts, _words_of(pair)))
            estimates = _estimates(main, before, word, tokens, kinds)
            steps = np.round(4 * np.log2(estimates[:, :2] + 1e-18)).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c) for c in (_bucket(before), *steps.T, held, *(estimates * held[:, None]).T)],
                ["bucket", "pair_step", "alone_step", "held", *names])

    kinds_of = "bucket long, pair_step long, alone_step long, held long, " + ", ".join(f"{n} double" for n in names)
    found = pairs.where("held > 0").select("pair", "main", "held", "before_main", "word_main").mapInArrow(events, kinds_of).groupBy(
        "bucket", "pair_step", "alone_step").agg(F.sum("held").alias("n"), *((F.sum(n) / F.sum("held")).alias(n) for n in names)).toPandas()
    bucket = found["bucket"].to_numpy(np.int64)
    weights = mixture_weights(found[names].to_numpy(float), found["n"].to_numpy(float), bucket, _BUCKETS)
    if not len(bucket):
        return weights
    # Contexts more frequent than any held-out one are weighted like the nearest below.
    known = np.unique(bucket)
    return weights[known[np.maximum(np.searchsorted(known, np.arange(_BUCKETS), "right") - 1, 0)]]


def _rare_pairs(pairs: DataFrame, words: DataFrame) -> DataFrame:
    """Pairs with a word that is not common, with how often both words occur in part 0 and in part 1."""
    of_word, of_before = (words.select(F.col("word").alias(c), F.col("main").alias(f"{c}_main"), F.col("held").alias(f"{c}_held"))
                          for c in ("word", "before"))
    return pairs.where("pair < 0").join(of_word, "word").join(of_before, "before").select(
        "pair", *_PARTS, *[f"{w}_{p}" for w in ("before", "word") for p in ("main", "held")])


def score_texts(docs: DataFrame, trains: Column, held: Column) -> DataFrame:
    """Log10 probability of every text under a model learned from the corpus.

    `docs` needs doc_id and text; other columns are ignored. `trains` tells
    which documents are learned from, `held` which of those choose the mixture
    weights; the final counts use both. Tokens are the words in lower case
    (A-Z) and one end per text, so that null and empty texts have one token.
    All words never seen in training share one type. Returns doc_id, n_tokens,
    n_known (tokens seen in training), train_tokens, base_score (add-one
    unigram model) and score. Rows without a doc_id are ignored, and texts with
    the same doc_id count as one. With no training documents all estimates are uniform.
    """
    share = docs.sparkSession.sparkContext.broadcast
    docs = docs.select(
        F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"),
        F.when(trains & held, 1).when(trains, 0).otherwise(2).alias("part")).where("doc_id is not null")
    words = stored(_word_counts(docs.select("part", "text")), "vocabulary")
    frequent = words.where(_frequent(words, _COMMON_WORDS)).toArrow()
    order = np.argsort(frequent["word"].to_numpy().view(np.uint64))
    vocabulary = share(frequent["word"].to_numpy().view(np.uint64)[order])
    main_counts, word_counts = (share(c[order]) for c in (frequent["main"].to_numpy(), frequent["main"].to_numpy() + frequent["held"].to_numpy()))

    seen = F.col("main") + F.col("held")
    sizes = words.agg(*(F.coalesce(c, F.lit(0)) for c in (
        F.sum("main"), F.sum(seen), F.sum(seen + F.col("other")), F.count_if(F.col("main") > 0), F.count_if(seen > 0)))).first()
    in_main, tokens, all_tokens, main_kinds, kinds = map(int, sizes)
    bits = _bucket_bits(all_tokens)
    counted = stored(_pair_counts(docs.select("part", "text"), vocabulary, bits), "word-pairs")
    rare = stored(_rare_pairs(counted, words), "rare-pairs")
    weights = _learned_weights(counted.where("pair >= 0").unionByName(rare, allowMissingColumns=True).fillna(0), main_counts, in_main, main_kinds)

    def mixed(pair: np.ndarray, before: np.ndarray, word: np.ndarray) -> np.ndarray:
        return np.log10((_estimates(pair, before, word, tokens, kinds) * weights[_bucket(before)]).sum(1))

    def mixed_common(pair: np.ndarray, count: np.ndarray) -> np.ndarray:
        return mixed(count, *(word_counts.value[place] for place in _words_of(pair)))

    exact = counted.where("pair >= 0").select("pair", seen.alias("seen"), _frequent(counted, _COMMON_PAIRS).alias("common"))
    frequent = exact.where("common").toArrow().sort_by("pair")
    keys = frequent["pair"].to_numpy()
    shared = share((keys, mixed_common(keys, frequent["seen"].to_numpy())))
    others = exact.where("not common").select("pair", "seen", *[F.lit(0).cast("long").alias(c) for c in ("before", "word")]).union(
        rare.select("pair", seen, F.col("before_main") + F.col("before_held"), F.col("word_main") + F.col("word_held")))
    bitmap = share(key_filter(others.where("pair >= 0").select(F.shiftleft("pair", 64 - _PAIR_BITS).alias("key"))))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pair, *counts = (c.to_numpy() for c in batch.columns)
            yield _packed(pair, bits, {"seen": counts[0]}, dict(zip(("before", "word"), counts[1:])))

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Pairs to look up for the texts, and a row with what is known of the texts at once."""
        keys, scores = shared.value
        for batch in in_small_batches(batches):
            found, sizes = _tokens(batch.column(1))
            if not len(found):
                continue
            ids, text = batch.column(0).to_numpy(), np.repeat(np.arange(len(sizes)), sizes)
            asked, words, _ = _pair_keys(found, vocabulary.value)
            place, known = _placed(keys, asked)
            once = ~known & (asked >= 0) & (batch.column(2).to_numpy()[text] == 0) & ~may_hold(bitmap.value, asked << (64 - _PAIR_BITS))
            totals, seen = np.zeros(len(asked)), np.zeros(len(asked), np.int64)
            totals[known] = scores[place[known]]
            totals[once] = mixed_common(asked[once], np.ones(np.count_nonzero(once)))
            exact = asked >= 0
            seen[exact] = word_counts.value[words[exact]]
            sums = [np.bincount(text, c, len(sizes)) for c in (seen > 0, np.log10(seen + 1.0), totals)]
            rest = ~known & ~once
            rows = _packed(asked[rest], bits, {"docs": ids[text[rest]]}, {})
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array([b""] * len(rows), pa.binary())], [*rows.schema.names, "texts"])
            texts = np.stack([ids, sizes, *[c.view(np.int64) for c in sums]], 1)
            yield pa.RecordBatch.from_arrays([pa.array([int(ids[0]) % (1 << bits)]), *[pa.array([c], pa.binary()) for c in (b"", b"", texts.tobytes())]],
                                             [*rows.schema.names, "texts"])

    def answer(table: pa.Table, rows: pa.Table) -> pa.Table:
        """Sums for each text over the pairs of one bucket. A pair of common words without a row occurs once."""
        asked, held_pairs = _pairs_of(rows, bits), _pairs_of(table, bits)
        order = np.argsort(held_pairs)
        place, found = _placed(held_pairs[order], asked)
        place = np.append(order, len(order))[np.where(found, place, len(order))]
        count = np.append(_joined(table, "seen"), 1)[place]
        if len(asked) and asked[0] < 0:
            before, word = (np.append(_joined(table, c), 0)[place] for c in ("before", "word"))
            known, base, total = word > 0, np.log10(word + 1.0), mixed(count, before, word)
        else:
            known, base, total = np.zeros(len(asked)), np.zeros(len(asked)), mixed_common(asked, count)
        ids, text = np.unique(_joined(rows, "docs"), return_inverse=True)
        texts = _joined(rows, "texts").reshape(-1, 5).T
        sums = [np.append(np.bincount(text, c, len(ids)), t.view(float)) for c, t in zip((known, base, total), np.ascontiguousarray(texts[2:]))]
        return pa.table([np.append(ids, texts[0]), np.append(np.zeros(len(ids), np.int64), texts[1]), *sums], ["doc_id", "tokens", "known", "base", "score"])

    table = others.mapInArrow(pack, "bucket long, pairs binary, seen binary, before binary, word binary")
    wanted = docs.select("doc_id", "text", "part").mapInArrow(ask, "bucket long, pairs binary, docs binary, texts binary")
    return table.groupBy("bucket").cogroup(wanted.groupBy("bucket")).applyInArrow(
        answer, "doc_id long, tokens long, known double, base double, score double").groupBy("doc_id").agg(
        F.sum("tokens").alias("n_tokens"), F.sum("known").cast("long").alias("n_known"), F.sum("base").alias("base"), F.sum("score").alias("score")).select(
        "doc_id", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("base") - F.col("n_tokens") * float(np.log10(tokens + kinds + 1))).alias("base_score"), "score")
