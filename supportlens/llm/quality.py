"""Judges text quality by its perplexity under a model of trusted text.

The model is an interpolated modified Kneser-Ney model over three whole words, each
known by a hash; runs of punctuation count as words. Its counts lie in shards, dealt by
pairs of words: a pair's shard knows the words that follow it, with their counts, and how
many words precede it. What concerns one word is a table of words. All of these grow
with the trusted text, from which they are made first and saved. Documents lie in blocks;
a block asks the shards about its distinct pairs and the words that follow them. As
questions take more room than texts, the blocks are scored in several parts, one after another.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, functions as F

from supportlens import session
from supportlens.llm import rows, words

BLOCK_BYTES = 8 << 20
SHARD_BYTES = 16 << 20
#: The questions of so many parts of the blocks never lie on disk together.
PARTS = 8
#: So many frequent words are spelled with two bytes, of which one value means any other word.
COMMON_WORDS = (1 << 16) - 1
#: One trusted document in a hundred deviates more than the threshold.
TRUSTED_QUANTILE = 0.99
#: One trusted document in so many is not learned from but sets the thresholds.
CALIBRATION_SHARE = 5
#: Fewer of those give no median of their language.
LEAST_FOR_MEDIAN = 20
#: The threshold of one length, or of a language's texts of it, counts as much as the wider one at so many of those.
EVEN_WEIGHT = 100

_MARKS = words.NOT_SPACE & ~words.ALPHANUMERIC
_LOW = np.uint64(0xFFFFFFFF)
_NONE = np.zeros(0, dtype=np.uint32)


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compresses texts, as each travels once."""
    for batch in batches:
        packed = [None if text is None else zlib.compress(text.encode(), 4) for text in batch.column("text").to_pylist()]
        yield batch.set_column(batch.schema.get_field_index("text"), "text", pa.array(packed, pa.binary()))


def _unpacked(packed: pa.Scalar) -> bytes | None:
    return zlib.decompress(packed.as_py()) if packed.is_valid else None


def _texts(column: pa.ChunkedArray) -> Iterator[words.Texts]:
    """The texts (null as empty), a few megabytes unpacked at a time."""
    first, size, some = 0, 0, []
    for packed in column:
        some.append(_unpacked(packed) or b"")
        size += len(some[-1])
        if size >= words.SLICE_BYTES:
            for texts in words.text_slices(pa.array(some, pa.large_binary()).cast(pa.large_string())):
                yield words.Texts(first + texts.first, texts.data, texts.offsets)
            first, size, some = first + len(some), 0, []
    for texts in words.text_slices(pa.array(some, pa.large_binary()).cast(pa.large_string())):
        yield words.Texts(first + texts.first, texts.data, texts.offsets)


def word_runs(texts: words.Texts) -> tuple[np.ndarray, np.ndarray]:
    """32-bit hashes of the words and runs of punctuation of each text after two zeros for its start, and the text of each."""
    plain, marks = words.split_words(texts, words.ALPHANUMERIC), words.split_words(texts, _MARKS)
    starts = np.concatenate([plain.starts, marks.starts])
    order = np.argsort(starts, kind="stable")
    hashes = np.concatenate([plain.hashes, marks.hashes])[order] >> np.uint64(32)
    owner = np.concatenate([plain.owner(), marks.owner()])[order]
    found = np.zeros(len(hashes) + 2 * len(texts), dtype=np.uint64)
    found[np.arange(len(hashes)) + 2 * (owner + 1)] = np.maximum(hashes, 1)
    return found, np.repeat(np.arange(len(texts)), np.bincount(owner, minlength=len(texts)) + 2)


class _Grams:
    """The runs of three words in the texts of one block, by the numbers of their distinct pairs and words.

    ``common`` lists frequent words, which messages spell shorter than others; they come first.
    """

    def __init__(self, column: pa.ChunkedArray, common: np.ndarray = _NONE):
        runs, owners = [np.zeros(0, dtype=np.uint32)], [np.zeros(0, dtype=np.int32)]
        for texts in _texts(column):
            run, owner = word_runs(texts)
            runs.append(run.astype(np.uint32))
            owners.append((owner + texts.first).astype(np.int32))
        run = np.concatenate(runs)
        use = np.flatnonzero(run)
        self.owner = np.concatenate(owners)[use]
        found, place = _distinct(run)
        codes = _codes(found, common)
        order = np.argsort(codes, kind="stable")
        self.words, self.codes, self.rare = found[order], codes[order], len(common)
        place = _ranks(order)[place]
        self.a, self.b, self.c = (place[use - k] for k in (2, 1, 0))
        # Each pair is looked up once, though it follows one word and precedes another.
        first = np.zeros(len(run), dtype=bool)
        first[use - 2] = first[use - 1] = True
        first = np.flatnonzero(first)
        self.ends, place[first] = _distinct_pairs(place[first], place[first + 1])
        self.pairs = _pair_keys(self.words[self.ends >> 32], self.words[self.ends & 0xFFFFFFFF])
        self.before, self.after = place[use - 2], place[use - 1]

    def spelled(self, word: np.ndarray, ascending: bool = False) -> bytes:
        """Words by their numbers, as places in the list of common ones, and hashes for the others."""
        return _spelled(self.codes[word], self.words[word], self.rare, ascending)


def _distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ones of some numbers, and the place of each number among them."""
    bits = len(values).bit_length()
    if not len(values) or int(values.max()).bit_length() + bits > 64:
        return np.unique(values, return_inverse=True)
    # Sorting numbers together with their places is faster than sorting places by them.
    both = np.sort(values.astype(np.uint64) << np.uint64(bits) | np.arange(len(values), dtype=np.uint64))
    at = (both & np.uint64((1 << bits) - 1)).astype(np.int64)
    both >>= np.uint64(bits)
    new = np.concatenate([[True], both[1:] != both[:-1]])
    place = np.empty(len(values), dtype=np.int64)
    place[at] = np.cumsum(new) - 1
    return both[new].astype(values.dtype), place


def _distinct_pairs(first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The same for pairs of numbers, the first one in the upper half."""
    size = int(second.max(initial=0)) + 1
    found, place = _distinct(first * size + second)
    return found // size << 32 | found % size, place


def _codes(found: np.ndarray, common: np.ndarray) -> np.ndarray:
    """The places of words in the list of common ones, its length for others."""
    by_word = np.argsort(common)
    return _looked_up(common[by_word], by_word, found, len(common)).astype(np.uint16)


def _spelled(codes: np.ndarray, found: np.ndarray, rare: int, ascending: bool = False) -> bytes:
    listed = _squeezed(codes, ascending)
    return len(listed).to_bytes(8, "little") + listed + _squeezed(found[codes == rare], ascending)


def _ranks(order: np.ndarray) -> np.ndarray:
    """Where each element comes in an order."""
    ranks = np.empty(len(order), dtype=np.int64)
    ranks[order] = np.arange(len(order))
    return ranks


def _pair_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return words.mixed(first.astype(np.uint64) << np.uint64(32) | second)


def _pair_shards(pairs: np.ndarray, shards: int) -> np.ndarray:
    return ((pairs >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).astype(np.int32)


def _squeezed(values: np.ndarray, ascending: bool = False) -> bytes:
    """Numbers compressed by the places of their bytes; ascending ones as differences."""
    if ascending:
        values = np.diff(values, prepend=values.dtype.type(0))
    raw = values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()
    return len(raw).to_bytes(8, "little") + pa.compress(raw, "zstd", asbytes=True)


def _numbers(row: bytes, kind: type, ascending: bool = False) -> np.ndarray:
    raw = np.frombuffer(pa.decompress(row[8:], int.from_bytes(row[:8], "little"), "zstd"), dtype=np.uint8)
    values = np.ascontiguousarray(raw.reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()
    return np.cumsum(values, dtype=kind) if ascending else values


def _read_words(row: bytes, common: np.ndarray, ascending: bool = False) -> np.ndarray:
    """The hashes of words that a block has spelled."""
    end = 8 + int.from_bytes(row[:8], "little")
    codes = _numbers(row[8:end], np.uint16, ascending)
    found = np.append(common, np.uint32(0))[codes]
    found[codes == len(common)] = _numbers(row[end:], np.uint32, ascending)
    return found


def _whole(part: pa.Table, name: str, kind: type) -> np.ndarray:
    """The numbers of all rows, one row after another."""
    return np.concatenate([np.zeros(0, dtype=kind), *[_numbers(row, kind) for row in part[name].to_pylist()]])


_MESSAGE = "shard int, block int, firsts binary, seconds binary, sizes binary, words binary, counts binary"
#: In place of a block: the words before the pairs of trusted text.
_BEFORE = -1


def _messages(
    block: int, grams: _Grams, pair: np.ndarray, word: np.ndarray, shards: int, counted: np.ndarray | bool, every: bool = True
) -> pa.Table:
    """Per shard its pairs, each with its distinct words and how many of their occurrences are ``counted``.

    The numbers ``pair`` and ``word`` say which occur together. Pairs without words are left out unless ``every`` one is told.
    """
    shard = _pair_shards(grams.pairs, shards)
    order = np.argsort(shard, kind="stable")
    codes, place = _distinct_pairs(_ranks(order)[pair], word)
    counts = np.bincount(place[np.broadcast_to(counted, place.shape)], minlength=len(codes)).astype(np.int32)
    sizes = np.bincount(codes >> 32, minlength=len(order)).astype(np.int32)
    if not every:
        order, sizes = order[sizes > 0], sizes[sizes > 0]
    cuts = np.searchsorted(shard[order], np.arange(shards + 1))
    first = np.concatenate([[0], np.cumsum(sizes)])[cuts]
    found = []
    for k in np.flatnonzero(np.diff(cuts)):
        ends, inner = grams.ends[order[cuts[k] : cuts[k + 1]]], slice(first[k], first[k + 1])
        spelled = grams.spelled(ends >> 32, True), grams.spelled(ends & 0xFFFFFFFF)
        found.append((k, block, *spelled, _squeezed(sizes[cuts[k] : cuts[k + 1]]), grams.spelled(codes[inner] & 0xFFFFFFFF), _squeezed(counts[inner])))
    types = [pa.int32(), pa.int32(), *[pa.binary()] * 5]
    columns = list(zip(*found)) or [()] * 7
    return pa.table([pa.array(x, t) for x, t in zip(columns, types)], names=["shard", "block", "firsts", "seconds", "sizes", "words", "counts"])


def _keys(pair: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Hashes of pairs with a word each."""
    return words.mixed(pair + words.mixed(word.astype(np.uint64)))


def _pairs(message: dict, common: np.ndarray) -> np.ndarray:
    return _pair_keys(_read_words(message["firsts"], common, True), _read_words(message["seconds"], common))


def _grouped(part: pa.Table, common: np.ndarray = _NONE) -> tuple[np.ndarray, np.ndarray]:
    """The words in messages, and the pair of each."""
    pairs, own = [np.zeros(0, dtype=np.uint64)], [np.zeros(0, dtype=np.uint32)]
    for message in part.to_pylist():
        pairs.append(np.repeat(_pairs(message, common), _numbers(message["sizes"], np.int32)))
        own.append(_read_words(message["words"], common))
    return np.concatenate(pairs), np.concatenate(own)


def discounts(count_of_counts: Sequence[float]) -> np.ndarray:
    """What to take from counts of 0, 1, 2 and more, by how many n-grams occur 1, 2, 3 and 4 times."""
    n = np.maximum(1, np.asarray(count_of_counts, dtype=float))
    y = n[0] / (n[0] + 2 * n[1])
    own = [k + 1 - (k + 2) * y * n[k + 1] / n[k] for k in range(3)]
    return np.concatenate([[0], np.clip(own, 0.1, [0.9, 1.8, 2.7])])


def _taken(counts: np.ndarray, discount: np.ndarray) -> np.ndarray:
    return discount[np.minimum(counts, 3)]


def _looked_up(keys: np.ndarray, values: np.ndarray, asked: np.ndarray, missing: float) -> np.ndarray:
    """The values of sorted ``keys`` that are asked for."""
    if not len(keys):
        return np.full(len(asked), missing)
    at, known = _places(keys, asked)
    return np.where(known, values[at], missing)


def _places(keys: np.ndarray, asked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where sorted ``keys`` have what is asked for, and whether they do."""
    if not len(keys):
        return np.zeros(len(asked), dtype=np.int64), np.zeros(len(asked), dtype=bool)
    at = np.minimum(np.searchsorted(keys, asked), len(keys) - 1)
    return at, keys[at] == asked


_MODEL = "shard int, firsts binary, seconds binary, sizes binary, words binary, counts binary, preceded binary"


def _learned(part: pa.Table, common: np.ndarray) -> pa.Table:
    """What the messages of trusted texts tell a shard: its pairs, the words that follow each with their counts, and how many precede it."""
    after = pa.array(part["block"].to_numpy() != _BEFORE)
    pair, word = _grouped(part.filter(after), common)
    keys, first, place = np.unique(_keys(pair, word), return_index=True, return_inverse=True)
    counts = np.bincount(place, weights=_whole(part.filter(after), "counts", np.int32), minlength=len(keys)).astype(np.int32)
    pair, word = pair[first], word[first]
    other, begins = _grouped(part.filter(pc.invert(after)), common)
    once = np.unique(_keys(other, begins), return_index=True)[1]
    seen, preceded = np.unique(other[once], return_counts=True)
    pairs = np.union1d(pair, seen)
    ends = words.unmixed(pairs)
    firsts, seconds = (ends >> np.uint64(32)).astype(np.uint32), (ends & _LOW).astype(np.uint32)
    codes = _codes(firsts, common)
    order = np.lexsort((ends, codes))
    own = _ranks(order)[np.searchsorted(pairs, pair)]
    by_pair = np.lexsort((word, own))
    columns = [
        _spelled(codes[order], firsts[order], len(common), True),
        _spelled(_codes(seconds, common)[order], seconds[order], len(common)),
        _squeezed(np.bincount(own, minlength=len(pairs)).astype(np.int32)),
        _spelled(_codes(word, common)[by_pair], word[by_pair], len(common)),
        _squeezed(counts[by_pair]),
        _squeezed(_looked_up(seen, preceded, pairs[order], 0).astype(np.int32)),
    ]
    names = ["firsts", "seconds", "sizes", "words", "counts", "preceded"]
    return pa.table([part["shard"].slice(0, 1), *[pa.array([x], pa.binary()) for x in columns]], names=["shard", *names])


_COUNTS = ["n", "n_1", "n_2", "n_3", "total"]


def _word_counts(shard: dict, common: np.ndarray) -> pa.Table:
    """How many pairs end in each word, and of those that begin with it how many are preceded by 1, 2 and more words, and by how many in all.

    Rows without a word count the runs of three words and the pairs by how often they occur.
    """
    preceded = _numbers(shard["preceded"], np.int32)
    seen = preceded > 0
    preceded = preceded[seen]
    firsts, seconds = _read_words(shard["firsts"], common, True)[seen], _read_words(shard["seconds"], common)[seen]
    known, place = np.unique(np.concatenate([firsts, seconds]), return_inverse=True)
    first, last = place[: len(firsts)], place[len(firsts) :]
    n = [np.bincount(last, minlength=len(known))]
    n += [np.bincount(first[some], minlength=len(known)) for some in (preceded == 1, preceded == 2, preceded > 2)]
    n.append(np.bincount(first, weights=preceded, minlength=len(known)))
    tops = [[(x == k).sum() for k in (1, 2, 3, 4)] + [0] for x in (_numbers(shard["counts"], np.int32), preceded)]
    columns = [pa.array(np.concatenate([x, [a, b]]).astype(np.int64)) for x, a, b in zip(n, *tops)]
    return pa.table([pa.array(np.concatenate([known.astype(np.int64), [-1, -2]])), *columns], names=["word", *_COUNTS])


#: Of three words their count; of a pair the count of all that follow, how many follow once, twice and more often, and how many precede.
_ANSWERS = ["counts", "totals", "once", "twice", "often", "preceded"]


def _answers(asked: pa.Table, model: pa.Table, common: np.ndarray) -> pa.Table:
    """Per block the counts that it asks a shard for."""
    pairs, keys, follow = np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.uint64), [np.zeros(0, dtype=np.int64)] * 5
    counts = np.zeros(0, dtype=np.int32)
    for shard in model.to_pylist():
        pairs, sizes, counts = _pairs(shard, common), _numbers(shard["sizes"], np.int32), _numbers(shard["counts"], np.int32)
        own = np.repeat(np.arange(len(pairs)), sizes)
        keys = _keys(pairs[own], _read_words(shard["words"], common))
        follow = [np.bincount(own, weights=x, minlength=len(pairs)) for x in (counts, counts == 1, counts == 2, counts > 2)]
        order, by_pair = np.argsort(keys), np.argsort(pairs)
        keys, counts, pairs = keys[order], counts[order], pairs[by_pair]
        follow = [x[by_pair] for x in (*follow, _numbers(shard["preceded"], np.int32))]
    told = []
    for message in asked.to_pylist():
        wanted = _pairs(message, common)
        own = _keys(np.repeat(wanted, _numbers(message["sizes"], np.int32)), _read_words(message["words"], common))
        at, known = _places(pairs, wanted)
        values = [_looked_up(keys, counts, own, 0), *[np.where(known, x[at], 0) if len(x) else np.zeros(len(wanted)) for x in follow]]
        told.append((message["shard"], message["block"], *[_squeezed(x.astype(np.int32)) for x in values]))
    types = [pa.int32(), pa.int32(), *[pa.binary()] * 6]
    return pa.table([pa.array(x, t) for x, t in zip(list(zip(*told)) or [()] * 8, types)], names=["shard", "block", *_ANSWERS])


def _common_words(part: pa.Table) -> pa.Table:
    """The most frequent words of some texts, the first ones first."""
    found = [np.zeros(0, dtype=np.uint64), *[word_runs(texts)[0] for texts in words.text_slices(part["text"])]]
    word, n = np.unique(np.concatenate(found), return_counts=True)
    return pa.table({"word": word[np.argsort(-n, kind="stable")][:COMMON_WORDS].astype(np.int64)})


def score_documents(docs: DataFrame, trusted: DataFrame, keep: Sequence[str] | None = None) -> DataFrame:
    """Mean surprise of each document's words under a model of the trusted documents.

    ``trusted`` has the doc_id of each trusted document; one in CALIBRATION_SHARE is not
    learned from. Returns doc (the columns ``keep``, default all), calibration (whether it
    is one of those), n_words (runs of punctuation included) and surprise, in bits a word;
    two to its power is the perplexity. Texts without words, null included, have None.
    The result is saved in the shared folder. ``docs`` is read once for each part.
    """
    spark = docs.sparkSession
    size = rows.text_bytes(docs)
    blocks, shards = 1 + size // BLOCK_BYTES, 1 + size // SHARD_BYTES
    doc_id = docs["doc_id"].cast("long")
    text = docs["text"].cast("string")
    carried = list(docs.columns if keep is None else keep)
    row = rows.row_type(docs.select(rows.as_struct(docs, carried)))
    # A carried text travels once, apart from its row.
    apart = "text" in carried and len(carried) > 1 and docs.schema["text"].dataType.simpleString() == "string"
    placed = docs.select(
        rows.as_struct(docs, [name for name in carried if not apart or name != "text"]),
        doc_id.alias("doc_id"),
        text.alias("text"),
        F.pmod(F.xxhash64(F.coalesce(doc_id, F.xxhash64(text))), F.lit(blocks)).cast("int").alias("block"),
    )
    # Any list of words gives the same scores; that of one block makes messages short.
    listed = placed.where("block = 0").select("block", "text").groupBy("block").applyInArrow(_common_words, "word long")
    common = np.array([word for (word,) in listed.collect()], dtype=np.uint32)
    parts = min(PARTS, blocks)

    def by_block(placed: DataFrame) -> GroupedData:
        return placed.mapInArrow(_packed, f"doc {rows.row_type(placed)}, doc_id long, text binary, block int").groupBy("block")

    ids = trusted.select(trusted["doc_id"].cast("long").alias("doc_id")).where("doc_id is not null").distinct()
    ids = ids.select(
        "doc_id",
        F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).cast("int").alias("block"),
        (F.pmod(F.hash("doc_id"), F.lit(CALIBRATION_SHARE)) == 0).alias("calibration"),
    )

    def chosen(part: pa.Table, known: pa.Table, calibration: bool) -> np.ndarray:
        known = known.filter(known["calibration"] if calibration else pc.invert(known["calibration"]))
        return np.isin(part["doc_id"].fill_null(-1).to_numpy(), known["doc_id"].to_numpy()) & part["doc_id"].is_valid().to_numpy()

    def learn_from(part: pa.Table, known: pa.Table) -> pa.Table:
        """The trusted texts of a block in one row."""
        own = part["text"].filter(pa.array(chosen(part, known, False))).drop_null().to_pylist()
        return pa.table({"texts": pa.array([own] if own else [], pa.list_(pa.binary()))})

    def tell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """How often trusted texts have their runs of three words, and what precedes their pairs."""
        for batch in batches:
            for texts in batch.column("texts"):
                grams = _Grams(pa.chunked_array([texts.values]), common)
                yield from _messages(0, grams, grams.before, grams.c, shards, True, every=False).to_batches()
                yield from _messages(_BEFORE, grams, grams.after, grams.a, shards, False, every=False).to_batches()

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.to_pylist():
                yield from _word_counts(shard, common).to_batches()

    def saved(df: DataFrame, purpose: str) -> DataFrame:
        with session.shuffles_freed(spark):
            return session.saved(df, purpose)

    nameless = placed.select(F.struct("doc_id").alias("doc"), "doc_id", "text", "block")
    texts = saved(by_block(nameless).cogroup(ids.groupBy("block")).applyInArrow(learn_from, "texts array<binary>"), "trusted")
    model = texts.mapInArrow(tell, _MESSAGE).groupBy("shard").applyInArrow(lambda part: _learned(part, common), _MODEL)
    model = saved(model, "model")
    table = model.mapInArrow(count_words, f"word long, {', '.join(name + ' long' for name in _COUNTS)}")
    table = saved(table.groupBy("word").agg(*[F.sum(name).alias(name) for name in _COUNTS]), "words")
    n, is_word = F.col("n"), F.col("word") >= 0
    figures = [F.sum(F.when(F.col("word") == k, F.col(name))) for k in (-1, -2) for name in _COUNTS]
    figures += [F.count(F.when(is_word & (n == k), 1)) for k in (1, 2, 3, 4)]
    figures += [F.sum(F.when(is_word, n)), F.count(F.when(is_word & (n > 2), 1))]
    figures = list(table.agg(*[F.coalesce(x, F.lit(0)) for x in figures]).first())
    table = table.withColumn("shard", F.shiftright(F.col("word") * shards, 32).cast("int"))
    known_to_shards = model.unionByName(table.where("word >= 0"), allowMissingColumns=True).groupBy("shard")

    def ask(part: pa.Table) -> pa.Table:
        """Asks about all runs of three words, and in messages without pairs about all words."""
        grams = _Grams(part["text"], common)
        block = part["block"][0].as_py()
        found = np.sort(grams.words)
        shard, first = np.unique(found.astype(np.uint64) * np.uint64(shards) >> np.uint64(32), return_index=True)
        asked = [_squeezed(own, True) for own in np.split(found, first[1:])] if len(found) else []
        asked = {"shard": pa.array(shard.astype(np.int32)), "block": pa.array([block] * len(shard), pa.int32()), "words": pa.array(asked, pa.binary())}
        runs = _messages(block, grams, grams.before, grams.c, shards, False)
        return pa.concat_tables([runs, pa.table(asked)], promote_options="default")

    def answer(part: pa.Table, known: pa.Table) -> pa.Table:
        """Per block what the model says of its runs, and what the table says of those of its words that trusted text has."""
        runs = part["firsts"].is_valid()
        told = _answers(part.filter(runs), known.filter(known["firsts"].is_valid()), common)
        table = known.filter(known["word"].is_valid()).sort_by("word")
        word = table["word"].to_numpy()
        values = [table[name].to_numpy() for name in _COUNTS]
        part, of_words = part.filter(pc.invert(runs)), []
        for row in part["words"].to_pylist():
            at = np.sort(np.flatnonzero(_places(_numbers(row, np.uint32, True).astype(np.int64), word)[1]))
            of_words.append([_squeezed(word[at], True), *[_squeezed(x[at]) for x in values]])
        columns = list(zip(*of_words)) or [()] * 6
        of_words = pa.table([part["block"], *[pa.array(x, pa.binary()) for x in columns]], names=["block", "words", *_COUNTS])
        return pa.concat_tables([told, of_words], promote_options="default")

    def score(part: pa.Table, known: pa.Table) -> pa.Table:
        grams = _Grams(part["text"], common)
        three, two, single = discounts(figures[:4]), discounts(figures[5:9]), discounts(figures[10:14])
        kinds, ends = [figures[10], figures[11], figures[15]], figures[14]
        # One more word stands for all that trusted text lacks.
        unknown = float(np.dot(single[1:], kinds)) / ends / (1 + sum(kinds)) if ends else 1.0

        table = known.filter(known["words"].is_valid())
        word = np.concatenate([np.zeros(0, dtype=np.int64), *[_numbers(row, np.int64, True) for row in table["words"].to_pylist()]])
        order, asked = np.argsort(word), grams.words.astype(np.int64)
        n, *kinds, total = (_looked_up(word[order], _whole(table, name, np.int64)[order], asked, 0) for name in _COUNTS)
        one = (n - _taken(n, single)) / max(1, ends) + unknown
        rest = np.where(total > 0, sum(two[k + 1] * x for k, x in enumerate(kinds)) / np.maximum(1, total), 1)

        told = known.filter(known["shard"].is_valid()).sort_by("shard")
        counts, follow, *kinds, preceded = (_whole(told, name, np.int32) for name in _ANSWERS)
        left = np.where(follow > 0, sum(three[k + 1] * x for k, x in enumerate(kinds)) / np.maximum(1, follow), 1).astype(np.float32)
        ranks = _ranks(np.argsort(_pair_shards(grams.pairs, shards), kind="stable"))
        before, after = ranks[grams.before], ranks[grams.after]
        place = _distinct_pairs(before, grams.c)[1]
        chances = ((counts - _taken(counts, three))[place] / np.maximum(1, follow)[before]).astype(np.float32)
        pairs = (preceded - _taken(preceded, two)).astype(np.float32)
        lower = pairs[after] / np.maximum(1, total)[grams.b] + rest[grams.b] * one[grams.c]
        bits = -np.log2(chances + left[before] * lower)
        n = np.bincount(grams.owner, minlength=len(part))
        surprise = pa.array(np.bincount(grams.owner, weights=bits, minlength=len(part)) / np.maximum(1, n), mask=n == 0)
        ids = known.filter(known["doc_id"].is_valid())
        doc = part["doc"].combine_chunks()
        if apart:
            fields = {field.name: values for field, values in zip(doc.type, doc.flatten())}
            fields["text"] = pa.array(map(_unpacked, part["text"]), pa.binary()).cast(pa.string())
            doc = pa.StructArray.from_arrays([fields[name] for name in carried], carried)
        return pa.table([doc, pa.array(chosen(part, ids, True)), pa.array(n), surprise], names=["doc", "calibration", "n_words", "surprise"])

    schema = f"doc {row}, calibration boolean, n_words long, surprise double"
    answered = ", ".join(f"{name} binary" for name in [*_ANSWERS, "words", *_COUNTS])
    path = session.fresh_dir(spark, "surprise")
    for k in range(parts):
        own = F.col("block") % parts == k
        blocks_of_part = by_block(placed.where(own))
        asked = blocks_of_part.applyInArrow(ask, _MESSAGE).groupBy("shard")
        known = asked.cogroup(known_to_shards).applyInArrow(answer, f"shard int, block int, {answered}")
        known = known.unionByName(ids.where(own), allowMissingColumns=True).groupBy("block")
        with session.shuffles_freed(spark):
            blocks_of_part.cogroup(known).applyInArrow(score, schema).write.mode("append").option("compression", "zstd").parquet(path)
    return spark.read.parquet(path)


def judge_documents(docs: DataFrame, trusted: DataFrame, keep: Sequence[str] | None = None, language: str = "lang") -> DataFrame:
    """Keeps the documents that surprise the model no more than trusted ones of their language do.

    ``keep`` has to name the column ``language``. Adds to score_documents' columns
    deviation (bits a word above the median of the language's calibration documents),
    threshold and kept. The threshold is what one in a hundred calibration documents of
    the language and of similar length exceeds. The fewer these are, the more it leans
    on that of all languages, and this one on that of all lengths. Documents without a language form one. Texts without
    words are not kept. Without any trusted document all others are.
    """
    scored = score_documents(docs, trusted, keep)
    scored = scored.withColumn("language", F.coalesce(F.col("doc")[language].cast("string"), F.lit("")))
    scored = scored.withColumn("length", F.floor(F.log2(F.greatest("n_words", F.lit(1)))))

    def with_quantile(scored: DataFrame, value: str, quantile: float, name: str, *groups: Sequence[str]) -> DataFrame:
        """Adds a quantile of the calibration documents' values, from that of all to those of ever smaller groups, each by its size."""
        known = scored.where(F.col("calibration") & F.col(value).isNotNull())
        found = F.percentile_approx(value, quantile, 10000)
        scored = scored.withColumn(name, F.lit(known.agg(found).first()[0]).cast("double"))
        for group in groups:
            each = known.groupBy(*group).agg(found.alias("own"), F.count("*").alias("n"))
            blend = (F.col("n") * F.col("own") + EVEN_WEIGHT * F.col(name)) / (F.col("n") + EVEN_WEIGHT)
            scored = scored.join(F.broadcast(each), list(group), "left").withColumn(name, F.coalesce(blend, name)).drop("own", "n")
        return scored

    # The figures of languages and lengths are few; texts need not move to meet them.
    known = scored.where("calibration and surprise is not null")
    middle = F.percentile_approx("surprise", 0.5, 10000)
    own = known.groupBy("language").agg(middle.alias("own"), F.count("*").alias("n")).where(F.col("n") >= LEAST_FOR_MEDIAN).drop("n")
    median = F.coalesce("own", F.lit(known.agg(middle).first()[0]).cast("double"))
    scored = scored.join(F.broadcast(own), "language", "left").withColumn("deviation", F.col("surprise") - median).drop("own")
    scored = with_quantile(scored, "deviation", TRUSTED_QUANTILE, "threshold", ["length"], ["language", "length"])
    kept = F.col("surprise").isNotNull() & F.coalesce(F.col("deviation") <= F.col("threshold"), F.lit(True))
    return scored.drop("language", "length").withColumn("kept", kept)
