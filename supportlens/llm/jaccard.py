"""Groups documents whose sets of word shingles are nearly equal, without losing a link.

Documents with equal sets are one node. Nodes that agree in some least hashes with an
earlier one are compared with it, which joins most copies of a text and puts those that
miss the limit by little into its area. Within an area, the nodes outside the largest group
are compared with all others in place, so rows grow with an area's nodes, not its pairs.
Between areas, an exact join finds the rest: two sets that are similar enough share at
least k of their first tokens in a common order, rare tokens first, if each contributes its
first ``n - least overlap + k``. The more texts have a set's first tokens, the greater its k.
Only pairs that share enough tokens are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from supportlens import session
from supportlens.llm import rows, words
from supportlens.llm.components import connected

SHINGLE = 4
PERCENT = 85
BLOCK_BYTES = 4 << 20
SHARD_BYTES = 16 << 20
#: Texts of one side that are compared at once.
PART_BYTES = 4 << 20
#: Sets that agree in so many least hashes with the first one are compared with it.
LEAST_AGREED = 2
#: Sets with this percentage of the similarity asked for are in one area.
NEAR = 75
#: Shared tokens asked of the cheapest and of the costliest sets.
LEAST_SHARED, MOST_SHARED = 2, 40
_SEEDS = np.arange(6, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
_PAIRS_AT_ONCE = 2_000_000


def shingles(texts: words.Texts, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(text, hash) of every shingle; a text with fewer words has all of them as one."""
    split = words.split_words(texts, fold_case=True)
    at, hashes = words.windows(split, size)
    owner = np.searchsorted(split.first, at, side="right") - 1
    short = np.flatnonzero((split.counts() > 0) & (split.counts() < size))
    whole = words.range_hashes(split.hashes, split.first[short], split.first[short + 1])
    return np.concatenate([owner, short]), np.concatenate([hashes, whole])


class _Sets:
    """The distinct shingles of one block's texts, in order of text and hash."""

    def __init__(self, column: pa.ChunkedArray, size: int):
        owners, tokens = [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.uint64)]
        for texts in words.text_slices(column):
            owner, own = shingles(texts, size)
            order = np.lexsort((own, owner))
            owner, own = owner[order], own[order]
            new = np.ones(len(own), dtype=bool)
            new[1:] = (own[1:] != own[:-1]) | (owner[1:] != owner[:-1])
            owners.append(owner[new] + texts.first)
            tokens.append(own[new])
        self.owner, self.tokens = np.concatenate(owners), np.concatenate(tokens)

    def question(self, shards: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Distinct tokens, where each shingle's is among them, in how many texts they are, and where each shard's begin."""
        distinct, place, count = np.unique(self.tokens, return_inverse=True, return_counts=True)
        bounds = np.array([(k << 64) // shards for k in range(shards)], dtype=np.uint64)
        return distinct, place, count, np.append(np.searchsorted(distinct, bounds), len(distinct))


def _asked(block: int, sets: _Sets, shards: int) -> pa.Table:
    """Questions for the frequency of tokens; within a shard 32 bits tell nearly all tokens apart."""
    tokens, _, count, cuts = sets.question(shards)
    names = (words.mixed(tokens) >> np.uint64(32)).astype(np.uint32)
    count = np.minimum(count, 255).astype(np.uint8)
    parts = [(k, slice(cuts[k], cuts[k + 1])) for k in range(shards) if cuts[k + 1] > cuts[k]]
    return pa.table(
        [
            pa.array([k for k, _ in parts], pa.int32()),
            pa.array([block] * len(parts), pa.int32()),
            pa.array([names[at].tobytes() for _, at in parts], pa.binary()),
            pa.array([count[at].tobytes() for _, at in parts], pa.binary()),
        ],
        names=["shard", "place", "tokens", "texts"],
    )


def _answered(part: pa.Table) -> pa.Table:
    """How many texts have each token, up to 255."""
    names = [np.frombuffer(x.as_py(), dtype=np.uint32) for x in part["tokens"]]
    counts = np.concatenate([np.frombuffer(x.as_py(), dtype=np.uint8) for x in part["texts"]])
    _, place = np.unique(np.concatenate(names), return_inverse=True)
    total = np.minimum(np.bincount(place, weights=counts), 255).astype(np.uint8)[place]
    told = [x.tobytes() for x in np.split(total, np.cumsum([len(x) for x in names])[:-1])]
    return pa.table([part["shard"], part["place"], pa.array(told, pa.binary())], names=["shard", "place", "texts"])


def _described(sets: _Sets, n_texts: int, answers: pa.Table, shards: int, percent: int) -> list[pa.Array]:
    """Per text: size and name of its set, least hashes, shared tokens asked for, tokens that others have, and those of them among the first."""
    owner, tokens = sets.owner, sets.tokens
    told = dict(zip(answers["shard"].to_pylist(), answers["texts"].to_pylist()))
    frequency = np.frombuffer(b"".join(told[k] for k in sorted(told)), dtype=np.uint8)[sets.question(shards)[1]]
    n = np.bincount(owner, minlength=n_texts)
    first = np.concatenate([[0], np.cumsum(n)])
    node = words.mixed(words.range_hashes(tokens, first[:-1], first[1:]) + n.astype(np.uint64))
    some = np.flatnonzero(n)
    least = []
    for seed in _SEEDS:
        value = np.zeros(n_texts, dtype=np.uint64)
        value[some] = np.minimum.reduceat(words.mixed(tokens ^ seed), first[some]) if len(some) else 0
        least.append(pa.array(value.view(np.int64)))
    order = np.lexsort((frequency, owner))
    tokens, frequency = tokens[order], frequency[order]
    overlap = -(-percent * n // 100)
    cost = np.concatenate([[0], np.cumsum(frequency.astype(np.int64) - 1)])
    base = np.minimum(n - overlap + LEAST_SHARED, n)
    mean = (cost[first[:-1] + base] - cost[first[:-1]]) / np.maximum(1, base)
    shared = LEAST_SHARED + np.ceil(5 * np.log2(1 + mean)).astype(np.int64)
    shared = np.clip(shared, 1, np.minimum(MOST_SHARED, np.maximum(1, overlap)))
    ends = np.minimum(first[:-1] + n - overlap + shared, first[1:])
    useful = frequency > 1
    common = np.bincount(owner[useful], minlength=n_texts)
    before = np.concatenate([[0], np.cumsum(useful)])
    packed = tokens[useful].tobytes()
    prefix = [packed[8 * a : 8 * b] for a, b in zip(before[first[:-1]].tolist(), before[ends].tolist())]
    return [pa.array(n), pa.array(node.view(np.int64)), *least, pa.array(shared), pa.array(common), pa.array(prefix, pa.binary())]


def _pairs_of_lists(tokens: np.ndarray, member: np.ndarray, group: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of members that share a token and lie in different groups, as numbers, and how many tokens they share.

    They come in parts, whose counts of a pair add up, as tokens that many have give more pairs than memory holds.
    """
    order = np.lexsort((member, group[member], tokens))
    tokens, member = tokens[order], member[order]
    new = np.ones(len(tokens), dtype=bool)
    new[1:] = (tokens[1:] != tokens[:-1]) | (member[1:] != member[:-1])
    tokens, member = tokens[new], member[new]
    other_token, other_group = tokens[1:] != tokens[:-1], group[member[1:]] != group[member[:-1]]
    # A member is paired with those of the groups after its own.
    lists, runs = (np.concatenate([np.flatnonzero(x) + 1, [len(tokens)]]) for x in (other_token, other_token | other_group))
    at = np.arange(len(tokens))
    after = runs[np.searchsorted(runs, at, side="right")]
    left = lists[np.searchsorted(lists, at, side="right")] - after
    found, held = [(np.zeros(0, dtype=np.int64),) * 2], 0
    at = np.flatnonzero(left)
    cuts = np.unique(np.searchsorted(np.cumsum(left[at]), np.arange(_PAIRS_AT_ONCE, left.sum() + _PAIRS_AT_ONCE, _PAIRS_AT_ONCE)))
    for part in np.split(at, cuts):
        count = left[part]
        one = np.repeat(part, count)
        other = after[one] + np.arange(len(one)) - np.repeat(np.cumsum(count) - count, count)
        one, other = member[one], member[other]
        found.append(np.unique(np.minimum(one, other) << 32 | np.maximum(one, other), return_counts=True))
        held += len(found[-1][0])
        if held >= _PAIRS_AT_ONCE:
            yield _added_up(found)
            found, held = [], 0
    if found:
        yield _added_up(found)


def _added_up(found: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys and the sum of each one's counts."""
    keys, place = np.unique(np.concatenate([keys for keys, _ in found]), return_inverse=True)
    return keys, np.bincount(place, weights=np.concatenate([counts for _, counts in found]), minlength=len(keys)).astype(np.int64)


def _candidates(sets: DataFrame, groups: DataFrame, shards: int, percent: int) -> DataFrame:
    """Pairs of nodes (a, b) from different groups that share enough first tokens and could be similar enough."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = np.frombuffer(b"".join(batch.column("prefix").to_pylist()), dtype=np.uint64)
            size = np.array([len(x.as_py()) // 8 for x in batch.column("prefix")], dtype=np.int64)
            member = np.repeat(np.arange(len(batch)), size)
            shard = (words.mixed(tokens) % np.uint64(shards)).astype(np.int64)
            order = np.argsort(shard, kind="stable")
            about = [batch.column(name).to_numpy() for name in ("node", "component", "shared", "n_shingles", "common")]
            found = []
            for at in np.split(order, np.searchsorted(shard[order], np.arange(1, shards))):
                used, place = np.unique(member[at], return_inverse=True)
                found.append([tokens[at].tobytes(), place.astype(np.int32).tobytes(), *[x[used].astype(np.int64).tobytes() for x in about]])
            columns = [pa.array(range(shards), pa.int32()), *[pa.array(x, pa.binary()) for x in zip(*found)]]
            yield pa.RecordBatch.from_arrays(columns, ["shard", "tokens", "members", "nodes", "groups", "shared", "sizes", "common"])

    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = pa.Table.from_batches(batches)

        def whole(name: str, kind: type) -> list[np.ndarray]:
            return [np.frombuffer(x.as_py(), dtype=kind) for x in part[name]]

        nodes = whole("nodes", np.int64)
        offsets = np.cumsum([0, *map(len, nodes)])
        node, position = np.unique(np.concatenate(nodes), return_inverse=True)
        member = position[np.concatenate([x + offset for x, offset in zip(whole("members", np.int32), offsets)])]
        group, shared, n, common = np.zeros((4, len(node)), dtype=np.int64)
        for values, name in ((group, "groups"), (shared, "shared"), (n, "sizes"), (common, "common")):
            values[position] = np.concatenate(whole(name, np.int64))
        tokens = np.concatenate(whole("tokens", np.uint64))
        # Beyond the first tokens of one of the two, at most the rest of its set can be shared.
        rest = np.maximum(0, -(-percent * n // 100) - shared)
        for keys, counts in _pairs_of_lists(tokens, member, group) if len(tokens) else ():
            a, b = keys >> 32, keys & 0xFFFFFFFF
            # Tokens that no other text has can't be shared, which bounds the overlap.
            most = np.minimum(common[a], common[b])
            able = 100 * most >= percent * (n[a] + n[b] - most)
            a, b, counts = a[able], b[able], counts[able]
            least = np.maximum(1, -(-percent * (n[a] + n[b]) // (100 + percent)) - np.maximum(rest[a], rest[b]))
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (node[a], node[b], counts, least)], ["a", "b", "n", "least"])

    named = sets.select("node", "shared", "n_shingles", "common", "prefix").join(groups, "node", "left")
    named = named.withColumn("component", F.coalesce("component", "node"))
    dealt = named.mapInArrow(deal, "shard int, tokens binary, members binary, nodes binary, groups binary, shared binary, sizes binary, common binary")
    pairs = dealt.groupBy("shard").applyInArrow(pair, "a long, b long, n long, least long")
    return pairs.groupBy("a", "b").agg(F.sum("n").alias("n"), F.min("least").alias("least")).where("n >= least").select("a", "b")


def _texts_of(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """(node, bytes, text) of the nodes in pairs (a, b)."""
    nodes = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
    own = texts.join(nodes, "node").dropDuplicates(["node"])
    return session.saved(own.select("node", F.octet_length("text").alias("bytes"), "text"), "set-texts")


def _by_meeting(part: pa.Table) -> Iterator[pa.Table]:
    """The rows of a few whole meetings at a time, with about two parts' bytes of text."""
    part = part.combine_chunks()
    meeting = part["meeting"].to_numpy()
    order = np.argsort(meeting, kind="stable")
    size = np.cumsum(pc.binary_length(part["text"]).to_numpy()[order])
    ends = np.append(np.flatnonzero(np.diff(meeting[order])) + 1, len(order))
    full = np.flatnonzero(np.diff(size[ends - 1] // (2 * PART_BYTES), prepend=0))
    for some in np.split(order, ends[full]):
        if len(some):
            yield part.take(some)


def _similar(members: DataFrame, own: DataFrame, size: int, percent: int, least: int) -> DataFrame:
    """Links between the nodes of each topic that ask and the others, by their whole texts.

    ``members`` has (topic, node, component, asks). Only nodes of different components are
    compared, and of the links that would join the same ones a task keeps one. A link
    (a, b, linked) is a similarity of at least ``least`` percent; linked ones have ``percent``.
    The two sides of a topic are cut into parts, and each part of one meets each of the other.
    """
    members = members.join(own.select("node", "bytes"), "node")
    parts = members.groupBy("topic").agg(
        *[(1 + F.floor(F.coalesce(F.sum(F.when(side, F.col("bytes"))), F.lit(0)) / PART_BYTES)).alias(name) for side, name in ((F.col("asks"), "asking"), (~F.col("asks"), "asked"))]
    )
    members = members.join(parts, "topic")
    part = F.pmod(F.xxhash64("node"), F.when(F.col("asks"), F.col("asking")).otherwise(F.col("asked")))
    members = members.select("*", part.alias("part"), F.explode(F.sequence(F.lit(0), F.when(F.col("asks"), F.col("asked")).otherwise(F.col("asking")) - 1)).alias("other"))
    place = [F.when(F.col("asks"), F.col(a)).otherwise(F.col(b)) for a, b in (("part", "other"), ("other", "part"))]
    members = session.saved(members.select("node", "component", "asks", "bytes", F.xxhash64("topic", *place).alias("meeting")), "meetings")
    buckets = 1 + (members.agg(F.sum("bytes")).first()[0] or 0) // PART_BYTES

    def compare(part: pa.Table) -> pa.Table:
        # The sets of texts take far more memory than the texts.
        return pa.concat_tables([compare_few(few) for few in _by_meeting(part)])

    def compare_few(part: pa.Table) -> pa.Table:
        sets = _Sets(part["text"], size)
        distinct, names = np.unique(sets.tokens, return_inverse=True)
        n = np.bincount(sets.owner, minlength=len(part))
        each = np.split(names, np.cumsum(n)[:-1])
        asks, component, meeting = (part[name].to_numpy() for name in ("asks", "component", "meeting"))
        component, marked = component.copy(), np.zeros(len(distinct), dtype=np.int32)
        order = np.argsort(meeting, kind="stable")
        found = [np.zeros((3, 0), dtype=np.int64)]
        for rows_met in np.split(order, np.flatnonzero(np.diff(meeting[order])) + 1):
            asked = rows_met[~asks[rows_met]]
            for one in rows_met[asks[rows_met]]:
                others = asked[component[asked] != component[one]]
                if not len(others):
                    continue
                marked[each[one]] = 1
                both = np.add.reduceat(marked[np.concatenate([each[k] for k in others])], np.cumsum(n[others]) - n[others])
                marked[each[one]] = 0
                either = n[one] + n[others] - both
                near = np.flatnonzero(100 * both >= least * either)
                near = near[np.unique(component[others[near]], return_index=True)[1]]
                linked = 100 * both[near] >= percent * either[near]
                found.append(np.stack([np.full(len(near), one), others[near], linked]))
                component[rows_met[np.isin(component[rows_met], component[others[near]])]] = component[one]
        a, b, linked = np.concatenate(found, axis=1)
        node = part["node"].to_numpy()
        return pa.table([node[a], node[b], linked.astype(bool)], names=["a", "b", "linked"])

    met = members.drop("bytes").join(own.select("node", "text"), "node")
    met = met.withColumn("bucket", F.pmod(F.xxhash64("meeting"), F.lit(buckets)))
    return session.saved(met.groupBy("bucket").applyInArrow(compare, "a long, b long, linked boolean"), "similar-sets")


def _by_first(pairs: DataFrame) -> DataFrame:
    """The pairs (a, b) as members of topics, in each of which one node asks."""
    asking = pairs.select(F.col("a").alias("topic"), F.col("a").alias("node"), F.lit(True).alias("asks")).distinct()
    return asking.union(pairs.select("a", "b", F.lit(False))).withColumn("component", F.col("node"))


def _by_area(areas: DataFrame, groups: DataFrame) -> DataFrame:
    """The nodes of each area that has several groups; those outside its largest group ask."""
    inside = areas.withColumnRenamed("component", "topic").join(groups, "node", "left")
    inside = session.saved(inside.select("topic", "node", F.coalesce("component", "node").alias("component")), "areas")
    counts = inside.groupBy("topic", "component").count()
    largest = counts.groupBy("topic").agg(F.max(F.struct("count", "component"))["component"].alias("largest"), F.count("*").alias("n")).where("n > 1")
    members = inside.join(largest, "topic")
    asking = members.where("component != largest").withColumn("asks", F.lit(True))
    return asking.union(members.withColumn("asks", F.lit(False))).select("topic", "node", "component", "asks")


def similar_groups(docs: DataFrame, shingle: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """Groups documents linked by a Jaccard similarity of at least ``percent`` of their word shingles.

    Returns doc (the input row without its text), text_id, n_shingles and component_id,
    the smallest doc_id that links reach. Words are what white space separates, A-Z read
    as a-z. A text with fewer words than a shingle is one shingle; one without words is
    linked with nothing. Copies, rows that share a doc_id and rows without one are
    grouped by their texts; a group without any doc_id has none.
    """
    spark = docs.sparkSession
    size = rows.text_bytes(docs)
    others = [name for name in docs.columns if name != "text"]
    blocks, shards = 1 + size // BLOCK_BYTES, 1 + size // SHARD_BYTES
    text = F.coalesce(docs["text"].cast("string"), F.lit(""))
    block = F.pmod(F.xxhash64(docs["doc_id"], text), F.lit(blocks)).cast("int")
    placed = docs.select(rows.as_struct(docs, others), docs["doc_id"].cast("long").alias("doc_id"), text.alias("text"), block.alias("block"))
    names = ["n_shingles", "node", *[f"least_{k}" for k in range(len(_SEEDS))], "shared", "common"]

    def ask(part: pa.Table) -> pa.Table:
        return _asked(part["block"][0].as_py(), _Sets(part["text"], shingle), shards)

    def describe(part: pa.Table, answers: pa.Table) -> pa.Table:
        own = _described(_Sets(part["text"], shingle), len(part), answers, shards, percent)
        # A text can only be similar to others if these have enough of its shingles.
        n, common = own[0].to_numpy(), own[-2].to_numpy()
        able = (n > 0) & (100 * common >= percent * n)
        text = pc.if_else(pa.array(able), part["text"], pa.scalar(None, part["text"].type))
        return pa.table([part["doc"], part["doc_id"], part["text_id"], *own, text], names=["doc", "doc_id", "text_id", *names, "prefix", "text"])

    by_block = placed.withColumn("text_id", F.xxhash64("text")).groupBy("block")
    answers = by_block.applyInArrow(ask, "shard int, place int, tokens binary, texts binary")
    answers = answers.groupBy("shard").applyInArrow(_answered, "shard int, place int, texts binary")
    schema = f"doc {rows.row_type(placed)}, doc_id long, text_id long, {', '.join(name + ' long' for name in names)}, prefix binary, text string"
    work = session.fresh_dir(spark, "shingle-sets")
    by_block.cogroup(answers.groupBy("place")).applyInArrow(describe, schema).write.parquet(f"{work}/sets")
    sets = spark.read.parquet(f"{work}/sets")

    leasts = F.array(*[F.struct(F.lit(k).alias("k"), F.col(f"least_{k}").alias("least")) for k in range(len(_SEEDS))])
    able = sets.where("text is not null")
    texts = able.select("node", "text")
    some = able.select("node", "doc_id", F.explode(leasts).alias("key"))
    # The first document is the likeliest original, which its copies resemble more than each other.
    first = F.min(F.struct(F.coalesce("doc_id", F.lit(2**63 - 1)).alias("doc_id"), "node"))["node"]
    leaders = some.groupBy("key").agg(first.alias("a"), F.min("node").alias("b"), F.max("node").alias("c")).where("b < c").select("key", "a")
    stars = some.join(leaders, "key").where("a != node").select("a", F.col("node").alias("b"), "key").distinct()
    stars = session.saved(stars.groupBy("a", "b").count().where(F.col("count") >= LEAST_AGREED).select("a", "b"), "stars")
    own = _texts_of(stars, texts)
    near = _similar(_by_first(stars), own, shingle, percent, percent * NEAR // 100)
    areas = connected(near)
    links = near.where("linked")
    inner = _similar(_by_area(areas, connected(links)), own, shingle, percent, percent)
    rest = session.saved(_candidates(able, areas, shards, percent), "candidates")
    own = _texts_of(rest, texts)
    outer = _similar(_by_first(rest), own, shingle, percent, percent)
    groups = connected(links.union(inner).union(outer))

    nodes = sets.where("n_shingles > 0").groupBy("node").agg(F.min("doc_id").alias("least_id")).join(groups, "node", "left")
    nodes = nodes.withColumn("component", F.coalesce("component", "node"))
    named = nodes.groupBy("component").agg(F.min("least_id").alias("component_id")).join(nodes, "component").select("node", "component_id")
    joined = sets.drop("prefix", "text").join(named, "node", "left")
    own = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return joined.select("doc", "text_id", "n_shingles", own.alias("component_id"))
