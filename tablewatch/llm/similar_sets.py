"""Join documents whose sets of word shingles are nearly equal, and name the groups they form.

A grouped prefix join. If two sets overlap by ``percent`` of their union, each
lacks at most a known number of the other's shingles, so the first shingles of
both, one more than that number, share at least one. The order puts shingles of
a single document first, so most documents have nothing left to look up.

1. ``prefixes`` asks, range by range of shingle hashes, which shingles more than
   one document holds, and keeps the shared part of each document's prefix.
2. Documents with the same prefix and size form a group. On some of the lists, groups
   are compared with a few central ones, those with the fewest shingles of their own,
   and members with one of their own group. That is a few stars of pairs, never
   all pairs of a list, and links most near copies.
3. Where any list still holds documents of several components, the ones outside its
   main component are compared with a few inside, which brings most near copies home.
   What is still apart then is compared with all others on its lists that could be
   similar by their sizes and the shingle's place in both prefixes. A pair is left out
   where an earlier list has it too.

Every pair is verified on whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import add, and_

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from tablewatch.llm.buffers import flat_bytes, row_blocks, small_batches
from tablewatch.llm.components import connected
from tablewatch.llm.disk import shuffles_removed_early
from tablewatch.llm.shingles import mix, shingle_sets

PERCENT = 80

#: Sizes of the larger set of a pair (over, up to), and the share of all hashes that such pairs are sought by.
#: Larger sets hold enough shingles below a smaller hash: 7 standard deviations more than their prefix needs.
CLASSES = ((0, 100, 1.0), (100, 400, 0.6), (400, 1 << 40, 0.4))

#: Bytes of text whose shared shingles are sent once.
TEXT_BLOCK = 1 << 22
#: Numbers of 64 bits that outline a set: a bit is on if any shingle falls on it.
OUTLINE = 16
BITS = [f"bits_{i}" for i in range(OUTLINE)]
PLACED = ["size", "alone", "place", "ones"]
#: Stars are formed on one list in so many, and on the first of every group; near copies share most of their lists.
STAR_LISTS = 4
#: Central groups on each list.
CENTRES = 4
#: Shingles before one in a prefix that are kept with it. If a pair shares any of them, an earlier list has the pair.
EARLIER = 4

ASKED, SHARED, SIZES = 0, 1, 2
_SALTS = mix(np.arange(1, len(CLASSES) + 1, dtype=np.uint64))


def _spare(n: int, percent: int) -> int:
    """How many of its n shingles a set may have alone in any accepted pair."""
    return n - -(-percent * n // 100)


def _outline(shingles: np.ndarray) -> list[int]:
    held = np.zeros(64 * OUTLINE, bool)
    held[(shingles >> np.uint64(54)).astype(np.int64)] = True
    return np.packbits(held).view(np.int64).tolist()


def _ask(ranges: int, percent: int):
    """For each block of texts: its shingles by range of hashes, and the size of every text.

    Shingles that several texts of the block share are sent once for all of them.
    Each block is sent as soon as it is done, so a task holds the shingles of one.
    """

    def blocks(batch: pa.RecordBatch) -> Iterator[list[tuple]]:
        data, offsets = flat_bytes(batch.column(1))
        keys = batch.column(0).to_numpy()
        sets = shingle_sets(data, offsets)
        for low, high in row_blocks(offsets, TEXT_BLOCK):
            block = xxhash.xxh3_64_intdigest(data[offsets[low] : offsets[high]], low) >> 1
            entries, found = [], []
            for key in keys[low:high].tolist():
                one = next(sets)
                n, bits = len(one), _outline(one)
                entries.append((key, n, 0, -1, *bits))
                for c, (over, upto, share) in enumerate(CLASSES):
                    if n and 100 * n >= percent * over and n <= upto:
                        known = one[: np.searchsorted(one, np.uint64(int(share * (2**64 - 1))))] if share < 1 else one
                        found.append(mix(known ^ _SALTS[c]))
                        entries.append((key, n, len(known), len(found) - 1, *bits))
            owners = np.repeat(np.arange(len(found), dtype=np.uint16), [len(x) for x in found])
            tokens = np.concatenate(found) if found else np.empty(0, np.uint64)
            order = np.argsort(tokens)
            tokens, owners = tokens[order], owners[order]
            same = tokens[1:] == tokens[:-1]
            several = np.concatenate([same, [False]]) | np.concatenate([[False], same]) if len(tokens) else same
            rows = [(block % ranges, block, SIZES, np.array(entries, np.int64).tobytes(), b"")]
            for kind, part in ((ASKED, ~several), (SHARED, several)):
                own, by = tokens[part], owners[part]
                edges = np.searchsorted((own >> np.uint64(32)).astype(np.int64) * ranges >> 32, np.arange(ranges + 1))
                for r, (a, b) in enumerate(zip(edges.tolist(), edges[1:].tolist())):
                    if b > a:
                        rows.append((r, block, kind, own[a:b].tobytes(), by[a:b].tobytes()))
            yield rows

    kinds = (pa.int32(), pa.int64(), pa.int32(), pa.binary(), pa.binary())

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 8192):
                for rows in blocks(batch.slice(at, 8192)):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=["range", "block", "kind", "tokens", "owners"]
                    )

    return ask


def _answer(table: pa.Table) -> pa.Table:
    """Of one range's shingles, those that more than one text holds."""
    kinds = table["kind"].to_pylist()
    tokens = [np.frombuffer(x, np.uint64) for x in table["tokens"].to_pylist()]
    owners = [np.frombuffer(x, np.uint16) for x in table["owners"].to_pylist()]
    told = [np.unique(t) for t, k in zip(tokens, kinds) if k == SHARED]
    every = np.sort(np.concatenate([t for t, k in zip(tokens, kinds) if k == ASKED] + told + [np.empty(0, np.uint64)]))
    shared = np.unique(np.concatenate([every[1:][every[1:] == every[:-1]], *told]))
    for i, kind in enumerate(kinds):
        if kind == ASKED:
            at = np.searchsorted(shared, tokens[i])
            hit = shared[np.minimum(at, len(shared) - 1)] == tokens[i] if len(shared) else np.zeros(len(at), bool)
            tokens[i], owners[i] = tokens[i][hit], owners[i][hit]
    return pa.table(
        {
            "block": table["block"],
            "kind": table["kind"],
            "tokens": pa.array([x.tobytes() for x in tokens], pa.binary()),
            "owners": pa.array([x.tobytes() for x in owners], pa.binary()),
        }
    )


def _keep_prefixes(percent: int):
    """The shared part of the prefix of every text in a block."""

    def keep(table: pa.Table) -> pa.Table:
        kinds = np.array(table["kind"].to_pylist())
        blobs, by = table["tokens"].to_pylist(), table["owners"].to_pylist()
        entries = np.unique(
            np.concatenate([np.frombuffer(blobs[i], np.int64).reshape(-1, 4 + OUTLINE) for i in np.flatnonzero(kinds == SIZES)]), axis=0
        )
        rest = np.flatnonzero(kinds != SIZES)
        tokens = np.concatenate([np.frombuffer(blobs[i], np.uint64) for i in rest] + [np.empty(0, np.uint64)])
        owners = np.concatenate([np.frombuffer(by[i], np.uint16) for i in rest] + [np.empty(0, np.uint16)])
        order = np.lexsort((tokens, owners))
        tokens, owners = tokens[order].view(np.int64), owners[order]
        edges = np.searchsorted(owners, np.arange(int(entries[:, 3].max(initial=-1)) + 2))
        out = []
        for key, n, known, owner, *bits in entries.tolist():
            if owner < 0:
                out.append((key, n, 0, None, None))
                continue
            a, b = edges[owner], edges[owner + 1]
            alone = known - (b - a)
            wanted = _spare(n, percent) + 1 - alone
            if wanted > 0 and b > a:
                out.append((key, n, alone, tokens[a : min(b, a + wanted)], bits))
        text, size, alone, prefix, bits = zip(*out)
        return pa.table(
            {"text_key": pa.array(text, pa.int64()), "size": pa.array(size, pa.int32()), "alone": pa.array(alone, pa.int32()), "prefix": pa.array(prefix, pa.list_(pa.int64())), "bits": pa.array(bits, pa.list_(pa.int64()))}
        )

    return keep


def _overlap(percent: int):
    """Pairs whose texts' sets overlap by ``percent`` of their union."""

    def overlap(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                part = batch.slice(at, 1024)
                sides = [shingle_sets(*flat_bytes(part.column(c))) for c in (2, 3)]
                linked = []
                for a, b in zip(*sides):
                    both = np.concatenate([a, b])
                    both.sort()
                    common = int((both[1:] == both[:-1]).sum())
                    linked.append(100 * common >= percent * (len(a) + len(b) - common))
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1)], names=["a", "b"]).filter(pa.array(linked))

    return overlap


def _verified(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    other = texts.select(F.col("text_key").alias("b"), F.col("text").alias("text_b"))
    first = texts.select(F.col("text_key").alias("a"), F.col("text").alias("text_a"))
    return (
        pairs.join(other, "b").join(first, "a").select("a", "b", "text_a", "text_b").mapInArrow(_overlap(percent), "a long, b long")
    )


def _possible(percent: int) -> Column:
    """Whether two rows of a list can be a pair whose first common shingle this is.

    An accepted pair has room for few shingles that the other side lacks. Those are
    all before this one in a prefix, the ones of a single document included, and at
    least as many as the bits (``ones``) that its outline does not share. The
    expression stays short and free of nulls: the JVM does not compile very long methods.
    """
    both = (F.col("size") + F.col("first_size")) * percent
    left = [F.col("size") - F.col("alone") - F.col("place"), F.col("first_size") - F.col("first_alone") - F.col("first_place")]
    shared = reduce(add, (F.bit_count(F.col(c).bitwiseAND(F.col(f"first_{c}"))) for c in BITS))
    left += [F.col("size") - F.col("ones") + shared, F.col("first_size") - F.col("first_ones") + shared]
    return reduce(and_, (most * (100 + percent) >= both for most in left))


def _on_lists(rows: DataFrame, *others: str) -> DataFrame:
    """One row for each shingle of each prefix, with what ``_possible`` needs and, if asked for, the shingles before it."""
    ones = F.aggregate("bits", F.lit(0), lambda n, bits: n + F.bit_count(bits)).alias("ones")
    kept = [c for c in others if c != "earlier"]
    earlier = lambda token, i: F.struct(token.alias("token"), F.slice("prefix", F.greatest(F.lit(1), i + 1 - EARLIER), F.least(i, F.lit(EARLIER))).alias("earlier"))
    exploded = rows.select("text_key", "size", "alone", "bits", ones, *kept, F.posexplode(F.transform("prefix", earlier)).alias("place", "at"))
    exploded = exploded.select("*", "at.*")
    bits = [F.coalesce(F.get("bits", F.lit(i)), F.lit(0).cast("long")).alias(c) for i, c in enumerate(BITS)]
    return exploded.select("token", "text_key", *(_number(c).alias(c) for c in PLACED), *bits, *others)


def _number(name: str) -> Column:
    return F.coalesce(F.col(name).cast("long"), F.lit(0).cast("long"))


def _some(lists: DataFrame, one_in: int) -> DataFrame:
    """One list in so many, and the first of every document, for comparisons that need not be complete."""
    return lists.where((F.col("place") == 0) | (F.pmod("token", F.lit(one_in)) == 0))


def _apart(members: DataFrame, links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The lists with documents of several components, and the ones outside the main one, named ``first_``."""
    roots = connected(links)
    rooted = members.join(roots.withColumnRenamed("node", "text_key"), "text_key", "left")
    on_lists = _on_lists(rooted.withColumn("root", F.coalesce("root", "text_key")), "root", "earlier")
    main = (
        on_lists.groupBy("token", "root")
        .count()
        .groupBy("token")
        .agg(F.max_by("root", "count").alias("main"), F.count("*").alias("n"))
        .where("n > 1")
    )
    mixed = on_lists.join(main, "token").select("token", "text_key", *PLACED, *BITS, "root", "earlier", "main")
    stray = mixed.where("root <> main").drop("main")
    return mixed, stray.select("token", *(F.col(c).alias(f"first_{c}") for c in stray.columns if c != "token"))


def _components(texts: DataFrame, percent: int) -> DataFrame:
    """Of every distinct text: size of its set, least id, and the least id and a text of its component.

    ``texts`` has the columns id, text_key and text.
    """
    spark = texts.sparkSession
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    prefixes = (
        texts.select("text_key", "text")
        .mapInArrow(_ask(ranges, percent), "range int, block long, kind int, tokens binary, owners binary")
        .groupBy("range")
        .applyInArrow(_answer, "block long, kind int, tokens binary, owners binary")
        .groupBy("block")
        .applyInArrow(_keep_prefixes(percent), "text_key long, size int, alone int, prefix array<bigint>, bits array<bigint>")
        .distinct()
        .checkpoint()
    )
    sizes = prefixes.where("prefix is null").select("text_key", "size")
    members = prefixes.where("prefix is not null").withColumn("group", F.xxhash64("size", "alone", "prefix"))
    groups = members.groupBy("group", "size", "alone", "prefix").agg(
        F.min("text_key").alias("text_key"), F.min_by("bits", "text_key").alias("bits")
    )
    lists = _some(_on_lists(groups), STAR_LISTS)
    centres = (
        lists.groupBy("token", F.pmod("text_key", F.lit(CENTRES)).alias("slot"))
        .agg(F.min_by(F.struct("text_key", *PLACED, *BITS), F.struct("alone", "text_key")).alias("first"))
        .select("token", "first.*")
        .select("token", F.col("text_key").alias("first_text_key"), *(_number(c).alias(f"first_{c}") for c in PLACED + BITS))
    )
    star = (
        lists.join(centres, "token")
        .where(_possible(percent) & (F.col("text_key") != F.col("first_text_key")))
        .select(F.least("text_key", "first_text_key").alias("a"), F.greatest("text_key", "first_text_key").alias("b"))
        .unionByName(
            members.select("group", F.col("text_key").alias("b"))
            .join(groups.select("group", F.col("text_key").alias("a")), "group")
            .where("a <> b")
            .select("a", "b")
        )
        .distinct()
        .checkpoint()
    )
    wanted = members.select("text_key").distinct()
    content = (
        texts.select("text_key", "text").join(wanted, "text_key").groupBy("text_key").agg(F.first("text").alias("text")).checkpoint()
    )
    links = _verified(star, content, percent).checkpoint()
    mixed, stray = _apart(members, links)
    others = mixed.where("root = main").groupBy("token", F.pmod("text_key", F.lit(CENTRES)).alias("slot"))
    others = others.agg(F.min_by(F.struct("text_key", *PLACED, *BITS), F.xxhash64("text_key")).alias("one")).select("token", "one.*")
    again = (
        stray.join(others, "token")
        .where(_possible(percent))
        .select(F.least("text_key", "first_text_key").alias("a"), F.greatest("text_key", "first_text_key").alias("b"))
        .distinct()
        .join(star, ["a", "b"], "left_anti")
        .checkpoint()
    )
    links = links.unionByName(_verified(again, content, percent)).checkpoint()
    mixed, stray = _apart(members, links)
    late = (
        mixed.join(stray, "token")
        .where(_possible(percent) & ~F.arrays_overlap("earlier", "first_earlier"))
        .where((F.col("root") != F.col("first_root")) & ((F.col("root") == F.col("main")) | (F.col("text_key") > F.col("first_text_key"))))
        .select(F.least("text_key", "first_text_key").alias("a"), F.greatest("text_key", "first_text_key").alias("b"))
        .distinct()
        .join(star.unionByName(again), ["a", "b"], "left_anti")
    )
    roots = connected(links.unionByName(_verified(late, content, percent)))
    ids = (
        texts.groupBy("text_key")
        .agg(F.min("id").alias("least"))
        .join(sizes, "text_key")
        .join(roots.withColumnRenamed("node", "text_key"), "text_key", "left")
        .withColumn("root", F.coalesce("root", "text_key"))
    )
    order = F.struct(F.col("least").isNull(), "least", "text_key")
    names = ids.groupBy("root").agg(F.min("least").alias("component_id"), F.min_by("text_key", order).alias("chosen"))
    return ids.join(names, "root").select("text_key", "size", "least", "component_id", "chosen")


def _keyed(docs: DataFrame, id_col: str) -> DataFrame:
    return docs.select(F.col(f"`{id_col}`").alias("id"), F.xxhash64("text").alias("text_key"), "text")


def similar_groups(docs: DataFrame, percent: int = PERCENT, id_col: str = "doc_id") -> DataFrame:
    """Size of every document's shingle set and the least id that links lead to: id, n_shingles, component_id.

    Two documents link when 100 times their common shingles reach ``percent``
    times all of theirs. Sets are those of ``shingles``: five words, lower case.
    Equal texts share one node, known by a 64-bit hash of the text. A null text
    or one without words links with nothing and stands for itself, as does a
    document without a link; a null id never names a component of others.
    Repeated rows stay.
    """
    texts = _keyed(docs, id_col)
    with shuffles_removed_early(docs.sparkSession), small_batches(docs.sparkSession):
        named = _components(texts, percent).select("text_key", "size", "component_id")
    return texts.select("id", "text_key").join(named, "text_key").select(
        F.col("id").alias(id_col),
        F.col("size").cast("long").alias("n_shingles"),
        F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id"),
    )


def one_of_each(docs: DataFrame, percent: int = PERCENT, id_col: str = "doc_id") -> DataFrame:
    """Keep one document of every group of similar ones, the one with the least id, and all without words.

    A null id comes last. Of rows that repeat both id and text one stays.
    """
    columns = docs.columns
    texts = _keyed(docs, id_col)
    with shuffles_removed_early(docs.sparkSession), small_batches(docs.sparkSession):
        named = _components(texts, percent)
    kept = named.where((F.col("size") == 0) | (F.col("text_key") == F.col("chosen"))).select("text_key", "size", "least")
    times = texts.groupBy("text_key", "id").agg(F.count("*").alias("times"))
    kept = kept.join(times, "text_key").where((F.col("size") == 0) | F.col("id").eqNullSafe(F.col("least")))
    kept = kept.select("text_key", "id", (F.col("times") > 1).alias("again") & (F.col("size") > 0))
    kept = kept.toDF("text_key", "id", "again")
    row = F.struct(*(F.col(f"`{c}`") for c in columns)).alias("row")
    rows = docs.select(row, F.xxhash64("text").alias("text_key"), F.col(f"`{id_col}`").alias("id"))
    found = rows.alias("r").join(kept.alias("k"), (F.col("r.text_key") == F.col("k.text_key")) & F.col("r.id").eqNullSafe(F.col("k.id")))
    single = found.where("not again").select("row.*")
    return single.unionByName(found.where("again").select("row.*").dropDuplicates([id_col, "text"]))
