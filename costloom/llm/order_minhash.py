"""Order MinHash signatures, written with built-in functions only.

A text's k-mers are numbered by occurrence, so that the second "abc" is another element than the first. Each
slot of the signature orders these elements by its own hash function, selects the smallest few, puts them back
in the order of the text, and hashes that tuple. Two texts agree in a slot only if they share the selected
k-mers and have them in the same order. Unlike plain MinHash, the signature therefore notices moved and repeated
passages, as edit distance does (Marçais et al., "Locality-sensitive hashing for the edit distance", 2019).

The slots' hash functions are rotations of one hash around its range. One sort then serves all slots: the
smallest elements of a slot are those that follow its offset on that circle.
"""

import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costloom.llm.arrays import count_below, let, binary_search_steps
from costloom.operators.lookup import Lookup
from costloom.settings import shuffle_partitions

# A row's arrays take some hundred bytes of heap per k-mer, so longer texts are signed in chunks of this size.
CHUNK_BYTES = 1 << 19

# An element is one long: a hash in the high bits, and the k-mer's position in the low ones.
_HASH_BITS, _POSITION_BITS = 33, 31
_POSITION_MASK = (1 << _POSITION_BITS) - 1
_HASH_MASK = ~_POSITION_MASK


def with_signature(
    rows: DataFrame,
    text: Column | str,
    name: str = "signature",
    k: int = 10,
    tuple_size: int = 2,
    slots: int = 64,
    chunk_bytes: int | None = CHUNK_BYTES,
) -> DataFrame:
    """Add the column `name`, or replace it: an array of `slots` integers over all k-mers of the text's UTF-8 bytes.

    A text of fewer than `k` bytes is its own single k-mer, and null reads as empty. Equal texts get equal
    signatures. All rows and all other columns are kept.

    A first pass over `rows` finds the texts of more than `chunk_bytes`. Their chunks are shared among the tasks, and
    nothing else is shuffled. Signatures do not depend on that size. Give None to save the pass if no text is long.
    """
    data = F.coalesce(text, F.lit("")).cast("binary")
    if chunk_bytes is None:
        return _with_inline_signature(rows, data, name, k, tuple_size, slots)
    key, elements, spread = (
        f"{part}_{uuid.uuid4().hex}" for part in ("key", "elements", "spread")
    )
    is_long = F.length(data) > chunk_bytes
    chunks = _split_into_chunks(
        rows.where(is_long).select(data.alias("data")), k, chunk_bytes
    )
    smallest = Lookup(
        _select_candidate_elements(chunks, k, tuple_size, slots).toDF(key, elements),
        [key],
    )
    if smallest.is_empty:
        return _with_inline_signature(rows, data, name, k, tuple_size, slots)

    keyed = rows.where(is_long).withColumns(
        {key: F.xxhash64(data), spread: F.hash(F.struct("*").cast("string"))}
    )
    selected = let(
        F.col(elements),
        lambda ranked: _select_slot_positions(
            ranked, binary_search_steps(ranked), tuple_size, slots
        ),
    )
    signature = let(data, lambda bound: _hash_tuples(bound, selected, k))
    long_rows = (
        smallest.attach(keyed, spread_by=spread)
        .withColumn(name, signature)
        .drop(key, elements, spread)
    )
    return _with_inline_signature(
        rows.where(~is_long), data, name, k, tuple_size, slots
    ).union(long_rows)


def _split_into_chunks(texts: DataFrame, k: int, size: int) -> DataFrame:
    """The distinct texts' `data` in pieces that overlap by k - 1 bytes, each with its `text` and the bytes `before`."""

    def cut(data: Column) -> Column:
        starts = F.sequence(
            F.lit(0), F.greatest(F.length(data) - k, F.lit(0)), F.lit(size)
        )
        return F.transform(
            starts,
            lambda before: F.struct(
                before, F.substring(data, before + 1, size + k - 1)
            ),
        )

    keyed = texts.select("data", _codegen_barrier(F.xxhash64("data")).alias("text"))
    chunks = keyed.select("text", F.inline(let(F.col("data"), cut))).toDF(
        "text", "before", "data"
    )
    return chunks.distinct().repartition(
        shuffle_partitions(texts.sparkSession), "text", "before"
    )


def _select_candidate_elements(
    chunks: DataFrame, k: int, tuple_size: int, slots: int
) -> DataFrame:
    """Each `text` with the only elements that can be selected: the first few after each slot's offset, in order."""
    starts = chunks.withColumn(
        "at",
        F.explode(F.sequence(F.lit(1), F.greatest(F.length("data") - k + 1, F.lit(1)))),
    )
    kmer = (
        F.xxhash64(F.substring("data", F.col("at"), k))
        .bitwiseAND(_HASH_MASK)
        .alias("kmer")
    )
    positions = F.sort_array(F.collect_list(F.col("before") + F.col("at"))).alias(
        "positions"
    )
    # A k-mer has one row per chunk however often it occurs. The counts of the earlier chunks offset its numbers.
    in_chunks = starts.groupBy("text", "before", kmer).agg(positions)
    earlier = F.sum(F.size("positions")).over(
        Window.partitionBy("text", "kmer").orderBy("before")
    )
    offset = in_chunks.withColumn(
        "earlier", (earlier - F.size("positions")).cast("int")
    )
    occurrences = offset.select(
        "text", "kmer", "earlier", F.posexplode("positions").alias("nth", "position")
    )

    repeat = F.col("earlier") + F.col("nth") - 1
    hashed = F.col("kmer").bitwiseXOR(
        F.when(repeat >= 0, F.xxhash64(repeat).bitwiseAND(_HASH_MASK)).otherwise(0)
    )
    arc = F.shiftright(
        (F.shiftright(hashed, _POSITION_BITS) + (1 << _HASH_BITS - 1)) * slots,
        _HASH_BITS,
    )
    elements = occurrences.select(
        "text", "position", hashed.alias("hash"), arc.alias("arc")
    )
    ranked = elements.withColumn(
        "rank", F.dense_rank().over(Window.partitionBy("text", "arc").orderBy("hash"))
    )
    element = F.col("hash").bitwiseOR(F.col("position"))
    return (
        ranked.where(F.col("rank") <= tuple_size)
        .groupBy("text")
        .agg(F.sort_array(F.collect_list(element)))
    )


def _with_inline_signature(
    rows: DataFrame, data: Column, name: str, k: int, tuple_size: int, slots: int
) -> DataFrame:
    elements, rehashed, steps = (
        f"{part}_{uuid.uuid4().hex}" for part in ("elements", "rehashed", "steps")
    )
    last_start = F.greatest(F.length(data) - k + 1, F.lit(1))

    # A first occurrence keeps its k-mer's hash, so only the repeats are hashed again, with their numbers.
    return (
        rows.withColumn(elements, _codegen_barrier(F.sequence(F.lit(1), last_start)))
        .withColumn(
            elements, let(data, lambda bound: _hash_kmers(bound, F.col(elements), k))
        )
        .withColumn(elements, _codegen_barrier(F.sort_array(elements)))
        .withColumn(
            rehashed,
            let(let(F.col(elements), _find_repeated_kmers), _hash_with_occurrence),
        )
        .withColumn(
            elements,
            _codegen_barrier(F.sort_array(F.concat(elements, F.sort_array(rehashed)))),
        )
        .withColumn(steps, _codegen_barrier(binary_search_steps(F.col(elements))))
        .withColumn(
            elements,
            let(
                F.col(elements),
                lambda ranked: _select_slot_positions(
                    ranked, F.col(steps), tuple_size, slots
                ),
            ),
        )
        .withColumn(
            name, let(data, lambda bound: _hash_tuples(bound, F.col(elements), k))
        )
        .drop(elements, rehashed, steps)
    )


def signature_similarity(signature: Column | str, other: Column | str) -> Column:
    """The share of slots in which two signatures agree: 1 for equal texts, and near 0 for unrelated ones."""
    agreeing = F.filter(
        F.zip_with(signature, other, lambda left, right: left == right),
        lambda same: same,
    )
    return F.size(agreeing) / F.size(signature)


def signature_to_hex(signature: Column | str) -> Column:
    """The signature as text, with eight hex digits per slot."""
    digits = F.transform(
        signature, lambda slot: F.lpad(F.hex(slot.bitwiseAND(0xFFFFFFFF)), 8, "0")
    )
    return F.lower(F.array_join(digits, ""))


def _codegen_barrier(value: Column) -> Column:
    """As a generator of its own, an expression is compiled, and the optimizer cannot inline it into a lambda."""
    return F.explode(F.array(value))


def _hash_kmers(data: Column, positions: Column, k: int) -> Column:
    return F.transform(
        positions,
        lambda at: F.xxhash64(F.substring(data, at, k))
        .bitwiseAND(_HASH_MASK)
        .bitwiseOR(at),
    )


def _find_repeated_kmers(by_kmer: Column) -> Column:
    """All but the first occurrence of each k-mer. Equal k-mers lie side by side, in the order of the text."""
    from_second = F.slice(by_kmer, 2, F.size(by_kmer))
    return F.filter(
        from_second,
        lambda later, before: F.get(by_kmer, before) >= later.bitwiseAND(_HASH_MASK),
    )


def _hash_with_occurrence(repeats: Column) -> Column:
    """Simple tabulation: the hash of a repeat is the exclusive-or of those of its k-mer and of its number."""

    def is_bound(at: Column) -> Column:
        return F.coalesce(
            F.get(repeats, at - 1) < F.get(repeats, at).bitwiseAND(_HASH_MASK),
            F.lit(True),
        )

    def rehash(at: Column, number: Column) -> Column:
        return F.get(repeats, at).bitwiseXOR(F.xxhash64(number).bitwiseAND(_HASH_MASK))

    def rehash_run(start: Column, stop: Column) -> Column:
        # No element is null. Once the type says so, they are sorted as primitives.
        return F.transform(
            F.sequence(start, stop - 1),
            lambda at, number: F.coalesce(rehash(at, number), F.lit(0)),
        )

    def rehash_runs(bounds: Column) -> Column:
        return F.transform(
            F.slice(bounds, 2, F.size(bounds)),
            lambda stop, run: rehash_run(bounds[run], stop),
        )

    return F.flatten(
        let(F.filter(F.sequence(F.lit(0), F.size(repeats)), is_bound), rehash_runs)
    )


def _select_slot_positions(
    ranked: Column, steps: Column, tuple_size: int, slots: int
) -> Column:
    """For each slot, the text positions of the first elements from its offset on, going round the circle.

    A repeat also still lies behind its first occurrence, under the same hash. There it is passed over.
    """

    def following(at: Column) -> Column:
        last_of_hash = F.get(ranked, at).bitwiseOR(_POSITION_MASK)
        is_repeated = F.get(ranked, at + 1) <= last_of_hash
        return F.call_function(
            "if", is_repeated, count_below(ranked, last_of_hash, steps), at + 1
        ) % F.size(ranked)

    def extend(*picks: Column) -> Column:
        """`picks` hold the index of every slot's smallest element, of its second smallest, and so on."""
        if len(picks) < tuple_size:
            return let(
                F.transform(picks[-1], following), lambda more: extend(*picks, more)
            )
        return F.transform(
            picks[0],
            lambda _, slot: F.array(
                *[ranked[at[slot]].bitwiseAND(_POSITION_MASK) for at in picks]
            ),
        )

    first_hashes = [-(-(slot << _HASH_BITS) // slots) for slot in range(slots)]
    offsets = F.array(
        *[
            F.lit((first << _POSITION_BITS) - (1 << 63)).cast("long")
            for first in first_hashes
        ]
    )
    smallest = F.transform(
        offsets, lambda offset: count_below(ranked, offset, steps) % F.size(ranked)
    )
    return let(smallest, lambda first: extend(first))


def _hash_tuples(data: Column, selected: Column, k: int) -> Column:
    def hash_tuple(positions: Column) -> Column:
        return F.hash(
            F.transform(
                F.sort_array(positions), lambda at: F.substring(data, at.cast("int"), k)
            )
        )

    return F.transform(selected, hash_tuple)
