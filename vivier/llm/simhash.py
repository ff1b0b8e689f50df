"""Near-duplicate detection with 64-bit SimHash and an inverted index of positional bytes.

Fingerprints within Hamming distance d match in at least 8 - d byte positions. Each fingerprint is
therefore indexed by its (position, byte) pairs, and the exact distance is computed only for
candidate pairs that share at least 8 - d postings.

A single index has only 2,048 posting lists, so the number of pairs grows quadratically with the
corpus. To limit this, the index is sharded. Two similar fingerprints differ in at most d of their
four byte pairs, so for each choice of d excluded pairs, a shard holds the fingerprints that match
on the remaining bytes (its anchor). Oversized shards are split again, excluding only d bytes.
Neither split loses any matches.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from vivier.llm.batches import split_by_size, concat_ranges, map_values
from vivier.llm.documents import body, document_key, replicate_documents
from vivier.relational.components import connected_components, union_components
from vivier.relational.lookups import look_up
from vivier.scratch import stage
from vivier.session import add_package_to_worker_path

HASH_SEED = 42
MAX_SHARD_SIZE = 256

_BYTE_PAIRS = ((0, 1), (2, 3), (4, 5), (6, 7))
_SHINGLE_BATCH_SIZE = 1 << 15
_PAIR_BATCH_SIZE = 1 << 20


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Return a text's SimHash, the bitwise majority of its shingle hashes, as a signed 64-bit int.

    Only ASCII letters are lowercased. A text with fewer than ``shingle_words`` words is a single
    shingle, and a text with no words returns 0.
    """
    words = text.lower().split()
    shingles = zip(*[words[start:] for start in range(min(shingle_words, len(words)))])
    hashes = map(xxh64_digest, map(b" ".join, shingles), repeat(HASH_SEED))
    bit_votes = np.zeros(64, np.int64)
    while chunk := b"".join(islice(hashes, _SHINGLE_BATCH_SIZE)):
        bits = np.unpackbits(np.frombuffer(chunk, np.uint8)).reshape(-1, 64)
        bit_votes += 2 * bits.sum(axis=0, dtype=np.uint16).astype(np.int64) - len(bits)
    return int.from_bytes(np.packbits(bit_votes > 0).tobytes(), signed=True)


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (its group's minimum ID).

    A group is a connected component of fingerprints linked within ``max_distance`` bits. Null,
    empty and blank texts have fingerprint 0 and are linked like any other. Duplicate rows are
    preserved. Null IDs sort last, so ``component_id`` is null only if all IDs in the group are.
    Texts are hashed without truncation, other columns are ignored, and empty input returns no rows.
    """
    fingerprints, representatives = _cluster_fingerprints(
        docs, shingle_words, max_distance
    )
    joined = look_up(fingerprints, representatives, ["fingerprint"], spread_by="member")
    return joined.select(
        "member.doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep one row, with all its columns, per group from :func:`find_near_duplicate_groups`.

    The row with the smallest ID is kept, with ties broken by a hash of the text.
    """
    _, representatives = _cluster_fingerprints(docs, shingle_words, max_distance)
    docs_to_keep = representatives.filter("leads").select(
        "leader.doc", F.lit(1).alias("copies")
    )
    return replicate_documents(docs, docs_to_keep, document_key())


def build_similarity_edges(
    fingerprints: DataFrame, max_distance: int, max_shard_size: int = MAX_SHARD_SIZE
) -> DataFrame:
    """Build edges (``a``, ``b``) between distinct fingerprints.

    The edges form the same connected components as all pairs within ``max_distance`` would. A task
    processes shards of at most ``max_shard_size`` fingerprints, or ``256 ** max_distance`` after
    splitting, and returns fewer edges than it has input fingerprints.
    """
    if not 0 <= max_distance < len(_BYTE_PAIRS):
        raise ValueError("max_distance must be between 0 and 3")
    excluded_bytes = [
        list(chain(*pairs)) for pairs in combinations(_BYTE_PAIRS, max_distance)
    ]
    masks = F.lit(
        [_mask_excluding_bytes(positions) for positions in excluded_bytes]
    ).cast("array<long>")
    split_masks = [
        [
            _mask_excluding_bytes(subset)
            for subset in combinations(positions, max_distance)
        ]
        for positions in excluded_bytes
    ]
    split_masks = F.map_from_arrays(
        masks, F.lit(split_masks).cast("array<array<long>>")
    )

    mask = F.col("mask")
    anchor = F.col("fingerprint").bitwiseAND(mask).alias("anchor")
    entries = fingerprints.select("fingerprint", F.explode(masks).alias("mask")).select(
        "*", anchor
    )
    shard_sizes = stage(
        entries.groupBy("mask", "anchor").count().filter(F.col("count") > 1), "shards"
    )
    final_masks = F.when(F.col("count") > max_shard_size, split_masks[mask]).otherwise(
        F.array(mask)
    )
    entries = look_up(
        entries, shard_sizes, ["mask", "anchor"], "fingerprint", census="count"
    )
    entries = entries.select("fingerprint", F.explode(final_masks).alias("mask"))
    shards = entries.groupBy("mask", anchor).agg(
        F.collect_set("fingerprint").alias("members")
    )
    add_package_to_worker_path(fingerprints.sparkSession)
    find_edges = partial(_find_edges_in_shards, max_distance=max_distance)
    return shards.filter(F.size("members") > 1).mapInArrow(find_edges, "a long, b long")


def _cluster_fingerprints(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's fingerprint and each distinct fingerprint's group representative."""
    if shingle_words < 1:
        raise ValueError("a shingle has at least one word")
    add_package_to_worker_path(docs.sparkSession)
    hash_text = partial(fingerprint, shingle_words=shingle_words)
    member = F.struct(
        F.isnull("doc_id").alias("unnamed"), "doc_id", document_key().alias("doc")
    )
    fingerprints = docs.select(
        map_values(body().cast("binary"), hash_text, "long").alias("fingerprint"),
        member.alias("member"),
    )
    fingerprints = stage(fingerprints, "fingerprints")
    # Deduplicate identical fingerprints before anything is shuffled or compared.
    distinct = stage(
        fingerprints.groupBy("fingerprint").agg(F.min("member").alias("first")),
        "distinct",
    )

    components = connected_components(
        build_similarity_edges(distinct.select("fingerprint"), max_distance)
    )
    clustered = stage(
        distinct.join(components.toDF("fingerprint", "group"), "fingerprint"), "linked"
    )
    group_minimums = stage(
        clustered.groupBy("group").agg(F.min("first").alias("head")), "heads"
    )
    assignments = look_up(
        clustered, group_minimums, ["group"], spread_by="fingerprint"
    ).select("fingerprint", "head")
    representative = F.coalesce("head", "first")
    representatives = distinct.join(assignments, "fingerprint", "left").select(
        "fingerprint",
        representative.alias("leader"),
        (representative == F.col("first")).alias("leads"),
    )
    return fingerprints, stage(representatives, "leaders")


def _mask_excluding_bytes(positions: Iterable[int]) -> int:
    """Return a signed 64-bit mask with all bits set except in the bytes at ``positions``."""
    positions = set(positions)
    mask_bytes = bytes(0 if position in positions else 255 for position in range(8))
    return int.from_bytes(mask_bytes, "little", signed=True)


def _find_edges_in_shards(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        masks = batch["mask"].to_numpy()
        for mask in np.unique(masks).tolist():
            shards = batch["members"].filter(masks == mask)
            fingerprints = shards.flatten().to_numpy()
            shard_ids = np.repeat(
                np.arange(len(shards)), shards.value_lengths().to_numpy()
            )
            roots = np.arange(len(fingerprints))
            for left, right in _find_candidate_pairs(
                fingerprints, shard_ids, mask, 8 - max_distance
            ):
                distances = np.bitwise_count(
                    (fingerprints[left] ^ fingerprints[right]).view(np.uint64)
                )
                is_match = distances <= max_distance
                roots = union_components(roots, left[is_match], right[is_match])
            non_roots = np.flatnonzero(roots != np.arange(len(fingerprints)))
            yield pa.record_batch(
                {"a": fingerprints[non_roots], "b": fingerprints[roots[non_roots]]}
            )


def _find_candidate_pairs(
    fingerprints: np.ndarray, shard_ids: np.ndarray, mask: int, min_shared: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of same-shard index pairs sharing at least ``min_shared`` positional bytes."""
    anchor_positions = [position for position in range(8) if mask >> 8 * position & 1]
    # All members share the anchor bytes. If those suffice, still index one to generate the pairs.
    skipped_positions = anchor_positions[: min_shared - 1]
    postings = [
        _build_posting_lists(shard_ids * 256 + (fingerprints >> 8 * position & 255))
        for position in range(8)
        if position not in skipped_positions
    ]
    size = len(fingerprints)
    for start, stop in split_by_size(
        sum(counts for _, _, counts in postings), _PAIR_BATCH_SIZE
    ):
        encoded_pairs = [
            np.repeat(np.arange(start, stop), counts[start:stop]) * size
            + entries[concat_ranges(offsets[start:stop], counts[start:stop])]
            for entries, offsets, counts in postings
        ]
        pairs, match_counts = np.unique(
            np.concatenate(encoded_pairs), return_counts=True
        )
        yield np.divmod(
            pairs[len(skipped_positions) + match_counts >= min_shared], size
        )


def _build_posting_lists(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return concatenated posting lists, plus the offset and count of each entry's successors."""
    entries = np.argsort(keys, kind="stable")
    offsets = np.argsort(entries) + 1
    return (
        entries,
        offsets,
        np.searchsorted(keys[entries], keys, side="right") - offsets,
    )
