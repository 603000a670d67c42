"""Find candidate sets that share a signature, without shuffling a row per signature or enumerating pairs.

A corpus has more signatures than words, and nearly all are unique. They are shuffled in packed blocks, at under five
bytes each, to buckets that are sorted in memory. A task writes to at most ``MAX_FAN_OUT`` buckets to keep blocks
large; more buckets require multiple shuffle hops, each of which determines one digit of the bucket id.
Signatures with the same members are merged into one *clique*, so a near-duplicate pair costs one row, not hundreds.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, pmod, xxhash64

from rowtide.llm.documents import Columns, arrow_schema, flat_map_texts, record_batch
from rowtide.llm.partenum import PartEnum, ShingleSets
from rowtide.llm.words import hash_combine, run_starts, run_sums

SIGNATURES_PER_BUCKET = 1_000_000
MAX_FAN_OUT = 8192
_TEXT_BYTES_PER_SIGNATURE = 4

# Hot signatures are detected on a sample of the sets. Sampling only affects performance; the candidates are exact.
_SAMPLE_ONE_IN = 64
_HOT_IN_SAMPLE = 8
_MAX_HOT_SIGNATURES = 500_000

# A member identifies a set in one of its two bands: 2 * set_id in its own band, 2 * set_id + 1 in the band below.
_MEMBERSHIPS = "member BIGINT, clique BIGINT, holders BIGINT, signatures BIGINT"
_BLOCKS = "bucket BIGINT, keys BINARY, payload BINARY"
_SPARE = np.iinfo(np.int64).max


def find_candidate_cliques(texts_df: DataFrame, scheme: PartEnum) -> DataFrame:
    """Return ``(clique, set_id, surplus)`` for a materialized ``texts_df`` (``set_id``, ``text``, ``bytes``).

    Any two similar sets share at least one clique. Cliques are globally ordered by size, and each set is pruned
    from its largest cliques while it has spare signatures (prefix filtering). ``surplus`` is high for a
    set with few unique signatures, which makes it a likely centre of its cliques.
    """
    total_bytes = texts_df.agg(F.sum("bytes")).first()[0] or 0
    num_buckets = 1 + total_bytes // (_TEXT_BYTES_PER_SIGNATURE * SIGNATURES_PER_BUCKET)
    num_hops = max(1, math.ceil(math.log(num_buckets, MAX_FAN_OUT)))
    schemas = map(arrow_schema, (_BLOCKS, _MEMBERSHIPS))
    shuffle = _SignatureShuffle(
        scheme,
        num_hops,
        math.ceil(num_buckets ** (1 / num_hops)),
        *_find_hot_signatures(texts_df, scheme),
        *schemas,
    )
    blocks_df = flat_map_texts(texts_df, shuffle.send, _BLOCKS, col("set_id"))
    for hop in range(1, num_hops):
        blocks_df = blocks_df.groupBy("bucket").applyInArrow(
            shuffle.forwarder(hop), _BLOCKS
        )
    memberships_df = blocks_df.groupBy("bucket").applyInArrow(
        lambda blocks: shuffle.match(blocks), _MEMBERSHIPS
    )
    signature_counts_df = memberships_df.groupBy("member", "clique", "holders").agg(
        F.sum("signatures").alias("signatures")
    )
    member_window = Window.partitionBy("member")
    largest_first_window = member_window.orderBy(desc("holders"), "clique")
    signature_totals = {
        "needed": F.sum("signatures").over(largest_first_window),
        "surplus": F.sum("signatures").over(member_window),
    }
    return (
        signature_counts_df.withColumns(signature_totals)
        .where("needed > 0")
        .selectExpr("clique", "member div 2 AS set_id", "surplus")
    )


def _find_hot_signatures(
    texts_df: DataFrame, scheme: PartEnum
) -> tuple[np.ndarray, np.ndarray]:
    """Return the high-frequency signatures in sorted order, and the estimated number of sets containing each."""

    def compute_signatures(texts: pa.Array) -> Columns:
        bands = scheme.sign(ShingleSets.of(texts, scheme.shingle_words))
        return {
            "signature": np.concatenate([band.hashes for band in bands]).view(np.int64)
        }

    sample_df = texts_df.where(pmod(xxhash64("set_id"), lit(_SAMPLE_ONE_IN)) == 0)
    counts_df = (
        flat_map_texts(sample_df, compute_signatures, "signature BIGINT")
        .groupBy("signature")
        .count()
    )
    hot_df = (
        counts_df.where(col("count") >= _HOT_IN_SAMPLE)
        .orderBy(desc("count"))
        .limit(_MAX_HOT_SIGNATURES)
    )
    hot_table = hot_df.toArrow().sort_by("signature")
    return (
        hot_table["signature"].to_numpy(),
        hot_table["count"].to_numpy() * _SAMPLE_ONE_IN,
    )


@dataclass(frozen=True)
class _SignatureShuffle:
    """The stages of the multi-hop signature shuffle.

    A block holds signatures and their delta-encoded, compressed member ids. On the last hop, signatures are
    truncated to 32 bits, with further bits implied by the bucket id; collisions only add candidates. A block with
    null keys holds already resolved memberships.
    """

    scheme: PartEnum
    hops: int
    fan_out: int
    hot: np.ndarray
    hot_holders: np.ndarray
    block_schema: pa.Schema
    membership_schema: pa.Schema

    def send(self, texts: pa.Array, set_ids: pa.Array) -> Columns:
        bands = self.scheme.sign(ShingleSets.of(texts, self.scheme.shingle_words))
        band_members = np.concatenate(
            [
                2 * set_ids.to_numpy()[band.rows] + band_index
                for band_index, band in enumerate(bands)
            ]
        )
        members = np.repeat(
            band_members, np.concatenate([band.counts for band in bands])
        )
        hashes = np.concatenate([band.hashes for band in bands]).view(np.int64)

        # Hot signatures are known to be shared, so their members need not be co-located. Each member's spare
        # signature count is emitted with them, as a negative count that sorts before all its cliques.
        hot_indices = pc.index_in(hashes, pa.array(self.hot)).fill_null(-1).to_numpy()
        is_hot = hot_indices >= 0
        spare_counts = np.concatenate([band.spare for band in bands])
        resolved_columns = [
            (members[is_hot], hashes[is_hot], self.hot_holders[hot_indices[is_hot]], 1),
            (band_members, 0, _SPARE, -spare_counts),
        ]
        resolved_rows = np.concatenate(
            [
                np.stack(np.broadcast_arrays(*columns), axis=1)
                for columns in resolved_columns
            ]
        )
        origin = (
            int(hash_combine(set_ids.to_numpy()[:1], 0)[0]) % self.fan_out**self.hops
        )
        return self._pack(
            hashes[~is_hot].view(np.uint64), members[~is_hot], resolved_rows, origin, 0
        )

    def forwarder(self, hop: int) -> Callable[[pa.Table], pa.Table]:
        def repartition_blocks(blocks: pa.Table) -> pa.Table:
            packed = self._pack(
                *self._unpack(blocks, np.uint64), blocks["bucket"][0].as_py(), hop
            )
            return pa.table(record_batch(packed, self.block_schema))

        return repartition_blocks

    def match(self, blocks: pa.Table) -> pa.Table:
        """Return the clique memberships for this bucket's shared signatures. A clique id is a hash of its members."""
        keys, members, resolved_rows = self._unpack(blocks, np.uint32)
        sorted_entries = np.sort(
            keys.astype(np.uint64) << 32 | np.arange(len(keys), dtype=np.uint64)
        )
        is_run_start = run_starts(sorted_entries >> 32)
        is_shared = ~(is_run_start & np.roll(is_run_start, -1))
        members = members[sorted_entries[is_shared].astype(np.uint32)]
        offsets = np.append(np.flatnonzero(is_run_start[is_shared]), len(members))
        clique_sizes = np.diff(offsets)
        clique_ids = run_sums(hash_combine(members, 1), offsets).view(np.int64)
        matched_rows = np.stack(
            [
                members,
                np.repeat(clique_ids, clique_sizes),
                np.repeat(clique_sizes, clique_sizes),
                np.ones_like(members),
            ],
            1,
        )
        return pa.table(
            list(np.concatenate([matched_rows, resolved_rows]).T),
            schema=self.membership_schema,
        )

    def _pack(
        self,
        hashes: np.ndarray,
        members: np.ndarray,
        resolved_rows: np.ndarray,
        origin: int,
        hop: int,
    ) -> Columns:
        """Pack signatures into blocks for the buckets whose ids differ from ``origin`` at most in digit ``hop``."""
        stride = self.fan_out**hop
        key_type = np.uint32 if hop == self.hops - 1 else np.uint64
        digits = ((hashes >> 32) // stride % self.fan_out).astype(np.uint16)
        order = np.argsort(digits, kind="stable")
        digits = digits[order]
        members = members[order]
        keys = hashes.astype(key_type)[order]
        starts = np.flatnonzero(run_starts(digits))
        deltas = np.diff(members, prepend=0)
        deltas[starts] = members[starts]
        codec = pa.Codec("zstd")
        blocks = [(origin, None, resolved_rows.tobytes())]
        for start, end in pairwise([*starts, len(keys)]):
            bucket = (
                origin + (int(digits[start]) - origin // stride % self.fan_out) * stride
            )
            blocks.append(
                (
                    bucket,
                    keys[start:end].tobytes(),
                    codec.compress(deltas[start:end], asbytes=True),
                )
            )
        return dict(zip(self.block_schema.names, zip(*blocks), strict=True))

    def _unpack(
        self, blocks: pa.Table, key_type: type
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        codec = pa.Codec("zstd")
        keys = [np.zeros(0, key_type)]
        members = [np.zeros(0, np.int64)]
        resolved_payloads = []
        for packed_keys, payload in zip(
            blocks["keys"].to_pylist(), blocks["payload"].to_pylist(), strict=True
        ):
            if packed_keys is None:
                resolved_payloads.append(payload)
            else:
                keys.append(np.frombuffer(packed_keys, key_type))
                members.append(
                    np.frombuffer(
                        codec.decompress(payload, 8 * len(keys[-1])), np.int64
                    ).cumsum()
                )
        resolved_rows = np.frombuffer(b"".join(resolved_payloads), np.int64).reshape(
            -1, len(self.membership_schema)
        )
        return np.concatenate(keys), np.concatenate(members), resolved_rows
